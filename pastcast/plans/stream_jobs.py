"""Streaming jobs.  Each starts a stream over the quote table (standing in for the
topic), runs it until the available data is processed, and returns its output
read back from storage."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pastcast import BATCH_SECONDS, M_DEFAULT, N_DEFAULT
from pastcast.functions.series import yyyymmdd
from pastcast.operators import windows as window_ops
from pastcast.operators import queries as query_ops
from pastcast.operators.intervals import interval_matches, interval_queries, interval_report, with_interval
from pastcast.operators.report import report_rows
from pastcast.operators.search import search
from pastcast.plans import inputs
from pastcast.session import fresh_dir, materialize
from pastcast.sources import history_json, messages
from pastcast.sources.json_fields import MINUTE_FIELD
from pastcast.sources.tables import stream_table, table_bytes
from pastcast.streaming import minute_bars as minutes
from pastcast.streaming import monitor
from pastcast.streaming.batches import batch_start
from pastcast.streaming.changes_log import ChangesLog
from pastcast.streaming.match_changes import match_changes
from pastcast.streaming.report_stream import (
    ReportStream,
    ReportStreamPaths,
    keep_history,
    read_report_folders,
    start_quarantine_stream,
    write_report_folders,
)

AVAILABLE_NOW = {"availableNow": True}
#: Stored messages that one task decodes; unpacked they take some ten times as much.
TASK_BYTES = 4 << 20
WINDOW_COLUMNS = ["symb", "start_idx", "start_label", "end_label", "prices", "scaled"]


def prepare_json_history(spark: SparkSession, lines: DataFrame, out: str, m: int = M_DEFAULT) -> DataFrame:
    """Parse the wide JSON history once and write every scaled window, clustered by symbol.

    Lines that fail to parse are written to ``<out>/quarantine``.  The
    window table (``<out>/windows``) holds one row per (symb, start_idx) with
    the window's labels, raw and scaled prices and the norm used in scoring.
    """
    history_json.quarantine(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    wins = window_ops.prepared_windows(history_json.history_bars(lines), m)
    (
        wins.select(
            "symb",
            "start_idx",
            F.col("start_ts").alias("start_label"),
            F.col("end_ts").alias("end_label"),
            "prices",
            "scaled",
            "w_sum",
            "w_norm",
        )
        .repartition("symb")
        .sortWithinPartitions("symb", "start_idx")
        .write.mode("overwrite")
        .parquet(f"{out}/windows")
    )
    return spark.read.parquet(f"{out}/windows")


def history_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-up job: the scaled candidate windows of the JSON history, written once."""
    out = fresh_dir(spark, "history-prepare")
    return prepare_json_history(spark, inputs.history_lines(spark, data_dir), out).select(*WINDOW_COLUMNS)


def _packed_history(spark: SparkSession, data_dir: str, source: str, n: int | None) -> DataFrame:
    """(symb, labels, prices): each symbol's last ``n`` bars, all if None, from the JSON lines or the daily bars."""
    if source == "json":
        return history_json.packed_history(inputs.history_lines(spark, data_dir), n)
    bar = F.struct("idx", yyyymmdd(F.col("ts")).alias("label"), F.col("price").cast("double").alias("price"))
    packed = inputs.history(spark, data_dir, n).groupBy("symb").agg(F.sort_array(F.collect_list(bar)).alias("bars"))
    return packed.select("symb", F.col("bars.label").alias("labels"), F.col("bars.price").alias("prices"))


def run_report_stream(
    spark: SparkSession,
    data_dir: str,
    source: str = "json",
    interrupt=None,
    paths: ReportStreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    m: int = M_DEFAULT,
    n: int | None = None,
    seconds: int = BATCH_SECONDS,
    late_limit: int | None = None,
) -> ReportStreamPaths:
    """Run the report stream over the quote table until it is drained; return its paths.

    ``m`` is the length of queries and windows, ``seconds`` that of the
    intervals, ``n`` the number of history bars per symbol: by default all of
    the JSON history, and the last 629 with ``source="bars"``.
    """
    paths = paths or new_paths(spark)
    history = keep_history(_packed_history(spark, data_dir, source, n or (None if source == "json" else N_DEFAULT)))
    try:
        stream = ReportStream(history, materialize(inputs.names(spark, data_dir)), paths, m, seconds, late_limit, interrupt)
        stream.start(_spread_records(spark, data_dir, max_files_per_trigger), AVAILABLE_NOW).awaitTermination()
    finally:
        history.unpersist()
    return paths


def new_paths(spark: SparkSession) -> ReportStreamPaths:
    base = fresh_dir(spark, "report-stream")
    return ReportStreamPaths(f"{base}/out", f"{base}/checkpoint", f"{base}/quarantine")


def _spread_records(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The quote table as a stream; its files may be few, so their rows are spread for decoding, over more tasks the larger they are."""
    tasks = max(spark.sparkContext.defaultParallelism, table_bytes(spark, data_dir, "quote_messages") // TASK_BYTES)
    return stream_table(spark, data_dir, "quote_messages", max_files_per_trigger).repartition(tasks)


def stream_pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: per 300 s interval, each symbol's latest snapshot matched against its JSON history."""
    return read_report_folders(spark, run_report_stream(spark, data_dir, "json").output)


def stream_report_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming report with the clean daily bars as history."""
    return read_report_folders(spark, run_report_stream(spark, data_dir, "bars").output)


def stream_static_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming report; the history is parsed and packed once, and released when the stream stops."""
    return stream_pattern_report(spark, data_dir)


def batch_interval_report(
    spark: SparkSession, data_dir: str, source: str = "json", m: int = M_DEFAULT, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """The report of every interval computed in one batch plan over the whole table."""
    snaps = with_interval(messages.snapshots(inputs.records(spark, data_dir), dedup=False), seconds)
    if source == "json":
        hist, dated = materialize(inputs.json_history(spark, data_dir)), False
    else:
        hist, dated = materialize(inputs.history(spark, data_dir)), True
    wins = window_ops.prepared_windows(hist, m)
    return interval_report(snaps, wins, hist, inputs.names(spark, data_dir), m, dated)


def stream_equals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream and check it against the batch plan interval by interval.

    Raises when they differ; returns the stream's rows.
    """
    streamed = stream_pattern_report(spark, data_dir)
    batch = batch_interval_report(spark, data_dir)
    cols = streamed.columns
    rounded = [F.round(c, 9).alias(c) if c in ("rt_price", "hist_price", "similarity") else F.col(c) for c in cols]
    a, b = streamed.select(*rounded), batch.select(*rounded)
    if not same_rows(a, b, ["batch_start", "symb"]):
        raise AssertionError("stream output differs from the batch report")
    return streamed


def same_rows(a: DataFrame, b: DataFrame, keys: list[str]) -> bool:
    """Whether both hold the same rows equally often, in any order.

    Compared are, per ``keys``, the number of rows and the sums of both halves
    of their 64-bit hashes, which Spark adds up before anything is sent.
    """
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        # A hash skips nulls, so it also takes which columns are null.
        code = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
        halves = [(code.bitwiseAND(F.lit(0xFFFFFFFF)) * sign).alias("low"), (F.shiftright(code, 32) * sign).alias("high")]
        return rows.select(*keys, F.lit(sign).alias("n"), *halves)

    sums = signed(a, 1).unionByName(signed(b, -1)).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n", "low", "high")])
    return sums.where("n != 0 or low != 0 or high != 0").isEmpty()


class InterruptedWrite(RuntimeError):
    """Raised by the recovery drill to stop a stream in the middle of writing."""


class StopOnceMidWrite:
    """Writes part of a trigger's output, then stops the stream, the first time only."""

    def __init__(self):
        self.fired = False

    def __call__(self, trigger_id: int, rows: DataFrame, writer) -> None:
        if self.fired:
            return
        self.fired = True
        first = rows.select(F.min("batch")).first()[0]
        if first is not None:
            write_report_folders(rows.filter(F.col("batch") == first), writer.paths.output)
        raise InterruptedWrite(f"stopped while writing trigger {trigger_id}")


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the report stream while it writes, restart it from its checkpoint, read the result.

    The interrupted trigger is not committed, so the restart runs it again
    and its folders are replaced.  It holds one file of the table; the others
    follow in the next trigger, so only that file's messages are scored twice.
    """
    paths = new_paths(spark)
    try:
        run_report_stream(spark, data_dir, "json", interrupt=StopOnceMidWrite(), paths=paths, max_files_per_trigger=1)
    except StreamingQueryException:
        pass
    run_report_stream(spark, data_dir, "json", paths=paths)
    return read_report_folders(spark, paths.output)


def stream_skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every interval folder the report stream wrote; empty intervals have none."""
    rows = stream_pattern_report(spark, data_dir)
    return rows.groupBy("batch_start").agg(F.count(F.lit(1)).alias("n_rows"))


def report_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the accumulated report output, each symbol's most recent report only."""
    rows = stream_pattern_report(spark, data_dir)
    # Summed up before the shuffle, so the rows of older reports are neither sent nor sorted.
    newest = rows.groupBy("symb").agg(F.max("batch_start").alias("batch_start"))
    return rows.join(newest, ["symb", "batch_start"], "left_semi").select(
        "symb", "batch_start", "name", "rt_date", "rt_price", "hist_date", "hist_price", "version", "similarity"
    )


def start_update_stream(agg: DataFrame, base: str, trigger: dict | None = None):
    """Run a streaming aggregation in update mode into a changes log under ``base``.

    ``trigger`` defaults to every 300 seconds; the stream runs until stopped.
    Returns the query and the log holding the aggregate's current rows.
    """
    log = ChangesLog(f"{base}/changes")
    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, tid: log.write(df, tid))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(**(trigger or {"processingTime": "300 seconds"}))
        .start()
    )
    return q, log


def _run_update_stream(spark: SparkSession, agg: DataFrame, keys: list[str], schema: str, purpose: str) -> DataFrame:
    q, log = start_update_stream(agg, fresh_dir(spark, purpose), AVAILABLE_NOW)
    q.awaitTermination()
    return log.current(spark, keys, schema)


def stream_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per 300 s interval, counted as the records arrive."""
    return count_intervals(spark, stream_table(spark, data_dir, "quote_messages"))


def count_intervals(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Read the stream to the end of its data and return the counts of every interval."""
    base = fresh_dir(spark, "micro-batches")
    changes = ChangesLog(f"{base}/changes")
    q = (
        records.writeStream.foreachBatch(monitor.IntervalCounter(f"{base}/records", changes))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    q.awaitTermination()
    return changes.current(spark, ["batch_start"], "batch_start timestamp, n_records bigint, first_ts timestamp, last_ts timestamp")


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent valid snapshot, kept in the stream's state store."""
    agg = monitor.latest_snapshot_state(stream_table(spark, data_dir, "quote_messages"))
    return _run_update_stream(
        spark, agg, ["symb"],
        "symb string, kpartition int, koffset bigint, msg_ts timestamp, n_bars int, last_label string",
        "latest-snapshot",
    )


def minute_bars(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One-minute price bars per symbol, kept up to date as messages arrive in any order."""
    bars = minutes.minute_bars(_spread_records(spark, data_dir, max_files_per_trigger))
    schema = "symb string, minute_start timestamp, open double, high double, low double, close double, n_ticks bigint"
    return _run_update_stream(spark, bars, ["symb", "minute_start"], schema, "minute-bars")


def minute_pattern_report(spark: SparkSession, data_dir: str, m: int = M_DEFAULT, n: int = N_DEFAULT) -> DataFrame:
    """Each symbol's latest minutes beside the most similar stretch of the minutes before."""
    label = F.date_format("minute_start", "yyyyMMddHHmm").alias("label")
    packed = minute_bars(spark, data_dir).groupBy("symb").agg(F.sort_array(F.collect_list(F.struct(label, "close"))).alias("bars"))
    return minute_report(packed.select("symb", F.col("bars.label").alias("labels"), F.col("bars.close").alias("prices")), inputs.names(spark, data_dir), m, n)


def minute_report(packed: DataFrame, names: DataFrame, m: int, n: int) -> DataFrame:
    """The report of packed minute bars (symb, labels, prices), which pass through wide JSON as daily ones do."""
    lines = history_json.json_lines(packed).select(F.lit("minutes").alias("file_name"), F.lit(1).alias("line_no"), F.col("value").alias("line"))
    bars = materialize(history_json.packed_history(lines, n + m, MINUTE_FIELD).where(F.size("prices") >= m))
    queries = materialize(query_ops.scale_query(bars, m))
    before = F.size("prices") - m
    past = F.arrays_zip(F.slice("labels", F.lit(1), before).alias("ts"), F.slice("prices", F.lit(1), before).alias("price"))
    history = materialize(bars.select("symb", F.posexplode(past)).select("symb", F.col("pos").cast("int").alias("idx"), "col.ts", "col.price"))
    best = search(queries, window_ops.prepared_windows(history, m), m)
    return report_rows(best, history, queries, names, m, date_history=False)


def topic_subscribe(spark: SparkSession, data_dir: str, topic: str = "quote-snapshots") -> DataFrame:
    """Records of the topic as a stream from the earliest offset, each (partition, offset) once.

    The file sink and the checkpoint write every delivery once; records that
    the topic delivered twice are removed on reading, so none is too late.
    On a cluster ``messages.subscribe`` supplies the Kafka stream.
    """
    base = fresh_dir(spark, "topic")
    records = stream_table(spark, data_dir, "quote_messages").filter(F.col("topic") == topic)
    q = (
        records.select("kpartition", "koffset", "msg_ts", "msg_key", "msg_value")
        .writeStream.format("parquet")
        .option("path", f"{base}/records")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{base}/records").dropDuplicates(["kpartition", "koffset"])


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrive more than one interval behind the newest earlier record of their partition."""
    return monitor.late_records(inputs.records(spark, data_dir))


def approx_message_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct symbols quoted per interval."""
    return monitor.approx_symbols_per_interval(inputs.records(spark, data_dir))


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interval: records, invalid messages, symbols, queries and matched symbols."""
    records = inputs.records(spark, data_dir)
    # Copies are removed after decoding, so only these few columns are sent and not the messages.
    decoded = messages.decode_records(records).select("kpartition", "koffset", "msg_ts", "symb", "reason")
    counts = messages.distinct_records(decoded).groupBy(F.window("msg_ts", "300 seconds").start.alias("batch_start")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.col("reason").isNotNull().cast("bigint")).alias("n_invalid"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("symb"))).alias("n_symbols"),
    )
    queries = materialize(interval_queries(with_interval(messages.snapshots(records, dedup=False)), M_DEFAULT))
    n_queries = queries.groupBy("batch_start").agg(F.count(F.lit(1)).alias("n_queries"))
    history = materialize(inputs.json_history(spark, data_dir))
    windows = window_ops.prepared_windows(history, M_DEFAULT)
    matches = interval_matches(queries, windows, history, inputs.names(spark, data_dir), M_DEFAULT, date_history=False)
    matched = matches.groupBy("batch_start").agg(F.count_distinct("symb").alias("n_matched"))
    return (
        counts.join(n_queries, "batch_start", "left")
        .join(matched, "batch_start", "left")
        .select(
            "batch_start",
            "n_records",
            "n_invalid",
            "n_symbols",
            F.coalesce("n_queries", F.lit(0)).cast("bigint").alias("n_queries"),
            F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"),
        )
    )


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interval and reason, how many messages the report stream set aside, read from its quarantine."""
    paths = new_paths(spark)
    start_quarantine_stream(_spread_records(spark, data_dir), paths, AVAILABLE_NOW).awaitTermination()
    set_aside = messages.distinct_records(spark.read.parquet(paths.quarantine))
    batch = batch_start(F.col("msg_ts")).alias("batch_start")
    return set_aside.groupBy(batch, "reason").agg(F.count(F.lit(1)).alias("n_messages"))


def report_followthrough(spark: SparkSession, data_dir: str, h: int = 20) -> DataFrame:
    """For each match of the streaming report, the next ``h`` bars of the matched past and their returns."""
    history = inputs.json_history(spark, data_dir).select("symb", "idx", "ts", "price")
    return followthrough(stream_pattern_report(spark, data_dir), history, h)


def reported_matches(report: DataFrame) -> DataFrame:
    """One row per match of the report: its first date in the past (``first_date``), and the last bars of past and query.

    Dates are compared as numbers: so Spark adds up the bars of a match as it
    reads them, and neither sorts nor sends them.
    """
    then, now = F.col("hist_date").cast("bigint"), F.col("rt_date").cast("bigint")
    found = report.groupBy("batch_start", "symb", "name", "version", "similarity").agg(
        F.min(then).alias("first_date"), F.max(then).alias("hist_date"), F.max_by("hist_price", then).alias("hist_price"),
        F.max(now).alias("rt_date"), F.max_by("rt_price", now).alias("rt_price"),
    )
    return found.withColumns({c: F.format_string("%08d", c) for c in ("first_date", "hist_date", "rt_date")})


def followthrough(report: DataFrame, history: DataFrame, h: int) -> DataFrame:
    """One row per match and later bar k = 1..h that the history has; the return is NULL after a price of 0."""
    matches = reported_matches(report)
    ends = history.select("symb", F.col("ts").alias("hist_date"), F.col("idx").alias("end"))
    matches = matches.join(ends, ["symb", "hist_date"])
    matches = matches.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(h)))).withColumn("idx", F.col("end") + F.col("k"))
    later = history.select("symb", "idx", F.col("ts").alias("next_date"), F.col("price").alias("next_price"))
    ret = F.when(F.col("hist_price") != 0, F.col("next_price") / F.col("hist_price") - 1).alias("ret")
    return matches.join(later, ["symb", "idx"]).select(
        "batch_start", "symb", "k", "name", "rt_date", "rt_price", "next_date", "next_price", ret, "version", "similarity"
    )


def stream_best_match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a symbol's best match moves between the batches that report it.

    The report stream's output is reduced to one match per (batch, symbol);
    those rows are streamed through a stateful operator that keeps each
    symbol's previous match.
    """
    report = stream_pattern_report(spark, data_dir)
    hist = inputs.json_history(spark, data_dir).select("symb", F.col("ts").alias("hist_date"), F.col("idx").alias("start"))
    firsts = reported_matches(report).select("batch_start", "symb", F.col("first_date").alias("hist_date"), "similarity")
    matches = firsts.join(hist, ["symb", "hist_date"]).select("symb", "batch_start", "start", "similarity")
    base = fresh_dir(spark, "match-changes")
    matches.repartition("symb").sortWithinPartitions("symb", "batch_start").write.parquet(f"{base}/matches")
    stream = spark.readStream.schema(matches.schema).parquet(f"{base}/matches")
    q = (
        match_changes(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{base}/changes")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{base}/changes")
