"""Jobs that explain and report the best matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pastcast import M_DEFAULT, N_DEFAULT
from pastcast.functions.series import yyyymmdd
from pastcast.operators import queries as query_ops
from pastcast.operators import report as report_ops
from pastcast.operators import revisions
from pastcast.operators import search as search_ops
from pastcast.plans import inputs, search_jobs
from pastcast.sources import messages
from pastcast.sources import report_csv
from pastcast.operators import windows as window_ops
from pastcast.session import fresh_dir, materialize
from pastcast.streaming.batches import batch_start


def _best(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_ops.best_window(search_jobs.scores(spark, data_dir))


def _searched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Best windows with the history and queries they come from; each table is read once."""
    history = materialize(inputs.history(spark, data_dir))
    queries = materialize(inputs.queries(spark, data_dir))
    return search_ops.search(queries, window_ops.prepared_windows(history, M_DEFAULT), M_DEFAULT), history, queries


def attach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every best match with the symbol's current display name (NULL if none)."""
    best = _best(spark, data_dir).select("symb", "start_idx", "similarity")
    return report_ops.attach_names(best, inputs.names(spark, data_dir)).select("symb", "start_idx", "similarity", "name")


def matched_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw history bars of each best window: symb, j, hist_date (yyyyMMdd), hist_price."""
    best, history, _ = _searched(spark, data_dir)
    rows = report_ops.matched_bars(best, history, M_DEFAULT)
    return rows.select("symb", "j", yyyymmdd(F.col("hist_ts")).alias("hist_date"), F.col("hist_price").cast("double"))


def align_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query and best match side by side, one row per bar."""
    best, history, queries = _searched(spark, data_dir)
    rows = report_ops.align(report_ops.matched_bars(best, history, M_DEFAULT), queries)
    return rows.select(
        "symb",
        "j",
        "rt_date",
        F.col("rt_price").cast("double").alias("rt_price"),
        yyyymmdd(F.col("hist_ts")).alias("hist_date"),
        F.col("hist_price").cast("double").alias("hist_price"),
    )


def matched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date labels of each best window and of its query, as two arrays."""
    best, history, queries = _searched(spark, data_dir)
    rows = report_ops.matched_bars(best, history, M_DEFAULT)
    packed = rows.groupBy("symb").agg(F.sort_array(F.collect_list(F.struct("j", "hist_ts"))).alias("_bars"))
    q = queries.select("symb", F.col("labels").alias("rt_labels"))
    return packed.join(q, "symb").select(
        "symb", F.transform("_bars", lambda b: yyyymmdd(b["hist_ts"])).alias("hist_labels"), "rt_labels"
    )


def query_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best matches whose window shares trade dates with the query it is compared to."""
    best, history, queries = _searched(spark, data_dir)
    rows = report_ops.matched_bars(best, history, M_DEFAULT)
    q = queries.select("symb", "labels")
    shared = rows.join(q, "symb").groupBy("symb", "start_idx").agg(
        F.sum(F.array_contains("labels", yyyymmdd(F.col("hist_ts"))).cast("int")).cast("int").alias("n_shared")
    )
    return shared.withColumn("overlaps", F.col("n_shared") > 0)


def pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch now-versus-then report over all messages and the clean bar history."""
    best, history, queries = _searched(spark, data_dir)
    return report_ops.report_rows(best, history, queries, inputs.names(spark, data_dir), M_DEFAULT, date_history=True)


def report_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the report as headerless CSV and read it back with the eight-column schema."""
    out = fresh_dir(spark, "report-csv")
    report_csv.append(pattern_report(spark, data_dir), out)
    return report_csv.read(spark, out)


def batch_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 300 s batch with queries: the greatest query date label and the number of queries."""
    snaps = messages.snapshots(inputs.records(spark, data_dir), dedup=False)
    # Cut to the last label before the latest are found, so that no task sorts whole snapshots.
    short = snaps.select(
        *messages.PLACE, "symb", batch_start(F.col("msg_ts")).alias("batch_start"),
        F.slice("labels", -1, 1).alias("labels"), F.size("prices").alias("n_bars"),
    )
    queries = query_ops.latest_snapshots(short, ["batch_start"]).filter(F.col("n_bars") >= M_DEFAULT)
    return report_ops.versions_by(queries, ["batch_start"])


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol seen in the bars or the messages: can it be searched, and if not, why."""
    history = materialize(inputs.history(spark, data_dir))
    snapshots = materialize(inputs.latest(spark, data_dir))
    scaled = query_ops.scale_query(snapshots, M_DEFAULT)
    pairs = search_ops.pair_candidates(scaled, window_ops.prepared_windows(history, M_DEFAULT))
    hist = history.groupBy("symb").agg(F.count(F.lit(1)).cast("int").alias("n_hist"))
    latest = query_ops.latest_summary(snapshots).select("symb", F.col("n_bars").alias("n_query"))
    queries = scaled.select("symb", F.col("scaled").isNull().alias("flat_query"))
    scored = (
        search_ops.score(pairs, M_DEFAULT)
        .groupBy("symb")
        .agg(F.max(F.col("similarity").isNotNull().cast("int")).alias("any_score"))
    )
    symbols = hist.select("symb").unionByName(latest.select("symb")).distinct()
    j = (
        symbols.join(hist, "symb", "left")
        .join(latest, "symb", "left")
        .join(queries, "symb", "left")
        .join(scored, "symb", "left")
        .withColumn("n_hist", F.coalesce("n_hist", F.lit(0)))
        .withColumn("n_query", F.coalesce("n_query", F.lit(0)))
    )
    status = (
        F.when(F.col("n_hist") == 0, "no_history")
        .when(F.col("n_hist") < M_DEFAULT, "short_history")
        .when(F.col("n_query") == 0, "no_query")
        .when(F.col("n_query") < M_DEFAULT, "short_query")
        .when(F.col("flat_query"), "flat_query")
        .when(F.coalesce(F.col("any_score"), F.lit(0)) == 0, "no_scorable_window")
        .otherwise("ok")
    )
    return j.select("symb", "n_hist", "n_query", status.alias("status"))


def match_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's matches in the history known that morning and in the history as completed and corrected since."""
    snaps = messages.snapshots(inputs.records(spark, data_dir), dedup=False).withColumn("quote_date", F.to_date("msg_ts"))
    latest = query_ops.latest_snapshots(snaps, ["quote_date"]).where(F.size("prices") >= M_DEFAULT)
    queries = latest.select("symb", "quote_date", F.slice("prices", -M_DEFAULT, M_DEFAULT).alias("prices"))
    return revisions.match_revisions(inputs.daily_bars(spark, data_dir), queries, M_DEFAULT, N_DEFAULT)
