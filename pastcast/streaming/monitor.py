"""Streaming monitors of the quote topic: interval counts, latest snapshots, late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pastcast import BATCH_SECONDS
from pastcast.sources.json_fields import rows_where
from pastcast.sources.messages import decode_records, distinct_records, valid_snapshots
from pastcast.streaming.batches import batch_start
from pastcast.streaming.changes_log import ChangesLog

def interval_counts(records: DataFrame) -> DataFrame:
    """Per 300 s interval of msg_ts: distinct records, first and last msg_ts."""
    agg = distinct_records(records).groupBy(F.window("msg_ts", f"{BATCH_SECONDS} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("n_records"), F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts")
    )
    return agg.select(F.col("w.start").alias("batch_start"), "n_records", "first_ts", "last_ts")


class IntervalCounter:
    """The foreachBatch function that keeps ``interval_counts`` of a stream up to date.

    Every trigger logs the place and time of its records, by day, and counts
    the intervals it touched again from the log.  So copies count once and a
    record counts however late it arrives, with no state that grows.
    """

    def __init__(self, path: str, changes: ChangesLog):
        self.path = path
        self.changes = changes

    def __call__(self, batch: DataFrame, trigger_id: int) -> None:
        spark = batch.sparkSession
        seen = batch.select("kpartition", "koffset", "msg_ts", F.to_date("msg_ts").alias("day"))
        own = f"{self.path}/trigger={trigger_id}"
        seen.write.mode("overwrite").partitionBy("day").parquet(own)
        logged = spark.read.schema("kpartition int, koffset bigint, msg_ts timestamp, trigger bigint, day date").parquet(self.path)
        start = batch_start(F.col("msg_ts"))
        touched = logged.filter(F.col("trigger") == trigger_id).select("day", start.alias("start")).distinct()
        again = logged.withColumn("start", start).join(touched, ["day", "start"], "left_semi")
        self.changes.write(interval_counts(again.select("kpartition", "koffset", "msg_ts")), trigger_id)


def latest_snapshot_state(records: DataFrame) -> DataFrame:
    """Per symbol the valid snapshot with the greatest (msg_ts, kpartition, koffset).

    On a stream this is a stateful aggregation: the state store keeps one
    row per symbol, restored from the checkpoint after a restart, and an
    older record never replaces a newer one because the maximum is kept.
    """
    decoded = decode_records(records).withColumns({"n_bars": F.size("prices").cast("int"), "last_label": F.try_element_at("labels", F.lit(-1))})
    # Only these columns: an aggregation of structs sorts its input, which must not hold all prices.
    valid = rows_where(decoded, F.col("reason").isNull(), ["symb", "kpartition", "koffset", "msg_ts", "n_bars", "last_label"])
    payload = F.struct("kpartition", "koffset", "msg_ts", "n_bars", "last_label")
    order = F.struct("msg_ts", "kpartition", "koffset")
    agg = valid.groupBy("symb").agg(F.max_by(payload, order).alias("s"))
    return agg.select("symb", "s.kpartition", "s.koffset", "s.msg_ts", "s.n_bars", "s.last_label")


def late_records(records: DataFrame, seconds: int = BATCH_SECONDS, chunk: int = 1 << 20) -> DataFrame:
    """Records whose msg_ts is more than ``seconds`` older than the newest earlier record of their partition.

    A topic partition can hold billions of records, so the running maximum is
    not one window over the partition: offsets are cut into chunks, each
    chunk's running maximum is computed in its own task, and the maximum of
    all earlier chunks comes from a small per-chunk table.
    """
    d = distinct_records(records).select("kpartition", "koffset", "msg_ts").withColumn(
        "_chunk", F.floor(F.col("koffset") / F.lit(chunk))
    )
    in_chunk = Window.partitionBy("kpartition", "_chunk")
    within = d.withColumn(
        "_within", F.max("msg_ts").over(in_chunk.orderBy("koffset").rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_chunk_max", F.max("msg_ts").over(in_chunk))
    per_chunk = within.groupBy("kpartition", "_chunk").agg(F.max("_chunk_max").alias("_chunk_max"))
    earlier_chunks = per_chunk.withColumn(
        "_before",
        F.max("_chunk_max").over(
            Window.partitionBy("kpartition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("kpartition", "_chunk", "_before")
    seen = within.join(earlier_chunks, ["kpartition", "_chunk"], "left").withColumn(
        "max_seen_ts",
        F.when(F.col("_before").isNull(), F.col("_within"))
        .when(F.col("_within").isNull(), F.col("_before"))
        .otherwise(F.greatest("_within", "_before")),
    )
    lag_micros = F.unix_micros("max_seen_ts") - F.unix_micros("msg_ts")
    return (
        seen.filter(lag_micros > F.lit(seconds * 1_000_000))
        .select(
            "kpartition",
            "koffset",
            "msg_ts",
            "max_seen_ts",
            F.floor(lag_micros / F.lit(1_000_000)).cast("bigint").alias("lateness_s"),
        )
    )


def approx_symbols_per_interval(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols among valid messages per interval (HyperLogLog++)."""
    valid = valid_snapshots(decode_records(records))
    return valid.groupBy(batch_start(F.col("msg_ts")).alias("batch_start")).agg(
        F.approx_count_distinct("symb", rsd).cast("bigint").alias("n_symbols_est")
    )
