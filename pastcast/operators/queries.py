"""Queries: the latest snapshot of each symbol, cut to its last m bars and scaled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pastcast.functions.series import array_sum, array_sum_sq, deviation_norm, minmax_scaled


def latest_snapshots(snaps: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per symbol (and per ``group`` columns, such as a batch) the snapshot with the
    greatest (msg_ts, kpartition, koffset).

    Ranked with a window group limit, which Spark also applies before the
    shuffle: a heavily quoted symbol sends one row per input partition, not
    all of its messages.
    """
    keys = (group or []) + ["symb"]
    w = Window.partitionBy(*keys).orderBy(F.col("msg_ts").desc(), F.col("kpartition").desc(), F.col("koffset").desc())
    return snaps.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_summary(latest: DataFrame) -> DataFrame:
    return latest.select(
        "symb",
        "kpartition",
        "koffset",
        "msg_ts",
        F.size("prices").cast("int").alias("n_bars"),
        F.element_at("labels", -1).alias("last_label"),
    )


def scale_query(latest: DataFrame, m: int) -> DataFrame:
    """The query of each latest snapshot with at least ``m`` bars: its last ``m``.

    Adds labels, prices (last m), scaled (NULL when flat), plus ``q_sum``
    and ``q_norm`` used for scoring.
    """
    q = (
        latest.filter(F.size("prices") >= m)
        .withColumn("labels", F.slice("labels", -m, m))
        .withColumn("prices", F.slice("prices", -m, m))
        .withColumn("_lo", F.array_min("prices"))
        .withColumn("_span", F.array_max("prices") - F.col("_lo"))
        .withColumn("scaled", minmax_scaled(F.col("prices"), F.col("_lo"), F.col("_span")))
        .withColumn("q_sum", array_sum(F.col("scaled")))
        .withColumn("q_norm", deviation_norm(F.col("q_sum"), array_sum_sq(F.col("scaled")), m))
    )
    return q.drop("_lo", "_span")
