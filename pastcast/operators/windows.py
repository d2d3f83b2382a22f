"""History series, sliding windows and their min-max scaling.

A history is a DataFrame of bars ``(symb, idx, ts, price)`` with ``idx``
0-based in time order.  Windows are produced by one window operator
partitioned by symbol: the frame ``idx .. idx + m - 1`` yields each window's
prices, minimum and maximum in a single pass.  The output stays
hash-partitioned by symbol, so scoring and ranking downstream do not shuffle
the windows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pastcast.functions.series import array_sum, array_sum_sq, deviation_norm, minmax_scaled


def index_last_bars(bars: DataFrame, n_max: int | None, ts: str = "ts") -> DataFrame:
    """Keep each symbol's last ``n_max`` bars (all when None) and number them 0..n-1.

    The per-symbol limit is planned as a window group limit, which is also
    applied before the shuffle, so only ``n_max`` rows per symbol and input
    partition move.
    """
    kept = bars
    if n_max:
        newest_first = Window.partitionBy("symb").orderBy(F.col(ts).desc())
        kept = bars.withColumn("_rank", F.row_number().over(newest_first)).filter(F.col("_rank") <= n_max).drop("_rank")
    oldest_first = Window.partitionBy("symb").orderBy(ts)
    return kept.withColumn("idx", (F.row_number().over(oldest_first) - 1).cast("int"))


def history_from_clean(clean: DataFrame, n_max: int | None) -> DataFrame:
    """The searched history of daily bars: (symb, idx, ts = trade_date, price)."""
    return index_last_bars(clean.select("symb", F.col("trade_date").alias("ts"), "price"), n_max)


def sliding_windows(history: DataFrame, m: int, more: list[str] | None = None) -> DataFrame:
    """All full windows of ``m`` consecutive bars, stride one.

    Columns: symb, start_idx, start_ts, end_ts, prices (array of m), lo, hi.
    A symbol with n bars yields max(0, n - m + 1) windows.  ``more`` names
    columns of a window's first bar to keep.
    """
    frame = Window.partitionBy("symb").orderBy("idx").rowsBetween(0, m - 1)
    return (
        history.select(
            "symb",
            F.col("idx").alias("start_idx"),
            F.col("ts").alias("start_ts"),
            F.last("ts").over(frame).alias("end_ts"),
            F.collect_list("price").over(frame).alias("prices"),
            F.min("price").over(frame).alias("lo"),
            F.max("price").over(frame).alias("hi"),
            F.count(F.lit(1)).over(frame).alias("_n"),
            *(more or []),
        )
        .filter(F.col("_n") == m)
        .drop("_n")
    )


def with_span(windows: DataFrame) -> DataFrame:
    return windows.withColumn("span", F.col("hi") - F.col("lo"))


def scale_windows(windows: DataFrame) -> DataFrame:
    """Add ``span`` and ``scaled``: each window scaled by its own extremes, 6 decimals, NULL if flat."""
    w = with_span(windows)
    return w.withColumn("scaled", minmax_scaled(F.col("prices"), F.col("lo"), F.col("span")))


def with_window_norms(scaled: DataFrame, m: int) -> DataFrame:
    """Add ``w_sum`` and ``w_norm``: the scaled window's sum and the norm of its deviations."""
    return scaled.withColumn("w_sum", array_sum(F.col("scaled"))).withColumn(
        "w_norm", deviation_norm(F.col("w_sum"), array_sum_sq(F.col("scaled")), m)
    )


def prepared_windows(history: DataFrame, m: int) -> DataFrame:
    """Scaled candidate windows ready for scoring: symb, start_idx, start_ts, end_ts, prices, scaled, w_sum, w_norm."""
    return with_window_norms(scale_windows(sliding_windows(history, m)), m).select(
        "symb", "start_idx", "start_ts", "end_ts", "prices", "scaled", "w_sum", "w_norm"
    )
