"""Daily bars: cleaning the vendor feed, merging loads, and per-symbol views.

The raw feed repeats rows, delivers corrections as later loads of the same
(symb, trade_date), and sometimes sends no price.  Every job here partitions
the feed by symbol once; later windows and aggregates keyed by symbol (or by
symbol and day) reuse that partitioning instead of shuffling again.  A
symbol's bars are bounded by the trading calendar, so no symbol group grows
with the size of the feed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pastcast.functions.series import truncate6, yyyymmdd


def _versions(daily_bars: DataFrame) -> DataFrame:
    """Rank the loads of each (symb, trade_date), newest first; rank 1 is valid."""
    by_day = Window.partitionBy("symb", "trade_date").orderBy(F.col("loaded_at").desc())
    return (
        daily_bars.repartition("symb")
        .withColumn("_rank", F.row_number().over(by_day))
        .withColumn("_newest", F.max("loaded_at").over(Window.partitionBy("symb", "trade_date")))
    )


def clean_bars(daily_bars: DataFrame) -> DataFrame:
    """One valid bar per (symb, trade_date).

    The row with the greatest ``loaded_at`` wins; identical repeats count
    once.  A winning row without a price removes the day (an older price is
    not used).  Columns: symb, trade_date, price (double), volume, loaded_at.
    """
    return _valid(_versions(daily_bars))


def _valid(v: DataFrame) -> DataFrame:
    return v.filter((F.col("_rank") == 1) & F.col("close_price").isNotNull()).select(
        "symb",
        "trade_date",
        F.col("close_price").cast("double").alias("price"),
        "volume",
        "loaded_at",
    )


def rejected_bars(daily_bars: DataFrame) -> DataFrame:
    """Rows of the feed that ``clean_bars`` does not keep, with the reason.

    reason: 'repeat' for a second copy of a row, 'superseded' for an older
    load of a day that was loaded again, 'null_price' for a winning row
    without a price.
    """
    return _rejected(_versions(daily_bars))


def _rejected(v: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("_rank") == 1, F.when(F.col("close_price").isNull(), F.lit("null_price")))
        .when(F.col("loaded_at") == F.col("_newest"), F.lit("repeat"))
        .otherwise(F.lit("superseded"))
    )
    return (
        v.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("symb", "trade_date", "close_price", "volume", "loaded_at", "reason")
    )


def write_clean_bars(daily_bars: DataFrame, clean_path: str, rejects_path: str) -> None:
    """Write the clean bars table and the set-aside rows, each clustered by symbol.

    Both paths must not exist yet; nothing already there is replaced.  The
    feed is read and shuffled once for both.
    """
    versions = _versions(daily_bars).persist(StorageLevel.DISK_ONLY)
    try:
        _valid(versions).sortWithinPartitions("symb", "trade_date").write.parquet(clean_path)
        _rejected(versions).write.parquet(rejects_path)
    finally:
        versions.unpersist()


def latest_loads(loads: DataFrame) -> DataFrame:
    """Per (symb, trade_date) the row with the greatest loaded_at, NULL prices kept."""
    by_day = Window.partitionBy("symb", "trade_date").orderBy(F.col("loaded_at").desc())
    return (
        loads.withColumn("_rank", F.row_number().over(by_day))
        .filter(F.col("_rank") == 1)
        .select("symb", "trade_date", "close_price", "volume", "loaded_at")
    )


def merge_loads(table: DataFrame | None, loads: DataFrame) -> DataFrame:
    """Upsert ``loads`` into a keyed bars table: per key the newest load wins.

    The merge is commutative and idempotent: merging the same rows again,
    or merging loads in a different grouping, gives the same table.
    """
    cols = ["symb", "trade_date", "close_price", "volume", "loaded_at"]
    rows = loads.select(*cols) if table is None else table.select(*cols).unionByName(loads.select(*cols))
    return latest_loads(rows)


def bars_quality(daily_bars: DataFrame) -> DataFrame:
    """Per-symbol data-quality counts of the raw feed.

    n_rows all rows; n_repeats copies beyond the first; n_corrected days
    loaded at two or more distinct times; n_null_price days whose winning
    row has no price; n_late distinct rows loaded more than one day after the
    trade date's midnight UTC; n_bars the symbol's clean bars.
    """
    rows = (
        daily_bars.repartition("symb")
        .groupBy("symb", "trade_date", "loaded_at")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("close_price").alias("close_price"))
    )
    late = F.col("loaded_at") > F.to_timestamp(F.col("trade_date")) + F.expr("INTERVAL 1 DAY")
    days = rows.groupBy("symb", "trade_date").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max_by(F.col("close_price"), F.col("loaded_at")).alias("winner_price"),
        F.sum(F.when(late, 1).otherwise(0)).alias("n_late"),
    )
    return days.groupBy("symb").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_repeats").cast("bigint").alias("n_repeats"),
        F.sum(F.when(F.col("n_versions") > 1, 1).otherwise(0)).cast("bigint").alias("n_corrected"),
        F.sum(F.when(F.col("winner_price").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null_price"),
        F.sum("n_late").cast("bigint").alias("n_late"),
        F.sum(F.when(F.col("winner_price").isNotNull(), 1).otherwise(0)).cast("bigint").alias("n_bars"),
    )


def time_axis(clean: DataFrame) -> DataFrame:
    """Give each clean bar its 0-based position in its symbol's date order."""
    w = Window.partitionBy("symb").orderBy("trade_date")
    return clean.select(
        "symb",
        "trade_date",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        yyyymmdd(F.col("trade_date")).alias("label"),
    )


def price_series(clean: DataFrame) -> DataFrame:
    """Pack each symbol's clean bars into date-ordered arrays of dates and prices."""
    packed = clean.groupBy("symb").agg(F.sort_array(F.collect_list(F.struct("trade_date", "price"))).alias("_bars"))
    return packed.select(
        "symb",
        F.transform("_bars", lambda b: b["trade_date"]).alias("dates"),
        F.transform("_bars", lambda b: b["price"]).alias("prices"),
        F.size("_bars").cast("int").alias("n"),
    )


def recent_series(clean: DataFrame, n_max: int) -> DataFrame:
    """Each symbol's last ``n_max`` clean bars as date-ordered arrays: symb, dates, prices."""
    first = F.greatest(F.lit(1), F.col("n") - n_max + 1)
    return price_series(clean).select("symb", *[F.slice(c, first, n_max).alias(c) for c in ("dates", "prices")])


def symbol_universe(clean: DataFrame) -> DataFrame:
    """Symbols with at least one clean bar, with their bar count and date span."""
    return clean.groupBy("symb").agg(
        F.count(F.lit(1)).cast("int").alias("n_bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def day_ratios(clean: DataFrame) -> DataFrame:
    """Day-over-day price ratio of every bar but a symbol's first, and its 6-decimal floor."""
    w = Window.partitionBy("symb").orderBy("trade_date")
    x = F.col("price") / F.lag("price").over(w)
    return (
        clean.select("symb", "trade_date", x.alias("x"))
        .filter(F.col("x").isNotNull())
        .withColumn("t", truncate6(F.col("x")))
    )


def flat_stretches(clean: DataFrame, m: int, n_max: int | None, min_bars: int = 5) -> DataFrame:
    """Runs of at least ``min_bars`` equal consecutive prices (trading halts).

    n_flat_windows counts the length-``m`` windows of the searched history
    (the last ``n_max`` bars) that lie wholly inside the run; such windows
    cannot be scaled and are never scored.
    """
    order = Window.partitionBy("symb").orderBy("trade_date")
    newest_first = Window.partitionBy("symb").orderBy(F.col("trade_date").desc())
    flagged = (
        clean.withColumn("_change", F.when(F.lag("price").over(order) == F.col("price"), 0).otherwise(1))
        .withColumn("_run", F.sum("_change").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_in_hist", F.row_number().over(newest_first) <= F.lit(n_max) if n_max else F.lit(True))
    )
    runs = flagged.groupBy("symb", "_run").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_bars"),
        F.first("price").alias("price"),
        F.sum(F.col("_in_hist").cast("int")).alias("_n_hist"),
    )
    return runs.filter(F.col("n_bars") >= min_bars).select(
        "symb",
        "start_date",
        "end_date",
        "n_bars",
        "price",
        F.greatest(F.lit(0), F.col("_n_hist") - F.lit(m - 1)).cast("int").alias("n_flat_windows"),
    )
