"""Jobs over the daily bar feed: cleaning, merging, quality and per-symbol views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pastcast import M_DEFAULT, N_DEFAULT
from pastcast.operators import bars as bars_ops
from pastcast.plans import inputs
from pastcast.session import fresh_dir


def bars_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean bars and the set-aside rows, and return the clean table."""
    out = fresh_dir(spark, "bars-clean")
    bars_ops.write_clean_bars(inputs.daily_bars(spark, data_dir), f"{out}/clean", f"{out}/rejected")
    return spark.read.parquet(f"{out}/clean")


def bars_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a keyed bars table, one load year at a time, then rerun one year.

    Each merge reads the current table and the new loads, keeps the newest
    row per (symb, trade_date), and writes the result as the table's next
    version; rerunning a load changes nothing.  The feed is read once, into
    one folder per load year.
    """
    from pastcast.operators.merge import BarsTable

    staged = fresh_dir(spark, "loads")
    feed = inputs.daily_bars(spark, data_dir).withColumn("load_year", F.year("loaded_at"))
    feed.write.partitionBy("load_year").parquet(staged)
    loads = spark.read.schema(feed.schema).parquet(staged)
    table = BarsTable(spark, fresh_dir(spark, "bars-table"))
    years = [r[0] for r in loads.select("load_year").distinct().orderBy("load_year").collect()]
    for y in [*years, *years[-1:]]:
        table.merge(loads.filter(F.col("load_year").eqNullSafe(y)))
    return table.read()


def bars_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol quality counts of the raw feed."""
    return bars_ops.bars_quality(inputs.daily_bars(spark, data_dir))


def time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars_ops.time_axis(inputs.clean(spark, data_dir))


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars_ops.price_series(inputs.clean(spark, data_dir))


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars_ops.symbol_universe(inputs.clean(spark, data_dir))


def truncate6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-decimal floor of every day-over-day price ratio."""
    return bars_ops.day_ratios(inputs.clean(spark, data_dir))


def flat_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars_ops.flat_stretches(inputs.clean(spark, data_dir), M_DEFAULT, N_DEFAULT)
