"""A keyed bars table that vendor loads are merged into.

The table is parquet, partitioned by trade month.  A merge touches only the
months its loads fall in: it reads those partitions, keeps the newest row per
(symb, trade_date) among old and new rows, and overwrites exactly those
partitions (dynamic partition overwrite).  The merged rows are checkpointed
first, so the write never reads the files it replaces.  Merging is
commutative and idempotent, so reruns and any grouping of loads converge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pastcast.operators.bars import merge_loads
from pastcast.session import checkpoint_root
from pastcast.sources.tables import read_if_exists

COLUMNS = ["symb", "trade_date", "close_price", "volume", "loaded_at"]
SCHEMA = "symb string, trade_date date, close_price bigint, volume bigint, loaded_at timestamp"


class BarsTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        checkpoint_root(spark)

    def _current(self) -> DataFrame:
        return read_if_exists(lambda: self.spark.read.parquet(self.path), f"{SCHEMA}, trade_month string")

    def read(self) -> DataFrame:
        return self._current().select(*COLUMNS)

    def merge(self, loads: DataFrame) -> None:
        month = F.date_format("trade_date", "yyyyMM")
        new = loads.select(*COLUMNS)
        months = new.select(month.alias("trade_month")).distinct()
        current = self._current().join(months, "trade_month", "left_semi").select(*COLUMNS)
        merged = merge_loads(current, new).withColumn("trade_month", month).checkpoint()
        (
            merged.hint("rebalance", "trade_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trade_month")
            .parquet(self.path)
        )
