"""A sink for streaming aggregations in update mode.

Each trigger's updated rows are written under ``trigger=<id>``, overwriting
that folder, so a replayed trigger writes the same files.  Reading keeps,
per key, the row of the greatest trigger: the current value of the
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pastcast.sources.tables import read_if_exists


class ChangesLog:
    def __init__(self, path: str):
        self.path = path

    def write(self, rows: DataFrame, trigger_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/trigger={trigger_id}")

    def current(self, spark: SparkSession, keys: list[str], empty_schema: str) -> DataFrame:
        schema = f"{empty_schema}, trigger bigint"
        rows = read_if_exists(lambda: spark.read.schema(schema).parquet(self.path), schema)
        w = Window.partitionBy(*keys).orderBy(F.col("trigger").desc())
        return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "trigger")
