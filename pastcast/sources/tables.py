"""Parquet tables in a data folder, read in batch or as a stream."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pastcast.session import ensure_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of parts)."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def read_if_exists(load: Callable[[], DataFrame], schema: str) -> DataFrame:
    """The table that ``load`` reads, or an empty one if its path does not exist yet; other errors are raised."""
    try:
        return load()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return SparkSession.active().createDataFrame([], schema)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path is a single file, on whatever file system it is."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile()


def table_bytes(spark: SparkSession, base_dir: str, name: str) -> int:
    """Size of the table's files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(place).getLength()


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a parquet table as a file stream.

    A folder of parts is streamed as it is; a single file is streamed from
    its folder with a glob filter, so new files named like it are picked up.
    """
    ensure_utc(spark)
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(os.path.dirname(path))
    return reader.parquet(path)


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread a scan over the session's cores when it yields fewer partitions.

    A small table stored as one row group is read by a single task; the
    per-row decoding that follows is the expensive part, so such a scan is
    redistributed round-robin.  A large input already has more splits than
    cores and is left as it is, with no extra shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
