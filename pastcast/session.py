"""Session helpers: where scratch output goes, and settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is the folder every executor can reach; jobs write
    their intermediate tables and stream checkpoints below it.  When a local
    session has none, a fresh folder is created and registered as the
    session's checkpoint directory; on a cluster that is an error, because a
    folder of one machine is not visible to the others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="pastcast-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/pastcast/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_utc(spark: SparkSession) -> None:
    """Labels and batch boundaries are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for intermediate results that several branches of one plan read
    (queries, indexed history), so the work below them runs once.  The files
    live in the reliable checkpoint folder, so a lost executor does not lose
    them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def save_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Like ``materialize`` it computes once and cuts the lineage, but the copy
    has column pruning and a known size, so Spark can decide by that size
    whether a join may broadcast it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting for the length of a block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in the same run, on whatever file system it is."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
