"""Jobs over the consumed snapshot messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pastcast.operators import queries as query_ops
from pastcast.plans import inputs
from pastcast.sources import messages
from pastcast.session import fresh_dir

TOPIC = "quote-snapshots"


def decode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid message as a snapshot: symbol, ordered labels and prices."""
    return inputs.snapshots(spark, data_dir)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages that cannot be decoded to their own table, and return it."""
    out = fresh_dir(spark, "message-quarantine")
    messages.quarantine(inputs.records(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write decoded long-form bars and the quarantine; return the bars."""
    out = fresh_dir(spark, "snapshot-ingest")
    messages.ingest(inputs.records(spark, data_dir), f"{out}/bars", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/bars")


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per message, replays and producer retries removed, with copy counts."""
    return messages.producer_retries_removed(inputs.records(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol the most recent valid snapshot."""
    return query_ops.latest_summary(inputs.latest(spark, data_dir))


def filter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshots flagged by whether their exact symbol has a usable history."""
    from pastcast.operators.bars import symbol_universe

    universe = symbol_universe(inputs.clean(spark, data_dir)).select("symb", F.lit(True).alias("has_history"))
    latest = query_ops.latest_summary(inputs.latest(spark, data_dir))
    return latest.join(universe, "symb", "left").select(
        "symb", "kpartition", "koffset", "msg_ts", F.coalesce("has_history", F.lit(False)).alias("has_history")
    )
