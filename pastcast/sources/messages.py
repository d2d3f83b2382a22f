"""Snapshot messages consumed from the quote topic.

A record is (kpartition, koffset, msg_ts, topic, msg_key, msg_value).  A
consumer may read a record twice (same partition and offset); a producer may
send a value twice (new offset).  A valid value is one JSON object with a
string ``symb`` and at least one date field holding a price; the date
fields, in label order, are the snapshot's bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pastcast.sources.json_fields import dated_prices, labels_of, one_object, parse_values, prices_of, rows_where, symb_of
from pastcast.sources.plain_messages import decode_plain

RECORD_COLUMNS = ["kpartition", "koffset", "msg_ts", "msg_key", "msg_value"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (kpartition, koffset) once: records read twice are identical copies."""
    return records.dropDuplicates(["kpartition", "koffset"])


def decode_records(records: DataFrame) -> DataFrame:
    """Decode every record; adds symb, labels, prices and ``reason`` (NULL when valid).

    reason, first rule that applies: 'null_value', 'not_one_object',
    'no_symb', 'no_prices'.  Plain messages are decoded by the batch, and only
    the others are parsed one by one.
    """
    plain = F.col("_plain")
    decoded = (
        records.withColumn("_text", F.col("msg_value").cast("string"))
        .withColumn("_plain", decode_plain(F.col("msg_value").cast("binary")))
        .withColumn("_values", F.when(plain.isNull() & F.is_valid_utf8("_text"), parse_values(F.col("_text"))))
        .withColumn("_obj", one_object(F.col("_values")))
        .withColumn("symb", F.coalesce(plain["symb"], symb_of(F.col("_obj"), F.col("_text"))))
        .withColumn("_entries", dated_prices(F.col("_obj")))
    )
    reason = (
        F.when(plain.isNotNull(), F.lit(None))
        .when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(F.col("_obj").isNull(), F.lit("not_one_object"))
        .when(F.col("symb").isNull(), F.lit("no_symb"))
        .when(F.size("_entries") == 0, F.lit("no_prices"))
    )
    return (
        decoded.withColumn("reason", reason)
        .withColumn("labels", F.coalesce(plain["labels"], labels_of(F.col("_entries"))))
        .withColumn("prices", F.coalesce(plain["prices"], prices_of(F.col("_entries"))))
        .drop("_plain", "_values", "_obj", "_entries")
    )


SNAPSHOT_COLUMNS = ["kpartition", "koffset", "msg_ts", "symb", "labels", "prices"]
QUARANTINE_COLUMNS = ["kpartition", "koffset", "msg_ts", "reason", "raw"]


def valid_snapshots(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The decoded records that are valid, as snapshot rows (plus ``extra`` columns)."""
    return rows_where(decoded, F.col("reason").isNull(), SNAPSHOT_COLUMNS + (extra or []))


def invalid_records(decoded: DataFrame) -> DataFrame:
    """The decoded records that are not valid, with the reason and the raw text."""
    return rows_where(decoded.withColumn("raw", F.col("_text")), F.col("reason").isNotNull(), QUARANTINE_COLUMNS)


def snapshots(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Valid messages as snapshots: kpartition, koffset, msg_ts, symb, labels, prices.

    A record read twice is an identical copy, so jobs that only pick the
    latest snapshot may pass ``dedup=False`` and skip the shuffle that
    removes copies.
    """
    rows = distinct_records(records) if dedup else records
    return valid_snapshots(decode_records(rows))


PLACE = ["msg_ts", "kpartition", "koffset"]


def latest_places(records: DataFrame) -> DataFrame:
    """Place (msg_ts, kpartition, koffset) of every symbol's latest valid message."""
    valid = rows_where(decode_records(records), F.col("reason").isNull(), ["symb", *PLACE])
    return valid.groupBy("symb").agg(F.max(F.struct(*PLACE)).alias("latest")).select("latest.*")


def records_at(records: DataFrame, places: DataFrame) -> DataFrame:
    """The records at the given places; nulls are equal."""
    wanted = places.select(*[F.col(c).alias(f"_{c}") for c in PLACE])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE]
    return records.join(wanted, same, "left_semi")


def quarantine(records: DataFrame) -> DataFrame:
    """Messages that cannot be decoded: kpartition, koffset, msg_ts, reason, raw text."""
    return invalid_records(decode_records(distinct_records(records)))


def snapshot_bars(snaps: DataFrame) -> DataFrame:
    """Long form of snapshots: one row per valid date field, with its 0-based position."""
    return snaps.select(
        "kpartition",
        "koffset",
        "msg_ts",
        "symb",
        F.posexplode(F.arrays_zip(F.col("labels").alias("bar_label"), F.col("prices").alias("price"))),
    ).select(
        "kpartition",
        "koffset",
        "msg_ts",
        "symb",
        F.col("col.bar_label").alias("bar_label"),
        F.col("col.price").alias("price"),
        F.col("pos").cast("int").alias("pos"),
    )


def ingest(records: DataFrame, bars_path: str, quarantine_path: str) -> None:
    """Write decoded long-form bars and the quarantine of invalid messages (new paths only)."""
    decoded = decode_records(distinct_records(records)).cache()
    try:
        snapshot_bars(valid_snapshots(decoded)).write.parquet(bars_path)
        invalid_records(decoded).write.parquet(quarantine_path)
    finally:
        decoded.unpersist()


def producer_retries_removed(records: DataFrame) -> DataFrame:
    """One record per message: a retry (same partition, msg_ts, key and value) counts once.

    The kept record is the one with the smallest offset; ``copies`` is how
    many distinct records it stands for.
    """
    return (
        distinct_records(records)
        .groupBy("kpartition", "msg_ts", "msg_key", "msg_value")
        .agg(F.min("koffset").alias("koffset"), F.count(F.lit(1)).cast("int").alias("copies"))
        .select("kpartition", "koffset", "msg_ts", "copies")
    )


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    group_id: str,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of records in this module's layout.

    Offsets are tracked by the streaming checkpoint, not committed to Kafka,
    so a restart resumes exactly where the last completed batch ended.
    Needs the spark-sql-kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group_id)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
        .load()
    )
    return from_kafka_columns(raw)


def from_kafka_columns(raw: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the record layout used here."""
    return raw.select(
        F.col("partition").alias("kpartition"),
        F.col("offset").alias("koffset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, each (kpartition, koffset) once, payload unchanged."""
    return distinct_records(records.filter(F.col("topic") == topic)).select(
        "kpartition", "koffset", "msg_ts", "msg_key", "msg_value"
    )
