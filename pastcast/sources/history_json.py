"""The price history as wide JSON text: one object per line, one field per day.

A line is valid when it is exactly one JSON object with a string ``symb``.
Its date fields that hold a price, in label order, are the symbol's bars.
When a symbol has several valid lines, the one with the greatest
(file_name, line_no) is used.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pastcast.sources.json_fields import (
    DATE_FIELD,
    count_date_fields,
    dated_prices,
    labels_of,
    one_object,
    parse_values,
    prices_of,
    rows_where,
    symb_of,
)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON text files as (file_name, line_no, line) rows; lines are numbered from 1 in each file.

    Large files are read in splits by several tasks.  A line's number is its
    place in its split plus the lines of the splits before it, which come from
    a table with one row per split.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    )
    splits = lines.groupBy("file_name", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select("file_name", "split", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(starts, ["file_name", "split"]).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def json_lines(packed: DataFrame) -> DataFrame:
    """Packed history (symb, labels, prices) as wide JSON text, one object per symbol in ``value``."""
    fields = F.transform(F.arrays_zip("labels", "prices"), lambda bar: F.concat(F.lit('"'), bar["labels"], F.lit('":'), bar["prices"].cast("string")))
    symb = F.substring(F.to_json(F.struct("symb")), 2, 1 << 30)
    return packed.select(F.concat(F.lit("{"), F.array_join(F.concat(fields, F.array(symb)), ",")).alias("value"))


def parse_lines(lines: DataFrame, field: str = DATE_FIELD) -> DataFrame:
    """Decode every line; adds symb, entries (sorted dated prices), n_fields and reason.

    reason, first rule that wins: 'empty' for empty or blank text,
    'not_one_object', 'no_symb'; NULL when the line is valid.
    """
    parsed = (
        lines.withColumn("_values", parse_values(F.col("line")))
        .withColumn("_obj", one_object(F.col("_values")))
        .withColumn("symb", symb_of(F.col("_obj"), F.col("line")))
    )
    reason = (
        F.when(F.col("line").rlike(r"^\s*$"), F.lit("empty"))
        .when(F.col("_obj").isNull(), F.lit("not_one_object"))
        .when(F.col("symb").isNull(), F.lit("no_symb"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("n_fields", count_date_fields(F.col("_obj"), field).cast("int"))
        .withColumn("entries", dated_prices(F.col("_obj"), field))
        .drop("_values", "_obj")
    )


def scan(lines: DataFrame) -> DataFrame:
    """Per valid line: symbol and the span of its date fields.

    n_fields counts fields named by 8-digit dates; n_prices those with a
    price; first_label and last_label the smallest and greatest priced labels.
    """
    p = rows_where(parse_lines(lines), F.col("reason").isNull(), ["file_name", "line_no", "symb", "n_fields", "entries"])
    return p.select(
        "file_name",
        "line_no",
        "symb",
        "n_fields",
        F.size("entries").cast("int").alias("n_prices"),
        F.try_element_at("entries", F.lit(1))["key"].alias("first_label"),
        F.try_element_at("entries", F.lit(-1))["key"].alias("last_label"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not one valid JSON object with a symbol, with the reason and length."""
    parsed = parse_lines(lines).withColumn("length", F.length("line").cast("int"))
    return rows_where(parsed, F.col("reason").isNotNull(), ["file_name", "line_no", "reason", "length"])


def chosen_lines(lines: DataFrame, field: str = DATE_FIELD) -> DataFrame:
    """Per symbol the valid line with the greatest (file_name, line_no)."""
    valid = rows_where(parse_lines(lines, field), F.col("reason").isNull(), ["file_name", "line_no", "symb", "entries"])
    w = Window.partitionBy("symb").orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    return valid.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def unpivot_prices(lines: DataFrame) -> DataFrame:
    """Long (symb, bar_label, price) rows from each symbol's chosen line."""
    return (
        chosen_lines(lines)
        .select("symb", F.inline("entries"))
        .select("symb", F.col("key").alias("bar_label"), F.col("value").try_cast("double").alias("price"))
    )


def packed_history(lines: DataFrame, n: int | None = None, field: str = DATE_FIELD) -> DataFrame:
    """One row per symbol: labels and prices of its last ``n`` bars (all when None), in label order."""
    entries = F.col("entries")
    kept = F.when(F.size(entries) > n, F.slice(entries, -n, n)).otherwise(entries) if n else entries
    chosen = chosen_lines(lines, field).withColumn("entries", kept)
    return chosen.select("symb", labels_of(F.col("entries")).alias("labels"), prices_of(F.col("entries")).alias("prices"))


def history_bars(lines: DataFrame) -> DataFrame:
    """The JSON history as indexed bars: symb, idx (0-based, label order), ts (label), price."""
    return packed_history(lines).select(
        "symb", F.posexplode(F.arrays_zip(F.col("labels").alias("ts"), F.col("prices").alias("price")))
    ).select("symb", F.col("pos").cast("int").alias("idx"), F.col("col.ts").alias("ts"), F.col("col.price").alias("price"))


def rolled_forward(lines: DataFrame, snaps: DataFrame, n: int) -> DataFrame:
    """The history with the prices of later snapshots, packed (symb, labels, prices), each symbol's last ``n`` bars.

    A day's price comes from the latest snapshot that holds the day, else from
    the old history.  So running it once, or day by day on its own output,
    ends in the same history.
    """
    old = unpivot_prices(lines).withColumn("source", F.struct(F.lit(None).cast("timestamp").alias("msg_ts"), F.lit(0).alias("kpartition"), F.lit(0).cast("bigint").alias("koffset")))
    # Within a topic partition one number tells the order, so Spark sums up the days of
    # all snapshots by hashing; ordered by a struct, it would sort every single price.
    time = F.coalesce(F.unix_micros("msg_ts"), F.lit(-(10**17))).cast("decimal(19,0)")
    order = (time * F.lit(Decimal(10**19)) + F.coalesce("koffset", F.lit(-1))).cast("decimal(38,0)")
    days = snaps.select(
        "symb", "msg_ts", "kpartition", "koffset", order.alias("order"),
        F.inline(F.arrays_zip(F.col("labels").alias("bar_label"), F.col("prices").alias("price"))),
    )
    latest = days.groupBy("symb", "bar_label", "kpartition").agg(
        F.max("msg_ts").alias("msg_ts"), F.max_by("koffset", "order").alias("koffset"), F.max_by("price", "order").alias("price")
    )
    new = latest.select("symb", F.struct("msg_ts", "kpartition", "koffset").alias("source"), "bar_label", "price")
    bars = old.unionByName(new).groupBy("symb", "bar_label").agg(F.max_by("price", "source").alias("price"))
    packed = bars.groupBy("symb").agg(F.sort_array(F.collect_list(F.struct("bar_label", "price"))).alias("bars"))
    last = F.when(F.size("bars") > n, F.slice("bars", -n, n)).otherwise(F.col("bars"))
    return packed.select("symb", last.alias("bars")).select("symb", F.col("bars.bar_label").alias("labels"), F.col("bars.price").alias("prices"))
