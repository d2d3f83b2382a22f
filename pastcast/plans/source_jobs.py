"""Jobs over the wide JSON history and the name records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pastcast import N_DEFAULT
from pastcast.functions.series import yyyymmdd
from pastcast.functions.text import nfc, squeezed
from pastcast.plans import inputs
from pastcast.sources import history_json, messages
from pastcast.sources import names as name_source
from pastcast.sources.tables import read_table
from pastcast.session import fresh_dir, save_table


def history_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid history line: symbol, date-field count, priced-field count and label span."""
    return history_json.scan(inputs.history_lines(spark, data_dir))


def history_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines that are not one JSON object with a string symbol, with the reason."""
    return history_json.quarantine(inputs.history_lines(spark, data_dir))


def unpivot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide history rows as long (symb, bar_label, price) rows."""
    return history_json.unpivot_prices(inputs.history_lines(spark, data_dir))


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day differences between the JSON history and the clean vendor bars.

    The bars are restricted to the label span of the JSON history and to
    symbols that appear in it; a full outer join on (symb, label) then shows
    days present on one side only and days whose prices differ.
    """
    left = history_json.unpivot_prices(inputs.history_lines(spark, data_dir))
    left = save_table(left.select("symb", "bar_label", F.col("price").alias("json_price")), "history-prices")
    lo = left.select(F.min("bar_label")).scalar()
    hi = left.select(F.max("bar_label")).scalar()
    right = inputs.clean(spark, data_dir).select(
        "symb", yyyymmdd(F.col("trade_date")).alias("bar_label"), F.col("price").alias("bar_price")
    )
    right = right.filter((F.col("bar_label") >= lo) & (F.col("bar_label") <= hi))
    right = right.join(left.select("symb").distinct(), "symb", "left_semi")
    both = left.join(right, ["symb", "bar_label"], "full_outer")
    kind = (
        F.when(F.col("bar_price").isNull(), F.lit("json_only"))
        .when(F.col("json_price").isNull(), F.lit("bars_only"))
        .when(F.col("json_price") != F.col("bar_price"), F.lit("differs"))
    )
    return both.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "symb", "bar_label", "json_price", "bar_price", "kind"
    )


def names_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current display name per symbol, kept exactly as stored."""
    return inputs.names(spark, data_dir)


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose name records disagree, or whose current name needs cleaning."""
    records = read_table(spark, data_dir, "symbol_names")
    counts = records.groupBy("symb").agg(F.count_distinct("name").cast("int").alias("n_names"))
    current = name_source.current_names(records).withColumnRenamed("name", "current")
    both = counts.join(current, "symb", "inner")
    flagged = both.withColumn(
        "needs_trim", F.coalesce(F.col("current") != squeezed(F.col("current")), F.lit(False))
    ).withColumn("not_nfc", F.coalesce(F.col("current") != nfc(F.col("current")), F.lit(False)))
    return flagged.filter((F.col("n_names") > 1) | F.col("needs_trim") | F.col("not_nfc")).select(
        "symb", "n_names", "current", "needs_trim", "not_nfc"
    )


def names_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the name records as one JSON array file and read them back as (symb, name)."""
    out = fresh_dir(spark, "names-json")
    name_source.write_names_json_array(read_table(spark, data_dir, "symbol_names"), out)
    return name_source.read_names_json_array(spark, out)


def history_roll_forward(spark: SparkSession, data_dir: str, n: int = N_DEFAULT) -> DataFrame:
    """Write the history with the live days added, as the files that the next run starts from; returns what they hold."""
    out = fresh_dir(spark, "rolled-history")
    snaps = messages.snapshots(inputs.records(spark, data_dir), dedup=False)
    rolled = history_json.rolled_forward(inputs.history_lines(spark, data_dir), snaps, n)
    history_json.json_lines(rolled).write.text(out)
    return history_json.unpivot_prices(history_json.read_text_lines(spark, out))
