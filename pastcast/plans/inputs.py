"""Derived inputs shared by the jobs: clean bars, history, windows, queries, names.

Each function takes the session and the folder holding the tables, and
returns a lazy DataFrame; only ``latest`` and ``queries`` look through the
messages at once, to find the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pastcast import M_DEFAULT, N_DEFAULT
from pastcast.operators import bars as bars_ops
from pastcast.operators import queries as query_ops
from pastcast.operators import windows as window_ops
from pastcast.session import save_table
from pastcast.sources import history_json, messages
from pastcast.sources import names as name_source
from pastcast.sources.tables import read_table, spread_if_narrow


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars_ops.clean_bars(daily_bars(spark, data_dir))


def history(spark: SparkSession, data_dir: str, n_max: int | None = N_DEFAULT) -> DataFrame:
    """(symb, idx, ts = trade_date, price): the last ``n_max`` clean bars per symbol."""
    return window_ops.history_from_clean(clean(spark, data_dir), n_max)


def series(spark: SparkSession, data_dir: str, n_max: int = N_DEFAULT) -> DataFrame:
    """The same bars as ``history``, one row of arrays per symbol."""
    return bars_ops.recent_series(clean(spark, data_dir), n_max)


def windows(spark: SparkSession, data_dir: str, m: int = M_DEFAULT, n_max: int | None = N_DEFAULT) -> DataFrame:
    return window_ops.prepared_windows(history(spark, data_dir, n_max), m)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumed snapshot records; decoding them is per-row work, so a narrow scan is spread."""
    return spread_if_narrow(read_table(spark, data_dir, "quote_messages"))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.snapshots(records(spark, data_dir))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid snapshot per symbol; copies need no removal to pick a maximum.

    Messages are long, so the latest are found by their places in the topic,
    and only those are decoded as a whole: no task sorts or sends all prices.
    The places are stored, so that Spark knows their size and can broadcast them.
    """
    newest = save_table(messages.latest_places(records(spark, data_dir)), "latest-places")
    chosen = messages.records_at(read_table(spark, data_dir, "quote_messages"), newest)
    return query_ops.latest_snapshots(messages.snapshots(chosen, dedup=False))


def queries(spark: SparkSession, data_dir: str, m: int = M_DEFAULT) -> DataFrame:
    return query_ops.scale_query(latest(spark, data_dir), m)


def names(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_source.current_names(read_table(spark, data_dir, "symbol_names"))


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_if_narrow(read_table(spark, data_dir, "history_json"))


def json_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """(symb, idx, ts = label, price) from the wide JSON history."""
    return history_json.history_bars(history_lines(spark, data_dir))
