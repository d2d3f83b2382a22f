"""Helpers to compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

#: The folder that holds sf0.001, sf0.01 and sf0.1.
DATA = os.environ["TEST_DATA_DIR"]
TABLES = ["daily_bars", "quote_messages", "symbol_names", "history_json"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if math.isnan(v):
            return None
        r = round(float(v), digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    out = [tuple(_norm(v, digits) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return rows(df.toPandas(), digits)


def duck_rows(con, sql: str, columns: list[str], digits: int = 6) -> list[tuple]:
    pdf = con.execute(sql).df()
    return rows(pdf[columns], digits)
