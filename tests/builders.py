"""Small inputs built inside the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

BASE_TS = dt.datetime(2020, 4, 6, 1, 0, 0)


def history_lines(spark, series: dict[str, list[float]], start=dt.date(2010, 3, 1)):
    """One wide JSON line per symbol with consecutive weekday labels."""
    rows = []
    for i, (symb, prices) in enumerate(series.items()):
        d, obj = start, {}
        for p in prices:
            while d.weekday() >= 5:
                d += dt.timedelta(days=1)
            obj[d.strftime("%Y%m%d")] = p
            d += dt.timedelta(days=1)
        obj["symb"] = symb
        rows.append(("hist-0.json", i + 1, json.dumps(obj, separators=(",", ":"))))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def snapshot_value(symb: str, prices: list[float], start=dt.date(2020, 4, 1)) -> bytes:
    d, obj = start, {}
    for p in prices:
        while d.weekday() >= 5:
            d += dt.timedelta(days=1)
        obj[d.strftime("%Y%m%d")] = p
        d += dt.timedelta(days=1)
    obj["symb"] = symb
    return json.dumps(obj, separators=(",", ":")).encode()


def records(spark, values: list[bytes | None], seconds_apart: int = 10, partition: int = 0):
    rows = [
        (partition, i, BASE_TS + dt.timedelta(seconds=i * seconds_apart), "quote-snapshots", None, v)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "kpartition int, koffset bigint, msg_ts timestamp, topic string, msg_key binary, msg_value binary"
    )


def names(spark, pairs: list[tuple[str, str | None]]):
    rows = [(s, n, dt.datetime(2019, 1, 1)) for s, n in pairs]
    return spark.createDataFrame(rows, "symb string, name string, updated_at timestamp")
