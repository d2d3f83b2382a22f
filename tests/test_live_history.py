"""Minute bars, rolled-forward history, match revisions and the application's settings (all values are made up for the tests)."""

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import builders
import compare
from pastcast.operators.revisions import match_revisions
from pastcast.plans import stream_jobs
from pastcast.sources import history_json, messages
from pastcast.streaming.minute_bars import minute_bars

DAY = dt.datetime(2020, 4, 6)
RECORDS = "kpartition int, koffset bigint, msg_ts timestamp, topic string, msg_key binary, msg_value binary"


def quote(symb, price, label="20200406", **more):
    return json.dumps({label: price, "symb": symb, **more}).encode()


def test_minute_bars_worked_out_by_hand(spark, tmp_path):
    at = lambda seconds: DAY + dt.timedelta(seconds=seconds)
    rows = [
        (0, 1, at(5), "t", b"A", quote("A", 10)),
        (0, 2, at(5), "t", b"A", quote("A", 12)),
        (0, 3, at(5), "t", b"A", quote("A", 10)),  # a retry of the first: it is not the close
        (1, 0, at(59), "t", None, quote("A", 7)),
        (0, 4, at(30), "t", b"A", quote("A", 15)),
        (0, 4, at(30), "t", b"A", quote("A", 15)),  # read twice
        (0, 5, at(60), "t", b"A", quote("A", 9)),
        (0, 6, at(61), "t", b"A", quote("A", 99, "20200403")),  # no price of its day
        (0, 7, at(1), "t", b"B", quote("B", 3.5)),
        (0, 8, at(2), "t", b"B", b"nope"),
    ]
    expected = [("A", at(0), 10.0, 15.0, 7.0, 7.0, 4), ("A", at(60), 9.0, 9.0, 9.0, 9.0, 1), ("B", at(0), 3.5, 3.5, 3.5, 3.5, 1)]
    records = spark.createDataFrame(rows, RECORDS)
    assert sorted(map(tuple, minute_bars(records).collect())) == expected
    random.Random(1).shuffle(rows)
    for row in rows:
        spark.createDataFrame([row], RECORDS).coalesce(1).write.mode("append").parquet(str(tmp_path / "quote_messages.parquet"))
    streamed = stream_jobs.minute_bars(spark, str(tmp_path), max_files_per_trigger=4)
    assert sorted(map(tuple, streamed.collect())) == expected


def test_minute_report_finds_an_earlier_copy(spark):
    rnd = random.Random(4)
    prices = [float(rnd.randrange(100, 200)) for _ in range(60)]
    prices[50:] = [2 * p for p in prices[7:17]]
    labels = [(DAY + dt.timedelta(minutes=3 * k)).strftime("%Y%m%d%H%M") for k in range(60)]
    packed = spark.createDataFrame([("A", labels, prices), ("short", labels[:5], prices[:5])], "symb string, labels array<string>, prices array<double>")
    rows = stream_jobs.minute_report(packed, builders.names(spark, [("A", "One")]), 10, 45).collect()
    assert sorted((r.rt_date, r.hist_date) for r in rows) == list(zip(labels[50:], labels[7:17], strict=True))
    assert {(r.name, r.version, round(r.similarity, 9)) for r in rows} == {("One", labels[-1], 1.0)}


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    for name, n in (("a.json", 500), ("b.json", 3)):
        (tmp_path / name).write_text("".join(f"{name} {k}\n" for k in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines = history_json.read_text_lines(spark, str(tmp_path))
        assert lines.where(F.col("line") != F.concat_ws(" ", "file_name", "line_no")).count() == 0
        assert lines.count() == 503 and lines.select("line_no").distinct().count() == 500
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rolling_forward_once_or_day_by_day(spark):
    lines = spark.createDataFrame([("f", 1, '{"20200401":1,"20200402":2,"20200403":3,"symb":"A"}'), ("f", 2, '{"20200401":5,"symb":"old \\"x\\""}')], "file_name string, line_no int, line string")
    day = dt.timedelta(days=1)
    rows = [
        (0, 1, DAY, "t", None, quote("A", 40, "20200406")),
        (0, 2, DAY + dt.timedelta(hours=1), "t", None, quote("A", 41, "20200406")),
        (0, 3, DAY + day, "t", None, quote("A", 50, "20200407", **{"20200406": 42, "20200403": None})),
        (0, 4, DAY + day, "t", None, quote("new", 8, "20200407")),
    ]
    records = spark.createDataFrame(rows, RECORDS)

    def roll(old, part):
        text = history_json.json_lines(history_json.rolled_forward(old, messages.snapshots(part), 4))
        return text.select(F.lit("g").alias("file_name"), F.lit(1).alias("line_no"), F.col("value").alias("line"))

    once = roll(lines, records)
    daily = roll(roll(lines, records.where("msg_ts < '2020-04-07'")), records.where("msg_ts >= '2020-04-07'"))
    expected = [("A", "20200402", 2.0), ("A", "20200403", 3.0), ("A", "20200406", 42.0), ("A", "20200407", 50.0), ("new", "20200407", 8.0), ('old "x"', "20200401", 5.0)]
    for found in (once, daily):
        assert sorted(map(tuple, history_json.unpivot_prices(found).collect())) == expected


def test_revisions_equal_a_search_per_day(spark):
    rnd = random.Random(7)
    first, m, n = dt.date(2020, 1, 1), 5, 20
    loads, queries = [], []
    for symb in ("A", "B", "late only"):
        for k in range(30):
            date = first + dt.timedelta(days=k)
            for lag in rnd.choice([[1], [1, 40], [35], [1, 33]]) if symb != "late only" else [40]:
                price = rnd.choice([None, *range(10, 40)]) if rnd.random() < 0.2 else rnd.randrange(10, 40)
                loads.append((symb, date, price, dt.datetime(2020, 1, 1) + dt.timedelta(days=k + lag)))
        queries += [(symb, first + dt.timedelta(days=d), [float(rnd.randrange(10, 40)) for _ in range(m)]) for d in (32, 36, 50, 90)]
    queries.append(("A", first, [3.0] * m))
    bars = spark.createDataFrame(loads + loads[:9], "symb string, trade_date date, close_price bigint, loaded_at timestamp")
    found = match_revisions(bars, spark.createDataFrame(queries, "symb string, quote_date date, prices array<double>"), m, n)

    def search(symb, prices, before):
        last = {}
        for _, date, price, loaded in sorted((x for x in loads if x[0] == symb and x[3] < before), key=lambda x: x[3]):
            last[date] = price
        days = [(d, p) for d, p in sorted(last.items()) if p is not None][-n:]
        scale = lambda x: np.floor((np.array(x, float) - min(x)) / (max(x) - min(x)) * 1e6) / 1e6
        options = [days[i : i + m] for i in range(len(days) - m + 1)]
        scores = [(float(np.corrcoef(scale(prices), scale([p for _, p in w]))[0, 1]), w[0][0]) for w in options if len({p for _, p in w}) > 1]
        return max(scores, key=lambda s: (round(s[0], 9), -s[1].toordinal()), default=(None, None))

    expected = []
    for symb, day, prices in queries:
        if len(set(prices)) > 1:
            known, revised = search(symb, prices, dt.datetime.combine(day, dt.time())), search(symb, prices, dt.datetime.max)
            if known[1] or revised[1]:
                expected.append((symb, day, known[1], known[0], revised[1], revised[0], known[1] != revised[1]))
    assert sorted(map(str, compare.spark_rows(found, digits=8))) == sorted(map(str, compare.spark_rows(spark.createDataFrame(expected, found.schema), digits=8)))
    assert {e[-1] for e in expected} == {True, False}
