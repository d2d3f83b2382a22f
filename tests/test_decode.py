"""Validity rules of snapshot messages and history lines (texts made up for the test)."""

from pyspark.sql import functions as F

import builders
from pastcast.sources import history_json, messages

GOOD = b'{"20200401":5630,"20200402":"5640","20200403":null,"20200406":5650.0,"symb":"A1"}'


def test_message_reasons(spark):
    values = [
        None,
        b"nope",
        b"",
        b"{}",
        b'{"symb":"A1"}',
        b'{"symb":12,"20200401":1}',
        b'{"20200401":1,"symb":"A1"},{"20200402":2,"symb":"A2"}',
        b'{"20200401":1,"symb":"A1',
        GOOD,
    ]
    recs = builders.records(spark, values)
    got = {r.koffset: r.reason for r in messages.quarantine(recs).collect()}
    assert got == {
        0: "null_value",
        1: "not_one_object",
        2: "not_one_object",
        3: "no_symb",
        4: "no_prices",
        5: "no_symb",
        6: "not_one_object",
        7: "not_one_object",
    }
    snap = messages.snapshots(recs).collect()
    assert len(snap) == 1
    assert snap[0].labels == ["20200401", "20200402", "20200406"]
    assert snap[0].prices == [5630.0, 5640.0, 5650.0]


def test_symbol_kept_as_written_and_copies_counted_once(spark):
    v = b'{"20200401":1,"symb":" a1"}'
    recs = builders.records(spark, [v, GOOD]).unionByName(builders.records(spark, [v]))
    snaps = messages.snapshots(recs).collect()
    assert sorted(r.symb for r in snaps) == [" a1", "A1"]
    bars = messages.snapshot_bars(messages.snapshots(recs)).filter(F.col("symb") == "A1").orderBy("pos").collect()
    assert [(r.bar_label, r.pos) for r in bars] == [("20200401", 0), ("20200402", 1), ("20200406", 2)]


def test_producer_retry_is_one_message(spark):
    recs = builders.records(spark, [GOOD, GOOD], seconds_apart=0)
    got = messages.producer_retries_removed(recs).collect()
    assert [(r.koffset, r.copies) for r in got] == [(0, 2)]


def test_history_line_reasons(spark):
    rows = [
        ("f", 1, ""),
        ("f", 2, "   "),
        ("f", 3, '{"20190101":1,"symb":"A1"},{"20190102":2,"symb":"A2"}'),
        ("f", 4, '{"20190101":1,"sym'),
        ("f", 5, '{"20190101":1}'),
        ("f", 6, '{"20190101":1,"20190102":null,"20190103":5630.0,"symb":"A1"}'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.line_no: r.reason for r in history_json.quarantine(lines).collect()}
    assert got == {1: "empty", 2: "empty", 3: "not_one_object", 4: "not_one_object", 5: "no_symb"}
    scan = history_json.scan(lines).collect()[0]
    assert (scan.n_fields, scan.n_prices, scan.first_label, scan.last_label) == (3, 2, "20190101", "20190103")
