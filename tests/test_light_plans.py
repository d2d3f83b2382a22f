"""Plans that neither parse, sort nor send more than they need (all values are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders
from pastcast.plans import analysis_jobs, report_jobs, stream_jobs
from pastcast.sources import history_json, messages

NO_FIELDS = "struct<symb:string,labels:array<string>,prices:array<double>>"
TEXTS = [
    b'{"20200401":5630,"20200402":"56.50","20200403":null,"20200406":0,"symb":"A1"}',
    b'{"20200401": 1.25, "20200402": "-3", "symb": " a {1} "}',
    b'{"20200402":1,"20200401":2,"symb":"unsorted"}',
    b'{"20200401":1,"20200401":2,"symb":"twice"}',
    b'{"20200401":1,"symb":"a,b"}',
    b'{"20200401":1,"symb":"a\\"b"}',
    b'{"20200401":1e3,"20200402":"1_0","20200403":"+4","symb":"E"}',
    b'{"symb":"first","20200401":1}',
    b'{"20200401":-0,"20200402":"-0","20200403":-0.0,"symb":"minus"}',
    b'{"20200401":null,"symb":"no price"}',
    b'{"20200401":01,"symb":"A"}',
    b'{"20200401":1,"symb":"A"}\n',
    b'{"20200401":1,"symb":"\xff"}',
    '{"20200401":1,"symb":"주식"}'.encode(),
    b'{"20200401":1,"symb":""}',
    None,
]


def _decoded(spark):
    rows = messages.decode_records(builders.records(spark, TEXTS)).select("koffset", "symb", "labels", "prices", "reason")
    return {r.koffset: str(tuple(r)) for r in rows.collect()}


def _columns(df, operator):
    """Columns of every such operator in the optimized plan."""
    found, nodes = [], [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
        if node.nodeName() == operator:
            found.append({node.output().apply(k).name() for k in range(node.output().size())})
    return found


def test_plain_messages_are_decoded_as_the_parser_does(spark, monkeypatch):
    found = _decoded(spark)
    monkeypatch.setattr(messages, "decode_plain", lambda text: F.lit(None).cast(NO_FIELDS))
    assert found == _decoded(spark)


def test_plain_messages_are_not_parsed(spark, monkeypatch):
    monkeypatch.setattr(messages, "parse_values", lambda text: F.lit(None).cast("array<map<string,string>>"))
    found = messages.snapshots(builders.records(spark, TEXTS)).orderBy("koffset").collect()
    assert [(r.symb, r.labels, r.prices) for r in found] == [
        ("A1", ["20200401", "20200402", "20200406"], [5630.0, 56.5, 0.0]),
        (" a {1} ", ["20200401", "20200402"], [1.25, -3.0]),
        ("", ["20200401"], [1.0]),
    ]


def test_versions_are_found_without_sorting_prices(spark, sf_small):
    sorted_columns = _columns(report_jobs.batch_version(spark, sf_small), "Window")
    assert sorted_columns and not any("prices" in c for c in sorted_columns)


def test_interval_metrics_do_not_send_messages(spark, sf_small):
    sent = _columns(stream_jobs.stream_batch_metrics(spark, sf_small), "Aggregate")
    assert sent and not any("msg_value" in c for c in sent)


def test_peers_are_compared_without_decoding_messages_again(spark, sf_small):
    files = analysis_jobs.query_peer_match(spark, sf_small).inputFiles()
    assert not any("quote_messages" in f for f in files)


@pytest.mark.parametrize("shift", [dt.timedelta(0), dt.timedelta(days=-40_000)])
def test_days_of_snapshots_are_summed_by_hashing(spark, shift):
    sent = [(0, 7, 2), (0, 5, 1), (1, 1, 3), (0, 9_000_000_000_000_000_000, 4)]
    rows = [(p, o, builders.BASE_TS + shift, "A", ["20200401"], [float(price)]) for p, o, price in sent]
    snaps = spark.createDataFrame(rows, "kpartition int, koffset bigint, msg_ts timestamp, symb string, labels array<string>, prices array<double>")
    lines = builders.history_lines(spark, {"A": [9.0]})
    for given, price in ((snaps, 3.0), (snaps.where("kpartition = 0"), 4.0), (snaps.where("koffset < 9"), 3.0), (snaps.where("koffset in (5, 7)"), 2.0)):
        rolled = history_json.rolled_forward(lines, given, 5)
        assert rolled.first().prices == [9.0, price]
    plan = rolled._jdf.queryExecution().executedPlan().toString()
    assert any("HashAggregate" in line and "kpartition" in line for line in plan.splitlines())
