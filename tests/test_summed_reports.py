"""Reports that are summed up before any row is sent, and latest messages found by place; all rows are made up for the tests."""

from __future__ import annotations

import builders

from pastcast.plans import stream_jobs
from pastcast.sources import messages

REPORT = "batch_start int, symb string, name string, rt_date string, rt_price double, hist_date string, hist_price double, version string, similarity double"


def test_a_match_is_one_row_with_its_first_and_last_bars(spark):
    bars = [(1, "A", None, f"2020010{d}", float(d), f"2019010{d + 1}", d / 2, "20200103", 0.5) for d in (2, 3, 1)]
    (r,) = stream_jobs.reported_matches(spark.createDataFrame(bars, REPORT)).collect()
    assert (r.first_date, r.hist_date, r.hist_price, r.rt_date, r.rt_price) == ("20190102", "20190104", 1.5, "20200103", 3.0)


def test_same_rows_counts_copies_and_tells_null_columns_apart(spark):
    def same(a, b):
        return stream_jobs.same_rows(*[spark.createDataFrame(x, "k int, x string, y string") for x in (a, b)], ["k"])

    assert same([(1, "a", None), (2, "b", "c")], [(2, "b", "c"), (1, "a", None)])
    assert not same([(1, "a", None)], [(1, None, "a")])
    assert not same([(1, "a", "b")] * 2, [(1, "a", "b")])


def test_only_the_latest_messages_are_read_again(spark):
    values = [builders.snapshot_value(s, [1.0, 2.0]) for s in "ABA"] + [b"{"]
    records = builders.records(spark, values)
    chosen = messages.records_at(records, messages.latest_places(records))
    assert sorted(r.koffset for r in chosen.collect()) == [1, 2]
