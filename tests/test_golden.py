"""Hand-computed cases of the search, from short made-up series."""

import pytest
from pyspark.sql import functions as F

import builders
from pastcast.functions.series import truncate6
from pastcast.operators import queries, search, windows
from pastcast.sources import history_json, messages
from pastcast.sources.names import current_names


def _search(spark, hist, query_prices, m, symb="A1"):
    lines = builders.history_lines(spark, {symb: hist})
    h = history_json.history_bars(lines)
    w = windows.prepared_windows(h, m)
    recs = builders.records(spark, [builders.snapshot_value(symb, query_prices)])
    q = queries.scale_query(queries.latest_snapshots(messages.snapshots(recs)), m)
    scores = search.score(search.pair_candidates(q, w), m)
    return h, w, q, scores


def _scores(scores):
    return [None if r.similarity is None else round(r.similarity, 6) for r in scores.orderBy("start_idx").collect()]


def test_truncation_floors(spark):
    df = spark.createDataFrame([(2.0, 3.0), (41.0, 80.0)], "a double, b double")
    got = [r.t for r in df.select(truncate6(F.col("a") / F.col("b")).alias("t")).collect()]
    assert got == [0.666666, 0.512499]


def test_flat_window_scores_null_and_never_wins(spark):
    _, _, _, scores = _search(spark, [5, 5, 5, 6, 8], [1, 2, 3], 3)
    assert _scores(scores) == [None, 0.866025, 0.98198]
    assert search.best_window(scores).collect()[0].start_idx == 2


def test_flat_query_gives_no_rows(spark):
    _, _, _, scores = _search(spark, [5, 6, 8, 7], [7, 7, 7], 3)
    assert search.best_window(scores).count() == 0


def test_tie_goes_to_first_window(spark):
    _, _, _, scores = _search(spark, [1, 2, 4, 1, 2, 4], [10, 20, 40], 3)
    s = _scores(scores)
    assert s[0] == 1.0 and s[3] == 1.0
    assert search.best_window(scores).collect()[0].start_idx == 0


def test_negative_best_is_reported(spark):
    _, _, _, scores = _search(spark, [9, 7, 4, 3], [1, 2, 3], 3)
    assert _scores(scores) == [-0.993399, -0.960769]
    assert search.best_window(scores).collect()[0].start_idx == 1


def test_malformed_message_dropped_rest_reported(spark):
    lines = builders.history_lines(spark, {"A1": [1, 3, 2, 5, 4, 6]})
    w = windows.prepared_windows(history_json.history_bars(lines), 3)
    recs = builders.records(spark, [b"nope", builders.snapshot_value("A1", [1, 2, 3])])
    q = queries.scale_query(queries.latest_snapshots(messages.snapshots(recs)), 3)
    assert search.search(q, w, 3).count() == 1
    assert messages.quarantine(recs).collect()[0].reason == "not_one_object"


def test_repeated_symbol_uses_later_message(spark):
    lines = builders.history_lines(spark, {"A1": [1, 3, 2, 5, 4, 6]})
    w = windows.prepared_windows(history_json.history_bars(lines), 3)
    recs = builders.records(spark, [builders.snapshot_value("A1", [3, 2, 1]), builders.snapshot_value("A1", [1, 2, 3])])
    q = queries.scale_query(queries.latest_snapshots(messages.snapshots(recs)), 3)
    assert q.collect()[0].prices == [1.0, 2.0, 3.0]


@pytest.mark.parametrize("hist,query", [([1, 2], [1, 2, 3]), ([1, 3, 2, 5], [1, 2])])
def test_too_short_gives_no_rows(spark, hist, query):
    _, _, _, scores = _search(spark, hist, query, 3)
    assert search.best_window(scores).count() == 0
