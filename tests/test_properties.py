"""Properties of the search checked against a plain NumPy version of the definition."""

import numpy as np
from pyspark.sql import functions as F

import builders
from pastcast.operators import dense_search, queries, search, windows
from pastcast.sources import history_json, messages


def trunc6(x):
    return np.floor(x * 1e6) / 1e6


def scale(a):
    lo, hi = a.min(), a.max()
    return None if hi == lo else trunc6((a - lo) / (hi - lo))


def brute(hist, query, m):
    q = scale(np.asarray(query[-m:], float))
    out = []
    for i in range(len(hist) - m + 1):
        w = scale(np.asarray(hist[i : i + m], float))
        if q is None or w is None:
            out.append(None)
            continue
        qc, wc = q - q.mean(), w - w.mean()
        out.append(float(qc @ wc / np.sqrt((qc @ qc) * (wc @ wc))))
    return out


def test_scores_match_numpy_and_planted_copy_wins(spark):
    rng = np.random.default_rng(5)
    m = 12
    series = {f"S{i}": list(np.round(100 + np.cumsum(rng.normal(0, 2, 80)), 0)) for i in range(6)}
    queries_by_symb = {s: list(np.round(50 + np.cumsum(rng.normal(0, 1, m + 3)), 0)) for s in series}
    # Plant an exact positive affine copy of S0's query at window 20.
    q0 = np.asarray(queries_by_symb["S0"][-m:])
    series["S0"][20 : 20 + m] = list(3 * q0 + 7)
    h = history_json.history_bars(builders.history_lines(spark, series))
    w = windows.prepared_windows(h, m)
    assert w.groupBy("symb").count().filter(F.col("count") != 80 - m + 1).count() == 0
    vals = [builders.snapshot_value(s, queries_by_symb[s]) for s in series]
    q = queries.scale_query(queries.latest_snapshots(messages.snapshots(builders.records(spark, vals))), m)
    scores = search.score(search.pair_candidates(q, w), m)
    for s in series:
        got = [r.similarity for r in scores.filter(F.col("symb") == s).orderBy("start_idx").collect()]
        want = brute(series[s], queries_by_symb[s], m)
        assert all((a is None and b is None) or abs(a - b) < 1e-9 for a, b in zip(got, want))
    scaled = w.select(F.explode("scaled").alias("v")).agg(F.min("v"), F.max("v")).first()
    assert scaled[0] == 0.0 and scaled[1] == 1.0
    best = {r.symb: r for r in search.search(q, w, m).collect()}
    assert best["S0"].start_idx == 20 and best["S0"].similarity == 1.0
    dense = {r.symb: (r.start_idx, r.similarity) for r in dense_search.best_windows(q, w, []).collect()}
    assert {s: (b.start_idx, round(b.similarity, 9)) for s, b in best.items()} == {
        s: (d[0], round(d[1], 9)) for s, d in dense.items()
    }
    again = search.search(q.repartition(3), w.repartition(5), m)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in best.values())
