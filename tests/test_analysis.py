"""Matrix, approximate, cross-symbol and model jobs against brute-force versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pastcast.plans import analysis_jobs, search_jobs, stream_jobs


@pytest.fixture(scope="module")
def exact(spark, sf_mid):
    return {r.symb: r for r in search_jobs.pattern_search(spark, sf_mid).collect()}


def test_correlation_matrix_row_zero_equals_scores(spark, sf_mid):
    mat = analysis_jobs.correlation_matrix(spark, sf_mid)
    row0 = {(r.symb, r.slot_b - 1): r.r for r in mat.filter((F.col("slot_a") == 0) & (F.col("slot_b") > 0)).collect()}
    scores = {(r.symb, r.start_idx): r.similarity for r in search_jobs.window_correlations(spark, sf_mid).collect()}
    common = set(row0) & set(scores)
    assert common
    assert all((row0[k] is None) == (scores[k] is None) for k in common)
    assert all(abs(row0[k] - scores[k]) < 1e-9 for k in common if scores[k] is not None)
    asym = mat.alias("a").join(
        mat.alias("b"), (F.col("a.symb") == F.col("b.symb")) & (F.col("a.slot_a") == F.col("b.slot_b")) & (F.col("a.slot_b") == F.col("b.slot_a"))
    ).filter(F.abs(F.col("a.r") - F.col("b.r")) > 1e-12)
    assert asym.count() == 0


def test_approx_search_within_gap(spark, sf_mid, exact):
    approx = {r.symb: r for r in analysis_jobs.approx_pattern_search(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    scores = {(r.symb, r.start_idx): r.similarity for r in search_jobs.window_correlations(spark, sf_mid).collect()}
    for s, r in approx.items():
        assert abs(scores[(s, r.start_idx)] - r.similarity) <= 1e-9
        assert r.similarity >= exact[s].similarity - 0.01


def test_approx_cross_within_gap(spark, sf_mid):
    exact = {r.symb: r for r in analysis_jobs.cross_symbol_matches(spark, sf_mid).collect()}
    approx = {r.symb: r for r in analysis_jobs.approx_cross_symbol_matches(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    assert all(approx[s].similarity >= exact[s].similarity - 0.02 for s in exact)


def test_cross_symbol_best_is_at_least_own_best(spark, sf_mid, exact):
    cross = {r.symb: r for r in analysis_jobs.cross_symbol_matches(spark, sf_mid).collect()}
    for s, r in exact.items():
        assert cross[s].similarity >= r.similarity - 1e-12


def test_peer_match_brute_force(spark, sf_mid):
    q = {r.symb: np.array(r.scaled) for r in search_jobs.scale_query(spark, sf_mid).collect() if r.scaled is not None}
    got = {r.symb: (r.peer, r.similarity) for r in analysis_jobs.query_peer_match(spark, sf_mid).collect()}
    for s, a in q.items():
        cands = []
        for p, b in q.items():
            if p == s:
                continue
            ac, bc = a - a.mean(), b - b.mean()
            cands.append((-round(float(ac @ bc / np.sqrt((ac @ ac) * (bc @ bc))), 9), p))
        if cands:
            want = min(cands)
            assert got[s][0] == want[1] and abs(got[s][1] + want[0]) < 1e-9


def test_score_quantiles_are_scores_with_close_rank(spark, sf_mid):
    scores = {}
    for r in search_jobs.window_correlations(spark, sf_mid).filter(F.col("similarity").isNotNull()).collect():
        scores.setdefault(r.symb, []).append(r.similarity)
    for r in analysis_jobs.approx_score_quantiles(spark, sf_mid).collect():
        vals = sorted(scores[r.symb])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert v in vals
            rank = vals.index(v)
            assert abs(rank - p * n) <= 0.01 * n + 1


def test_message_symbol_estimate(spark, sf_mid):
    est = {r.batch_start: r.n_symbols_est for r in stream_jobs.approx_message_symbols(spark, sf_mid).collect()}
    exact = {r.batch_start: r.n_symbols for r in stream_jobs.stream_batch_metrics(spark, sf_mid).collect() if r.n_symbols > 0}
    assert set(est) == set(exact)
    assert all(abs(est[b] - exact[b]) <= 0.1 * exact[b] for b in exact)


def test_shape_clusters_are_a_fixed_point(spark, sf_small):
    out = analysis_jobs.shape_clusters(spark, sf_small).toPandas()
    pts = {
        (r.symb, r.start_idx): np.array(r.scaled)
        for r in search_jobs.scale_windows(spark, sf_small).collect()
        if r.scaled is not None
    }
    x = np.vstack([pts[(s, i)] for s, i in zip(out.symb, out.start_idx)])
    labels = out.cluster.to_numpy()
    assert len(set(labels)) == min(8, len(out))
    centres = np.vstack([x[labels == c].mean(axis=0) for c in range(labels.max() + 1)])
    d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    assert np.all(d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9)
    assert np.allclose(out.dist.to_numpy(), d[np.arange(len(x)), labels], atol=1e-9)


def test_motif_pairs_brute_force(spark, sf_small):
    wins = {}
    for r in search_jobs.scale_windows(spark, sf_small).collect():
        if r.scaled is not None:
            wins.setdefault(r.symb, []).append((r.start_idx, np.array(r.scaled)))
    got = {r.symb: r for r in analysis_jobs.motif_pairs(spark, sf_small).collect()}
    for s, ws in wins.items():
        best = None
        for a, wa in ws:
            for b, wb in ws:
                if b - a >= 59:
                    ac, bc = wa - wa.mean(), wb - wb.mean()
                    r = float(ac @ bc / np.sqrt((ac @ ac) * (bc @ bc)))
                    key = (-round(r, 9), a, b)
                    best = key if best is None or key < best else best
        if best is None:
            assert s not in got
        else:
            assert (got[s].start_a, got[s].start_b) == (best[1], best[2])
