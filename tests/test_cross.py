"""Cross-symbol search and multi-length search against direct computations."""

import numpy as np
from pyspark.sql import functions as F

from pastcast.plans import analysis_jobs, inputs, search_jobs


def _z(a):
    c = a - a.mean()
    return c / np.linalg.norm(c)


def test_cross_symbol_brute_force(spark, sf_mid):
    q = {r.symb: _z(np.array(r.scaled)) for r in search_jobs.scale_query(spark, sf_mid).collect() if r.scaled is not None}
    wins = [
        (r.symb, r.start_idx, _z(np.array(r.scaled)))
        for r in inputs.windows(spark, sf_mid).collect()
        if r.scaled is not None
    ]
    got = {r.symb: r for r in analysis_jobs.cross_symbol_matches(spark, sf_mid).collect()}
    assert set(got) == set(q)
    for s, qz in q.items():
        best = min((-round(float(qz @ wz), 9), ms, i) for ms, i, wz in wins)
        assert (got[s].match_symb, got[s].start_idx) == (best[1], best[2])
        assert abs(got[s].similarity + best[0]) < 1e-9


def test_multi_length_at_59_equals_pattern_search(spark, sf_mid):
    rows = search_jobs.multi_length_search(spark, sf_mid)
    at59 = {r.symb: (r.start_idx, round(r.similarity, 9)) for r in rows.filter(F.col("m") == 59).collect()}
    plain = {r.symb: (r.start_idx, round(r.similarity, 9)) for r in search_jobs.pattern_search(spark, sf_mid).collect()}
    assert at59 == plain
    lengths = {r.m for r in rows.select("m").distinct().collect()}
    assert lengths <= {10, 20, 40, 59}
