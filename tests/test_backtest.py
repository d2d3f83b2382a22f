"""The backtest against a plain NumPy replay of the search."""

import numpy as np

from pastcast.plans import analysis_jobs, inputs
from test_properties import scale


def test_backtest_matches_numpy_replay(spark, sf_mid):
    m, n_hist, h, n_eval = 59, 629, 5, 60
    clean = inputs.clean(spark, sf_mid).toPandas().sort_values(["symb", "trade_date"])
    want = {}
    for symb, g in clean.groupby("symb"):
        p = g["price"].to_numpy(float)
        d = g["trade_date"].to_numpy()
        n = len(p)
        scaled = [scale(p[i : i + m]) for i in range(n - m + 1)]
        for e in range(max(n - n_eval - h, n_hist + m - 1), n - h):
            q = scaled[e - m + 1]
            if q is None:
                continue
            first = e - m - n_hist + 1
            best = None
            for g0 in range(first, first + n_hist - m + 1):
                w = scaled[g0]
                if w is None:
                    continue
                qc, wc = q - q.mean(), w - w.mean()
                r = float(qc @ wc / np.sqrt((qc @ qc) * (wc @ wc)))
                if best is None or round(r, 9) > round(best[1], 9):
                    best = (g0, r)
            if best is not None:
                g0, r = best
                want[(symb, d[e])] = (d[g0], round(r, 9), round(p[g0 + m - 1 + h] / p[g0 + m - 1] - 1, 9), round(p[e + h] / p[e] - 1, 9))
    got = {
        (r.symb, r.eval_date): (r.match_date, round(r.similarity, 9), round(r.match_ret, 9), round(r.actual_ret, 9))
        for r in analysis_jobs.pattern_backtest(spark, sf_mid).collect()
    }
    assert want and set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-8 and got[k][2:] == want[k][2:]
