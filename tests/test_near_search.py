"""Near-best searches on packed series against direct computations over made-up prices."""

import datetime as dt

import numpy as np
import pytest

from pastcast.operators import near_search
from pastcast.operators.queries import scale_query
from pastcast.operators.windows import history_from_clean, scale_windows, sliding_windows

M = 12
DAY = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def prices():
    rnd = np.random.default_rng(3)
    walks = {f"S{k:02d}": np.round(1000 + rnd.normal(size=200).cumsum() * 5) for k in range(30)}
    walks["S00"][50:90] = 700.0  # flat stretch
    return walks | {"FLAT": np.full(60, 5.0), "SHORT": np.arange(M - 1.0), "ONE": np.arange(M * 1.0)}


@pytest.fixture(scope="module")
def series(spark, prices):
    rows = [(s, [DAY + dt.timedelta(k) for k in range(len(p))], p.tolist()) for s, p in prices.items()]
    return spark.createDataFrame(rows, "symb string, dates array<date>, prices array<double>").repartition(3).cache()


@pytest.fixture(scope="module")
def queries(spark, prices):
    rnd = np.random.default_rng(4)
    asked = {s: np.round(500 + rnd.normal(size=M).cumsum() * 9).tolist() for s in prices} | {"S01": [9.0] * M, "NEW": prices["S05"][30 : 30 + M].tolist()}
    rows = [(symb, p, [str(k) for k in range(M)]) for symb, p in asked.items()]
    return scale_query(spark.createDataFrame(rows, "symb string, prices array<double>, labels array<string>"), M).cache()


def _scaled(x):
    return np.floor((x - x.min()) / (x.max() - x.min()) * 1e6) / 1e6


def _scores(prices, queries):
    """Per query (symb) the exact score of every window that is not flat."""
    windows = {(s, i): p[i : i + M] for s, p in prices.items() for i in range(len(p) - M + 1) if np.ptp(p[i : i + M])}
    asked = {r.symb: np.array(r.scaled) for r in queries.collect() if r.scaled is not None}
    return {q: {k: np.corrcoef(x, _scaled(w))[0, 1] for k, w in windows.items()} for q, x in asked.items()}


def test_own_window_is_the_best_or_nearly(series, queries, prices):
    scores = _scores(prices, queries)
    found = {r.symb: r for r in near_search.nearest_own_window(series, queries, M).collect()}
    assert set(found) == set(scores) - {"FLAT", "SHORT", "NEW"}
    for symb, row in found.items():
        own = {k: v for k, v in scores[symb].items() if k[0] == symb}
        assert row.similarity == pytest.approx(own[symb, row.start_idx], abs=1e-9)
        assert row.similarity > max(own.values()) - 4e-6 * M**0.5
        assert row.start_date == DAY + dt.timedelta(row.start_idx)


def test_shape_index_returns_near_best_windows_for_few_scores(series, queries, prices):
    scores = _scores(prices, queries)
    everywhere = {r.symb: r for r in near_search.nearest_any_window(series, queries, M, cells=64, probes=64).collect()}
    few = {r.symb: r for r in near_search.nearest_any_window(series, queries, M, cells=64, probes=6).collect()}
    assert set(everywhere) == set(few) == set(scores)
    for symb, row in few.items():
        assert row.similarity == pytest.approx(scores[symb][row.match_symb, row.start_idx], abs=1e-9)
    assert all(everywhere[s].similarity > max(scores[s].values()) - 1e-5 for s in scores)
    assert sum(few[s].similarity > max(scores[s].values()) - 0.02 for s in scores) >= 0.9 * len(scores)
    assert (everywhere["NEW"].match_symb, everywhere["NEW"].start_idx) == ("S05", 30)


def test_shape_index_without_windows_or_queries(series, queries):
    assert near_search.nearest_any_window(series.where("symb = 'SHORT'"), queries, M).count() == 0
    assert near_search.nearest_any_window(series, queries.limit(0), M).count() == 0
    assert near_search.nearest_own_window(series.limit(0), queries, M).count() == 0
