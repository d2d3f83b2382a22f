"""Near-best matches found on packed price series, without a table of windows.

A window's correlation with a query hardly depends on its scaling: min-max
scaling keeps correlations, and cutting scaled prices to six decimals moves a
window of m prices by less than 1e-6 * sqrt(m), while the norm of its
deviations is at least sqrt(1/2).  So scores of unscaled prices are off by less
than 2e-6 * sqrt(m).  They choose a window, and only that one is scaled and
scored exactly.

* ``nearest_own_window`` slides each query along its own symbol's series.
* ``nearest_any_window`` searches all symbols through an index of shapes: every
  window belongs to the cell of its nearest centre, and a query is scored only
  against the cells nearest to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pastcast.functions.series import array_sum, array_sum_sq, deviation_norm, minmax_scaled, pearson_from_parts
from pastcast.operators.dense_search import best_columns, standardized_rows, standardized_windows
from pastcast.udf_shipping import ship_by_value

ship_by_value(__name__)

#: Cells of the index, and how many of them a query is scored against.
CELLS, PROBES = 512, 24
#: About so many windows are drawn to place the centres.
SAMPLE = 20_000
ROUNDS = 4
#: Windows, and queries, that meet in one task.
BLOCK_WINDOWS, BLOCK_QUERIES = 50_000, 20_000


def _asked(queries: DataFrame) -> DataFrame:
    return queries.where("scaled is not null").select("symb", F.col("scaled").alias("q_scaled"), "q_sum", "q_norm")


def _exact_matches(chosen: DataFrame, m: int) -> DataFrame:
    """Date and exact score of one chosen window per query; each row holds the query and the window's series."""
    found = chosen.withColumn("window", F.slice("prices", F.col("start_idx") + 1, m))
    lo = F.array_min("window")
    found = found.withColumn("w_scaled", minmax_scaled(F.col("window"), lo, F.array_max("window") - lo))
    w_sum = array_sum(F.col("w_scaled"))
    w_norm = deviation_norm(w_sum, array_sum_sq(F.col("w_scaled")), m)
    score = pearson_from_parts(F.col("q_scaled"), F.col("q_sum"), F.col("q_norm"), F.col("w_scaled"), w_sum, w_norm, m)
    start_date = F.get("dates", F.col("start_idx")).alias("start_date")
    return found.select("symb", "match_symb", "start_idx", start_date, score.alias("similarity"))


def _best_start(prices: np.ndarray, query: np.ndarray) -> int | None:
    """Start of the window that correlates best with the query; None without a window that is not flat."""
    if len(prices) < len(query):
        return None
    windows = np.lib.stride_tricks.sliding_window_view(prices, len(query))
    moving = np.flatnonzero(windows.max(axis=1) > windows.min(axis=1))
    if not len(moving):
        return None
    products = np.correlate(prices - prices.mean(), query - query.mean(), "valid")
    return int(moving[(products[moving] / windows.std(axis=1)[moving]).argmax()])


def nearest_own_window(series: DataFrame, queries: DataFrame, m: int) -> DataFrame:
    """Per symbol the window of its own series most like its query: symb, match_symb, start_idx, start_date, similarity.

    ``series`` is (symb, dates, prices).  The score is exact, and the best
    window's is greater by less than 4e-6 * sqrt(m).  Flat queries and
    symbols without a window that is not flat have no row.
    """

    def starts(prices: pd.Series, scaled: pd.Series) -> pd.Series:
        return pd.Series([_best_start(p, q) for p, q in zip(prices, scaled, strict=True)], dtype="Int32")

    start = F.pandas_udf(starts, "int")("prices", "q_scaled")
    chosen = series.join(_asked(queries), "symb").withColumn("start_idx", start).withColumn("match_symb", F.col("symb"))
    return _exact_matches(chosen.where("start_idx is not null"), m)


def _shapes_of_series(batches: Iterator[pd.DataFrame], m: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for rows in batches:
        for symb, prices in zip(rows.symb, rows.prices, strict=True):
            yield symb, *standardized_windows(prices, m)


def fit_centres(series: DataFrame, m: int, cells: int = CELLS, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Centres of the index and the number of blocks that each cell's windows fill, from about ``sample`` windows of all symbols.

    The drawn windows depend on the data alone.  With fewer windows than
    cells, each is a centre.
    """
    total = series.select(F.sum(F.greatest(F.size("prices") - m + 1, F.lit(0)))).first()[0] or 0
    start = F.explode(F.expr(f"sequence(0, size(prices) - {m})")).alias("start_idx")
    drawn = series.where(F.size("prices") >= m).select("symb", "prices", start).withColumn("draw", F.xxhash64("symb", "start_idx"))
    one_in = max(1, total // sample)
    drawn = drawn.where(F.pmod("draw", F.lit(one_in)) == 0).select("draw", F.slice("prices", F.col("start_idx") + 1, m).alias("window"))
    windows = drawn.toPandas().sort_values("draw").window
    shapes = standardized_rows(np.stack(windows))[1] if len(windows) else np.empty((0, m))
    centres = shapes[:cells].copy()
    if not len(centres):
        return centres, np.empty(0)
    for _ in range(ROUNDS):
        cell = best_columns(shapes, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, shapes)
        length = np.linalg.norm(sums, axis=1)
        centres[length > 0] = sums[length > 0] / length[length > 0, None]
    share = np.bincount(best_columns(shapes, centres), minlength=len(centres)) / len(shapes)
    return centres, np.ceil(share * total / BLOCK_WINDOWS).astype(int).clip(1)


def _best_of_cell(windows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    if windows.empty or queries.empty:
        return pd.DataFrame(columns=["symb", "match_symb", "start_idx", "score"])
    w, q = (np.frombuffer(b"".join(rows["shape"]), np.float32).reshape(len(rows), -1) for rows in (windows, queries))
    pick = best_columns(q, w)
    best = windows.iloc[pick]
    scores = np.einsum("ij,ij->i", q, w[pick], dtype=np.float64)
    return pd.DataFrame({"symb": queries.symb.to_numpy(), "match_symb": best.match_symb.to_numpy(), "start_idx": best.start_idx.to_numpy(), "score": scores})


def nearest_any_window(series: DataFrame, queries: DataFrame, m: int, cells: int = CELLS, probes: int = PROBES) -> DataFrame:
    """Per query a near-best window of all symbols: symb, match_symb, start_idx, start_date, similarity.

    ``series`` is (symb, dates, prices).  It and the queries are read more than
    once, so costly ones should be stored.  Every window is in the index.  A query is scored
    against about probes / cells of them; more probes bring the result nearer
    to the best window, and with as many probes as cells it is the best.  The
    similarity returned is exact.
    """
    centres, blocks = fit_centres(series, m, cells)
    asked = _asked(queries)
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for symb, starts, shapes in _shapes_of_series(batches, m):
            if len(shapes):
                cell = best_columns(shapes, centres)
                packed = [row.tobytes() for row in shapes.astype(np.float32)]
                yield pd.DataFrame({"cell": cell, "block": starts % blocks[cell], "match_symb": symb, "start_idx": starts, "shape": packed})

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows) and len(centres):
                shapes = standardized_rows(np.stack(rows.q_scaled))[1]
                near = np.argsort(-(shapes @ centres.T), axis=1)[:, :probes]
                places = [(s, row.astype(np.float32).tobytes(), c, b) for s, row, own in zip(rows.symb, shapes, near, strict=True) for c in own for b in range(blocks[c])]
                yield pd.DataFrame(places, columns=["symb", "shape", "cell", "block"])

    every_query_block = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    windows = series.select("symb", "prices").mapInPandas(index, "cell int, block int, match_symb string, start_idx int, shape binary")
    windows = windows.withColumn("query_block", every_query_block)
    probing = asked.select("symb", "q_scaled").mapInPandas(probe, "symb string, shape binary, cell int, block int")
    probing = probing.withColumn("query_block", F.pmod(F.xxhash64("symb"), F.lit(query_blocks)).cast("int"))
    key = ["cell", "block", "query_block"]
    scored = windows.groupBy(key).cogroup(probing.groupBy(key)).applyInPandas(_best_of_cell, "symb string, match_symb string, start_idx int, score double")
    best = scored.groupBy("symb").agg(F.max_by(F.struct("match_symb", "start_idx"), "score").alias("best"))
    bars = series.withColumnRenamed("symb", "match_symb")
    return _exact_matches(best.select("symb", "best.*").join(asked, "symb").join(bars, "match_symb"), m)
