"""Best windows for many queries per symbol, scored as one matrix product per group.

When a symbol has many queries (one per interval of a stream backfill, for
instance), scoring each pair with array expressions repeats the same window
work for every query.  Here windows and queries of a symbol meet in a
cogrouped pandas function: with the rows centred and normalised, all scores
of the group are one product Q @ W.T, and the best window of each query is an
arg-max over the rounded scores.

While no symbol has more than ``bucket_size`` queries, groups are formed by
symbol alone, so windows kept partitioned by symbol stay where they are and
only queries move.  Otherwise a symbol's queries are split into buckets of at
most that size and its windows are copied to each of them, so no group grows
with the number of intervals, however heavily one symbol is quoted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pastcast.functions.series import SCALE
from pastcast.udf_shipping import ship_by_value

ship_by_value(__name__)

#: Scores held at a time by one task.
PRODUCTS = 4_000_000


def _standardize(rows: np.ndarray) -> np.ndarray:
    c = rows - rows.mean(axis=1, keepdims=True)
    return c / np.linalg.norm(c, axis=1, keepdims=True)


def best_columns(rows: np.ndarray, others: np.ndarray, digits: int | None = None, barred: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """For each row the place of the greatest product among ``others``, the first of equals after rounding.

    Products are formed for a few rows at a time, so memory does not grow
    with both sides.  ``barred`` gives labels to the rows and to the others; a
    row does not choose one with its own label while there are more.
    """
    step = max(1, PRODUCTS // max(1, len(others)))
    best = np.empty(len(rows), dtype=np.int64)
    for k in range(0, len(rows), step):
        score = rows[k : k + step] @ others.T
        if digits is not None:
            score = np.round(np.clip(score, -1.0, 1.0), digits)
        if barred is not None:
            score[barred[0][k : k + step, None] == barred[1][None, :]] = -np.inf
        best[k : k + step] = score.argmax(axis=1)
    return best


def standardized_rows(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of prices are flat, and the others min-max scaled to six decimals and standardized."""
    lo = prices.min(axis=1, keepdims=True)
    span = prices.max(axis=1, keepdims=True) - lo
    flat = span[:, 0] <= 0
    scaled = np.floor((prices[~flat] - lo[~flat]) / span[~flat] * SCALE) / SCALE
    return flat, _standardize(scaled) if len(scaled) else scaled


def standardized_windows(history: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and standardized shape of every window of ``m`` bars that is not flat."""
    if len(history) < m:
        return np.empty(0, dtype=np.int64), np.empty((0, m))
    flat, rows = standardized_rows(np.lib.stride_tricks.sliding_window_view(history, m))
    return np.flatnonzero(~flat), rows


def _best(windows: pd.DataFrame, queries: pd.DataFrame, carry: list[str]) -> pd.DataFrame:
    cols = ["symb", *carry, "start_idx", "similarity"]
    if windows.empty or queries.empty:
        empty = queries[["symb", *carry]].iloc[0:0].copy()
        empty["start_idx"] = pd.Series([], dtype="int32")
        empty["similarity"] = pd.Series([], dtype="float64")
        return empty[cols]
    w = windows.sort_values("start_idx")
    starts = w["start_idx"].to_numpy()
    wz = _standardize(np.vstack(w["scaled"].to_numpy()))
    qz = _standardize(np.vstack(queries["q_scaled"].to_numpy()))
    r = np.clip(qz @ wz.T, -1.0, 1.0)
    key = np.round(r, 9)
    if "cand_lo" in queries.columns:
        lo = queries["cand_lo"].to_numpy()[:, None]
        hi = queries["cand_hi"].to_numpy()[:, None]
        key = np.where((starts[None, :] >= lo) & (starts[None, :] <= hi), key, -np.inf)
    pick = key.argmax(axis=1)
    ok = np.isfinite(key[np.arange(len(pick)), pick])
    out = queries[["symb", *carry]].copy()
    out["start_idx"] = starts[pick].astype("int32")
    out["similarity"] = r[np.arange(len(pick)), pick]
    return out[ok][cols]


def best_windows(queries: DataFrame, windows: DataFrame, carry: list[str], bucket_size: int = 2000) -> DataFrame:
    """Per query (symb plus ``carry`` keys) the best non-flat window: start_idx, similarity.

    Ties in the 9-decimal score go to the smallest start_idx (arg-max takes
    the first); flat queries and flat windows are never scored.  When the
    queries carry ``cand_lo`` and ``cand_hi``, only windows with a start in
    that range are candidates for that query.  Queries are counted first, so
    costly ones should be stored by the caller.
    """
    ranges = [c for c in ("cand_lo", "cand_hi") if c in queries.columns]
    # Fresh aliases, so queries and windows cut from one DataFrame do not clash.
    q = queries.filter(F.col("scaled").isNotNull()).select(
        *[F.col(c).alias(c) for c in ["symb", *carry, *ranges]], F.col("scaled").alias("q_scaled")
    )
    counts = q.groupBy("symb").agg(F.count(F.lit(1)).alias("_n"))
    w = windows.filter(F.col("scaled").isNotNull()).select(*[F.col(c).alias(c) for c in ["symb", "start_idx", "scaled"]])
    if counts.filter(F.col("_n") > bucket_size).isEmpty():
        keys = ["symb"]
        w = w.join(counts, "symb", "left_semi")
    else:
        keys = ["symb", "_bucket"]
        n_buckets = F.ceil(F.col("_n") / F.lit(bucket_size)).cast("int")
        q = q.join(counts, "symb").withColumn(
            "_bucket", F.pmod(F.xxhash64(*carry) if carry else F.lit(0), n_buckets).cast("int")
        ).drop("_n")
        w = w.join(counts, "symb").withColumn("_bucket", F.explode(F.sequence(F.lit(0), n_buckets - 1))).drop("_n")
    schema = ", ".join(
        ["symb string"] + [f"{c} {t}" for c, t in queries.select(*carry).dtypes] + ["start_idx int", "similarity double"]
    )
    return (
        w.groupBy(*keys)
        .cogroup(q.groupBy(*keys))
        .applyInPandas(lambda wp, qp: _best(wp, qp, carry), schema)
    )


def _cell_best(cands: pd.DataFrame, queries: pd.DataFrame, exclude_same: bool) -> pd.DataFrame:
    cols = ["symb", "match_symb", "start_idx", "similarity"]
    if cands.empty or queries.empty:
        return pd.DataFrame(columns=cols)
    c = cands.sort_values(["match_symb", "start_idx"])
    cz = _standardize(np.vstack(c["scaled"].to_numpy()))
    qz = _standardize(np.vstack(queries["q_scaled"].to_numpy()))
    own, others = queries["symb"].to_numpy(), c["match_symb"].to_numpy()
    pick = best_columns(qz, cz, 9, (own, others) if exclude_same else None)
    similarity = np.clip(np.einsum("ij,ij->i", qz, cz[pick]), -1.0, 1.0)
    out = pd.DataFrame({"symb": own, "match_symb": others[pick], "start_idx": c["start_idx"].to_numpy()[pick], "similarity": similarity})
    return out[out["symb"] != out["match_symb"]] if exclude_same else out


def grid_best(
    queries: DataFrame,
    candidates: DataFrame,
    query_block: int = 2000,
    candidate_block: int = 20000,
    exclude_same: bool = False,
) -> DataFrame:
    """For every query the best of all candidates, as a blocked all-pairs product.

    ``queries``: symb, q_scaled.  ``candidates``: match_symb, start_idx,
    scaled.  Queries and candidates are hashed into blocks; each (query
    block, candidate block) cell is one cogrouped task computing a bounded
    product, and a final ranking keeps, per query, the best cell result:
    greatest score to 9 decimals, then the smaller match_symb and start_idx.
    Every query is copied once per candidate block and every candidate once
    per query block, the usual cost of a distributed matrix product.
    """
    from pastcast.operators.search import ranked

    sizes = queries.agg(F.count(F.lit(1)).alias("q")).crossJoin(candidates.agg(F.count(F.lit(1)).alias("c"))).first()
    qb = max(1, -(-int(sizes["q"]) // query_block))
    cb = max(1, -(-int(sizes["c"]) // candidate_block))
    q = queries.select("symb", "q_scaled").withColumn("_qb", F.pmod(F.xxhash64("symb"), F.lit(qb)).cast("int"))
    q = q.withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(cb - 1))))
    c = candidates.select("match_symb", "start_idx", "scaled").withColumn(
        "_cb", F.pmod(F.xxhash64("match_symb", "start_idx"), F.lit(cb)).cast("int")
    )
    c = c.withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1))))
    cells = (
        c.groupBy("_qb", "_cb")
        .cogroup(q.groupBy("_qb", "_cb"))
        .applyInPandas(
            lambda cp, qp: _cell_best(cp, qp, exclude_same),
            "symb string, match_symb string, start_idx int, similarity double",
        )
    )
    return ranked(cells, ["symb"], 1, ["match_symb", "start_idx"]).drop("rank")
