"""Scoring queries against candidate windows and picking the best.

The score is the population Pearson correlation of the scaled query and the
scaled window.  Ranking compares scores rounded to 9 decimals, ties go to
the smallest start index, NULL scores never win and negative bests count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pastcast.functions.series import pearson_from_parts, rank_key


def pair_candidates(queries: DataFrame, windows: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each query beside every candidate window of the same symbol (inner, exact symb).

    The query side brings q_scaled, q_sum, q_norm and the ``carry`` columns (a
    batch key, for instance).  Both sides are keyed by symbol; Spark
    broadcasts the query side when its measured size allows, otherwise it
    plans a shuffle join that reuses the windows' symbol partitioning.
    """
    q = queries.select("symb", *(carry or []), F.col("scaled").alias("q_scaled"), "q_sum", "q_norm")
    return windows.join(q, "symb", "inner")


def score(pairs: DataFrame, m: int) -> DataFrame:
    """Add ``similarity`` to query-window pairs (NULL when either side is flat)."""
    return pairs.withColumn(
        "similarity",
        pearson_from_parts(
            F.col("q_scaled"), F.col("q_sum"), F.col("q_norm"), F.col("scaled"), F.col("w_sum"), F.col("w_norm"), m
        ),
    )


def ranked(scores: DataFrame, keys: list[str], limit: int, order_extra: list[str] | None = None) -> DataFrame:
    """The ``limit`` best non-NULL scores per ``keys``, with ``rank`` 1..limit."""
    order = [rank_key(F.col("similarity")).desc()] + [F.col(c).asc() for c in (order_extra or ["start_idx"])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        scores.filter(F.col("similarity").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= limit)
    )


def best_window(scores: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Top-1 window per symbol (or per ``keys``)."""
    return ranked(scores, keys or ["symb"], 1).drop("rank")


def top_k(scores: DataFrame, k: int, keys: list[str] | None = None) -> DataFrame:
    return ranked(scores, keys or ["symb"], k)


def search(queries: DataFrame, windows: DataFrame, m: int, keys: list[str] | None = None) -> DataFrame:
    """Best window per symbol (or per ``keys``): pair, score, rank - one plan for all symbols."""
    carry = [k for k in (keys or []) if k != "symb"]
    return best_window(score(pair_candidates(queries, windows, carry), m), keys)
