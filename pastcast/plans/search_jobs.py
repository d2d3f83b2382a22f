"""Jobs of the search itself: windows, scaling, scores, best and top-k windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pastcast import M_DEFAULT, N_DEFAULT
from pastcast.operators import queries as query_ops
from pastcast.operators import search as search_ops
from pastcast.operators import windows as window_ops
from pastcast.plans import inputs
from pastcast.session import materialize


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full 59-bar window of each symbol's last 629 clean bars."""
    w = window_ops.sliding_windows(inputs.history(spark, data_dir), M_DEFAULT)
    return w.select(
        "symb", "start_idx", F.col("start_ts").alias("start_date"), F.col("end_ts").alias("end_date"), "prices"
    )


def window_min_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and range of every candidate window."""
    w = window_ops.with_span(window_ops.sliding_windows(inputs.history(spark, data_dir), M_DEFAULT))
    return w.select("symb", "start_idx", "lo", "span")


def scale_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate window min-max scaled by its own extremes (NULL when flat)."""
    w = window_ops.scale_windows(window_ops.sliding_windows(inputs.history(spark, data_dir), M_DEFAULT))
    return w.select("symb", "start_idx", "scaled")


def scale_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's query: the last 59 bars of its latest snapshot, scaled."""
    return inputs.queries(spark, data_dir).select("symb", "labels", "prices", "scaled")


def query_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scaled query beside every scaled window of its own symbol."""
    pairs = search_ops.pair_candidates(inputs.queries(spark, data_dir), inputs.windows(spark, data_dir))
    return pairs.select("symb", "start_idx", "q_scaled", F.col("scaled").alias("w_scaled"))


def scores(spark: SparkSession, data_dir: str, m: int = M_DEFAULT, n_max: int | None = N_DEFAULT) -> DataFrame:
    """All query-window scores with the window's dates: symb, start_idx, start_ts, end_ts, similarity."""
    pairs = search_ops.pair_candidates(inputs.queries(spark, data_dir, m), inputs.windows(spark, data_dir, m, n_max))
    return search_ops.score(pairs, m).select("symb", "start_idx", "start_ts", "end_ts", "similarity")


def window_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson score of each query against every candidate window of its symbol."""
    return scores(spark, data_dir).select("symb", "start_idx", "similarity")


def best_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1 window per symbol by signed score."""
    return search_ops.best_window(scores(spark, data_dir)).select("symb", "start_idx", "similarity")


def pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every symbol, the past window of its own history that best matches its latest query."""
    best = search_ops.best_window(scores(spark, data_dir))
    return best.select(
        "symb", "start_idx", F.col("start_ts").alias("start_date"), F.col("end_ts").alias("end_date"), "similarity"
    )


def top_k_matches(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most similar past windows per symbol, ranked 1..k."""
    top = search_ops.top_k(scores(spark, data_dir), k)
    return top.select("symb", "rank", "start_idx", F.col("start_ts").alias("start_date"), "similarity")


def multi_length_search(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (10, 20, 40, 59)) -> DataFrame:
    """The best window per symbol for several query lengths in one plan.

    The history and the latest snapshots are computed once; each length adds its own windows and
    queries, tagged with ``m``, and one ranking per (symb, m) picks the best.
    """
    hist = materialize(inputs.history(spark, data_dir))
    latest = materialize(inputs.latest(spark, data_dir))
    parts = []
    for m in lengths:
        w = window_ops.prepared_windows(hist, m).withColumn("m", F.lit(m))
        q = query_ops.scale_query(latest, m).withColumn("m", F.lit(m))
        parts.append(search_ops.score(search_ops.pair_candidates(q, w.drop("m"), ["m"]), m))
    allscores = parts[0]
    for p in parts[1:]:
        allscores = allscores.unionByName(p)
    best = search_ops.best_window(allscores, ["symb", "m"])
    return best.select(
        "symb", F.col("m").cast("int").alias("m"), "start_idx", F.col("start_ts").alias("start_date"), "similarity"
    )
