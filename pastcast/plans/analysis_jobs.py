"""Jobs that study the matches: stacked observations, follow-through, backtests,
cross-symbol and approximate searches, shape clusters and a direction model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pastcast import M_DEFAULT, N_DEFAULT
from pastcast.functions.series import yyyymmdd
from pastcast.operators import analysis, dense_search, matrix, near_search, shapes
from pastcast.operators import search as search_ops
from pastcast.operators import windows as window_ops
from pastcast.plans import inputs, search_jobs
from pastcast.session import materialize, save_table


def _scaled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_ops.scale_windows(window_ops.sliding_windows(inputs.history(spark, data_dir), M_DEFAULT))


def transpose_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.transpose_windows(_scaled_windows(spark, data_dir), M_DEFAULT)


def stack_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.stack_query(transpose_windows(spark, data_dir), inputs.queries(spark, data_dir))


def explode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.explode_observations(stack_query(spark, data_dir))


def observation_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix.observation_vectors(stack_query(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of a symbol's query (slot 0) and windows (slot i + 1)."""
    return matrix.correlation_matrix(_scaled_windows(spark, data_dir), inputs.queries(spark, data_dir))


def motif_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol the two non-overlapping past windows that resemble each other most."""
    pairs = matrix.motif_pairs(_scaled_windows(spark, data_dir), M_DEFAULT)
    hist = inputs.history(spark, data_dir).select("symb", "idx", "ts")
    return (
        pairs.join(hist.select("symb", F.col("idx").alias("start_a"), F.col("ts").alias("date_a")), ["symb", "start_a"])
        .join(hist.select("symb", F.col("idx").alias("start_b"), F.col("ts").alias("date_b")), ["symb", "start_b"])
        .select("symb", "start_a", "start_b", "date_a", "date_b", "similarity")
    )


def match_followthrough(spark: SparkSession, data_dir: str, h: int = 20) -> DataFrame:
    """What the price did in the h bars after each symbol's best match."""
    best = search_ops.best_window(search_jobs.scores(spark, data_dir))
    f = analysis.followthrough(best, inputs.history(spark, data_dir), M_DEFAULT, h, ["symb"])
    return f.select("symb", "k", yyyymmdd(F.col("hist_ts")).alias("hist_date"), "hist_price", "ret")


def analog_forecast(spark: SparkSession, data_dir: str, k: int = 5, h: int = 20) -> DataFrame:
    """Next-bar projection from what followed each symbol's k most similar windows."""
    top = search_ops.top_k(search_jobs.scores(spark, data_dir), k)
    return analysis.analog_forecast(top, inputs.history(spark, data_dir), inputs.queries(spark, data_dir), M_DEFAULT, h)


def pattern_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search on each symbol's last 60 evaluation days of clean bars."""
    series = materialize(inputs.history(spark, data_dir, n_max=None))
    return analysis.backtest(series, M_DEFAULT, N_DEFAULT, h=5, n_eval=60)


def backtest_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.hit_rate(pattern_backtest(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.score_histogram(search_jobs.window_correlations(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.score_quantiles(search_jobs.window_correlations(spark, data_dir))


def _cross_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    q = inputs.queries(spark, data_dir).filter(F.col("scaled").isNotNull()).select(
        "symb", F.col("scaled").alias("q_scaled")
    )
    w = inputs.windows(spark, data_dir).filter(F.col("scaled").isNotNull()).select(
        F.col("symb").alias("match_symb"), "start_idx", "start_ts", "scaled"
    )
    return q, w


def _with_start_date(best: DataFrame, windows: DataFrame) -> DataFrame:
    dates = windows.select("match_symb", "start_idx", F.col("start_ts").alias("start_date"))
    return best.join(dates, ["match_symb", "start_idx"]).select(
        "symb", "match_symb", "start_idx", "start_date", "similarity"
    )


def cross_symbol_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query against the windows of every symbol; the best candidate per query."""
    q, w = _cross_inputs(spark, data_dir)
    # Windows take far more room than queries, so they are copied for every 50,000 queries only.
    return _with_start_date(dense_search.grid_best(q, w, query_block=50_000, candidate_block=50_000), w)


def approx_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-best window per symbol, found on the unscaled series; its score is exact."""
    found = near_search.nearest_own_window(inputs.series(spark, data_dir), inputs.queries(spark, data_dir), M_DEFAULT)
    return found.drop("match_symb")


def approx_cross_symbol_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-best window of all symbols per query, found through an index of shapes; its score is exact."""
    series = save_table(inputs.series(spark, data_dir), "price-series")
    queries = save_table(inputs.queries(spark, data_dir), "queries")
    return near_search.nearest_any_window(series, queries, M_DEFAULT)


def query_peer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, the other symbol whose current query moves most alike."""
    # Stored, as the search counts, asks and compares them, and each time would decode messages again.
    q = save_table(inputs.queries(spark, data_dir).filter(F.col("scaled").isNotNull()).select("symb", "scaled"), "queries")
    probes = q.select("symb", F.col("scaled").alias("q_scaled"))
    peers = q.select(F.col("symb").alias("match_symb"), F.lit(0).alias("start_idx"), "scaled")
    best = dense_search.grid_best(probes, peers, exclude_same=True)
    return best.select("symb", F.col("match_symb").alias("peer"), "similarity")


def shape_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Every non-flat scaled window assigned to one of k shape clusters (a k-means fixed point)."""
    pts = _scaled_windows(spark, data_dir).filter(F.col("scaled").isNotNull())
    return shapes.shape_clusters(pts, M_DEFAULT, k)


def direction_classifier(spark: SparkSession, data_dir: str, h: int = 5) -> DataFrame:
    """Probability that each symbol's price rises over the next h bars, from its query's shape."""
    hist = materialize(inputs.history(spark, data_dir, n_max=None))
    train = save_table(shapes.labelled_windows(hist, M_DEFAULT, h), "labelled-windows")
    scored, _ = shapes.direction_classifier(train, inputs.queries(spark, data_dir))
    return scored
