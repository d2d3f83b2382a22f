"""What followed the matches: follow-through, forecasts, backtests, score spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pastcast.operators import dense_search
from pastcast.operators.windows import prepared_windows
from pastcast.session import materialize


def followthrough(matches: DataFrame, history: DataFrame, m: int, h: int, keys: list[str]) -> DataFrame:
    """For each match, the bars 1..h after its window's last bar, with their return.

    ret = price of bar e + k / price of bar e - 1, where e is the window's
    last index.  Bars past the end of the history give no row.  Positions
    are generated and looked up by equi-joins on (symb, idx).
    """
    base = matches.select(*keys, "start_idx", (F.col("start_idx") + F.lit(m - 1)).alias("e"))
    hist = history.select("symb", "idx", "ts", "price")
    last = hist.select("symb", F.col("idx").alias("e"), F.col("price").alias("e_price"))
    steps = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("k")).withColumn("idx", F.col("e") + F.col("k"))
    rows = steps.join(hist, ["symb", "idx"]).join(last, ["symb", "e"])
    return rows.select(
        *keys,
        F.col("k").cast("int").alias("k"),
        F.col("ts").alias("hist_ts"),
        F.col("price").alias("hist_price"),
        (F.col("price") / F.col("e_price") - 1).alias("ret"),
    )


def analog_forecast(top: DataFrame, history: DataFrame, queries: DataFrame, m: int, h: int) -> DataFrame:
    """Per symbol and step 1..h, the mean return that followed its top matches, applied to the last query price."""
    f = followthrough(top, history, m, h, ["symb", "rank"])
    agg = f.groupBy("symb", "k").agg(F.count(F.lit(1)).cast("int").alias("n_analogs"), F.avg("ret").alias("mean_ret"))
    last_price = queries.select("symb", F.element_at("prices", -1).alias("_last"))
    return agg.join(last_price, "symb").select(
        "symb",
        F.col("k").alias("step"),
        "n_analogs",
        "mean_ret",
        (F.col("_last") * (1 + F.col("mean_ret"))).alias("forecast_price"),
    )


def backtest(series: DataFrame, m: int, n_hist: int, h: int, n_eval: int) -> DataFrame:
    """Replay the search at each of a symbol's last evaluation days.

    ``series`` is (symb, idx, ts, price) over the full clean history.  For an
    evaluation index e the query is bars e-m+1..e and the candidates are the
    windows inside the ``n_hist`` bars before it.  A window's scaling does
    not depend on the query, so all windows are scaled once; the query at e
    is simply the window starting at e-m+1.  A symbol's evaluations are
    scored together against its windows in one product, each restricted to
    its own candidate range.
    """
    wins = prepared_windows(series, m)
    n = series.groupBy("symb").agg(F.count(F.lit(1)).alias("n"))
    evals = n.select(
        "symb", F.explode(F.sequence(F.col("n") - n_eval - h, F.col("n") - 1 - h)).alias("e")
    ).filter(F.col("e") >= n_hist + m - 1)
    first = F.col("e") - m - n_hist + 1
    q = (
        wins.join(evals.withColumn("start_idx", F.col("e") - (m - 1)), ["symb", "start_idx"])
        .filter(F.col("scaled").isNotNull())
        .select("symb", "e", "scaled", first.alias("cand_lo"), (first + (n_hist - m)).alias("cand_hi"))
    )
    chosen = dense_search.best_windows(materialize(q), wins, ["e"])
    # A symbol's bars are bounded by the trading calendar, so they fit one array.
    bars = series.groupBy("symb").agg(F.sort_array(F.collect_list(F.struct("idx", "ts", "price"))).alias("bars"))

    def bar(idx: Column) -> Column:
        return F.get("bars", idx)

    def change(idx: Column) -> Column:
        return bar(idx + h)["price"] / bar(idx)["price"] - 1

    return chosen.join(bars, "symb").select(
        "symb",
        bar(F.col("e"))["ts"].alias("eval_date"),
        bar(F.col("start_idx"))["ts"].alias("match_date"),
        "similarity",
        change(F.col("start_idx") + (m - 1)).alias("match_ret"),
        change(F.col("e")).alias("actual_ret"),
    )


def hit_rate(backtests: DataFrame) -> DataFrame:
    """Per symbol: evaluations, same-direction hits (zeros never hit), hit rate, mean score."""
    hit = ((F.col("match_ret") > 0) & (F.col("actual_ret") > 0)) | ((F.col("match_ret") < 0) & (F.col("actual_ret") < 0))
    return backtests.groupBy("symb").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(hit.cast("bigint")).alias("hits"),
        F.avg("similarity").alias("mean_similarity"),
    ).select("symb", "n", "hits", (F.col("hits") / F.col("n")).alias("hit_rate"), "mean_similarity")


def score_histogram(scores: DataFrame) -> DataFrame:
    """Counts of scores in bins of width 0.1 per symbol; NULL scores in bin -1."""
    b = F.least(F.floor((F.col("similarity") + 1) * 10), F.lit(19)).cast("int")
    binned = scores.withColumn("bin", F.when(F.col("similarity").isNull(), F.lit(-1)).otherwise(b))
    agg = binned.groupBy("symb", "bin").agg(F.count(F.lit(1)).alias("n"))
    return agg.select(
        "symb", "bin", F.when(F.col("bin") >= 0, F.lit(-1.0) + F.col("bin") / 10.0).alias("bin_lo"), "n"
    )


def score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile score per symbol, with the exact count."""
    s = scores.filter(F.col("similarity").isNotNull())
    agg = s.groupBy("symb").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("similarity", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("symb", "n", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"))
