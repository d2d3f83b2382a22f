"""Matches that rested on history which was completed or corrected later.

Every bar has the time it was loaded, so the history known on a day is what
had been loaded before it.  All queries of a symbol meet its loads in one
group, bounded by the trading calendar, and days between which nothing was
loaded share one search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pastcast.operators.dense_search import standardized_rows, standardized_windows
from pastcast.udf_shipping import ship_by_value

ship_by_value(__name__)

REVISED = "symb string, quote_date date, known_start date, known_similarity double, revised_start date, revised_similarity double"


def _matches(loads: pd.DataFrame, queries: np.ndarray, m: int, n: int) -> list[tuple]:
    """(start date, score) of the best window for each standardized query; None without one."""
    bars = loads.drop_duplicates("trade_date", keep="last")
    bars = bars[bars.close_price.notna()].tail(n)
    starts, windows = standardized_windows(bars.close_price.to_numpy(dtype=float), m)
    if not len(starts):
        return [(None, None)] * len(queries)
    scores = np.clip(queries @ windows.T, -1.0, 1.0)
    best = np.round(scores, 9).argmax(axis=1)
    days = bars.trade_date.to_numpy()
    return [(days[starts[b]], row[b]) for b, row in zip(best, scores, strict=True)]


def _revise(loads: pd.DataFrame, queries: pd.DataFrame, m: int, n: int) -> pd.DataFrame:
    rows = []
    if len(loads) and len(queries):
        loads = loads.sort_values(["trade_date", "loaded_at"])
        flat, shapes = standardized_rows(np.vstack(queries.prices))
        queries = queries[~flat].reset_index(drop=True)
        known_loads = np.array([(loads.loaded_at < pd.Timestamp(day)).sum() for day in queries.quote_date], dtype=int)
        revised = _matches(loads, shapes, m, n)
        for count in np.unique(known_loads):
            same = np.flatnonzero(known_loads == count)
            day = pd.Timestamp(queries.quote_date[same[0]])
            known = [revised[k] for k in same] if count == len(loads) else _matches(loads[loads.loaded_at < day], shapes[same], m, n)
            rows += [(queries.symb[k], queries.quote_date[k], *before, *revised[k]) for k, before in zip(same, known, strict=True)]
    found = pd.DataFrame(rows, columns=["symb", "quote_date", "known_start", "known_similarity", "revised_start", "revised_similarity"])
    return found[found.known_start.notna() | found.revised_start.notna()]


def match_revisions(loads: DataFrame, queries: DataFrame, m: int, n: int) -> DataFrame:
    """Per query (symb, quote_date, prices): its best window in the history known at 00:00 UTC that day, and in all of it.

    ``loads`` are bars as delivered (symb, trade_date, close_price,
    loaded_at); the last load of a day is valid and one without a price
    removes the day.  ``changed`` says whether the window moved, appeared or
    went.  Queries without a match in either history give no row.
    """
    bars = loads.select("symb", "trade_date", "close_price", "loaded_at")
    asked = queries.select("symb", "quote_date", "prices")
    found = bars.groupBy("symb").cogroup(asked.groupBy("symb")).applyInPandas(lambda b, q: _revise(b, q, m, n), REVISED)
    return found.withColumn("changed", ~F.col("known_start").eqNullSafe(F.col("revised_start")))
