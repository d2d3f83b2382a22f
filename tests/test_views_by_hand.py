"""Series, stacked views and recent bars against values worked out by hand (all made up)."""

import datetime as dt
import math

import pytest

from pastcast.operators import bars
from pastcast.operators.windows import history_from_clean, scale_windows, sliding_windows
from pastcast.sources.tables import stream_table

DAYS = [dt.date(2020, 1, d) for d in (1, 2, 3, 6, 7)]


@pytest.fixture(scope="module")
def clean(spark):
    rows = [("A", d, p) for d, p in zip(DAYS, (2.0, 4.0, 3.0, 3.0, 3.0), strict=True)] + [("B", DAYS[0], 9.0)]
    return spark.createDataFrame(rows[::-1], "symb string, trade_date date, price double")


def test_packed_series(clean):
    found = {r.symb: (r.dates, r.prices, r.n) for r in bars.price_series(clean).collect()}
    assert found == {"A": (DAYS, [2.0, 4.0, 3.0, 3.0, 3.0], 5), "B": (DAYS[:1], [9.0], 1)}
    recent = {r.symb: (r.dates, r.prices) for r in bars.recent_series(clean, 2).collect()}
    assert recent == {"A": (DAYS[3:], [3.0, 3.0]), "B": (DAYS[:1], [9.0])}


@pytest.mark.parametrize("as_file", [True, False])
def test_a_table_streams_from_a_file_or_a_folder(spark, clean, tmp_path, as_file):
    folder = f"{tmp_path}/{'parts' if as_file else 'bars.parquet'}"
    clean.coalesce(1).write.parquet(folder)
    if as_file:
        part = next((tmp_path / "parts").glob("*.parquet"))
        (tmp_path / "bars.parquet").write_bytes(part.read_bytes())
    stream = stream_table(spark, f"file://{tmp_path}", "bars")
    query = stream.writeStream.format("memory").queryName("streamed").trigger(availableNow=True).start()
    assert query.awaitTermination(60)
    assert spark.table("streamed").count() == 6
