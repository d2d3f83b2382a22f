"""Writers and readers give back what they were given."""

import datetime as dt

from pyspark.sql import functions as F

import builders
from pastcast.operators.merge import BarsTable
from pastcast.sources import names as name_source


def test_names_json_array_roundtrip(spark, tmp_path):
    # Made-up names with commas, quotes, non-ASCII text, a decomposed form and a NULL.
    pairs = [("A1", 'Alpha, "Inc"'), ("A2", "  바람  공업 "), ("A3", "Café"), ("A4", None), ("A4", None)]
    df = builders.names(spark, pairs)
    name_source.write_names_json_array(df, str(tmp_path / "names"))
    files = [p for p in (tmp_path / "names").iterdir() if p.name.startswith("part-")]
    text = "".join(p.read_text(encoding="utf-8") for p in files)
    assert text.count("\n") == 0 and text.strip().startswith("[") and text.strip().endswith("]")
    back = name_source.read_names_json_array(spark, str(tmp_path / "names")).collect()
    assert sorted((r.symb, r.name) for r in back) == sorted(pairs, key=lambda p: (p[0], p[1] or ""))


def test_bars_merge_is_idempotent_and_order_free(spark, tmp_path):
    t0 = dt.datetime(2019, 1, 2, 7)
    loads = spark.createDataFrame(
        [
            ("A1", dt.date(2019, 1, 2), 100, 5, t0),
            ("A1", dt.date(2019, 1, 2), 101, 5, t0 + dt.timedelta(days=2)),
            ("A1", dt.date(2019, 1, 3), None, 0, t0 + dt.timedelta(days=1)),
            ("A1", dt.date(2019, 1, 3), 102, 1, t0),
            ("A2", dt.date(2019, 2, 1), 7, None, t0),
        ],
        "symb string, trade_date date, close_price bigint, volume bigint, loaded_at timestamp",
    )
    a = BarsTable(spark, str(tmp_path / "a"))
    a.merge(loads.filter(F.col("loaded_at") > t0))
    a.merge(loads)
    a.merge(loads)
    b = BarsTable(spark, str(tmp_path / "b"))
    b.merge(loads)
    got_a = sorted(tuple(r) for r in a.read().collect())
    got_b = sorted(tuple(r) for r in b.read().collect())
    assert got_a == got_b
    assert [(r[0], r[1], r[2]) for r in got_a] == [
        ("A1", dt.date(2019, 1, 2), 101),
        ("A1", dt.date(2019, 1, 3), None),
        ("A2", dt.date(2019, 2, 1), 7),
    ]
