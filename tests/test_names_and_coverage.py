"""Name-record checks and search coverage, on made-up records."""

import datetime as dt
import unicodedata

from pastcast.functions.text import nfc, squeezed
from pastcast.sources.names import current_names


def test_name_flags(spark):
    t0 = dt.datetime(2019, 1, 1)
    decomposed = unicodedata.normalize("NFD", "바람공업")
    rows = [
        ("A1", "Alpha", t0),
        ("A1", "Alpha Two", t0 + dt.timedelta(days=1)),
        ("A2", "  Beta   Corp ", t0),
        ("A3", decomposed, t0),
        ("A4", None, t0),
        ("A5", "Gamma", t0),
        ("A5", "Gamma", t0),
    ]
    recs = spark.createDataFrame(rows, "symb string, name string, updated_at timestamp")
    cur = {r.symb: r.name for r in current_names(recs).collect()}
    assert cur == {"A1": "Alpha Two", "A2": "  Beta   Corp ", "A3": decomposed, "A4": None, "A5": "Gamma"}
    flags = {
        r.symb: (r.s, r.n)
        for r in current_names(recs).select("symb", squeezed("name").alias("s"), nfc("name").alias("n")).collect()
    }
    assert flags["A2"][0] == "Beta Corp"
    assert flags["A3"][1] == "바람공업" and flags["A3"][1] != decomposed
    assert flags["A4"] == (None, None)


def test_name_conflicts_job(spark, tmp_path):
    from pastcast.plans import source_jobs

    t0 = dt.datetime(2019, 1, 1)
    rows = [
        ("A1", "Alpha", t0),
        ("A1", "Alpha Two", t0 + dt.timedelta(days=1)),
        ("A2", " Beta", t0),
        ("A3", unicodedata.normalize("NFD", "Café"), t0),
        ("A4", None, t0),
        ("A5", "Fine", t0),
    ]
    spark.createDataFrame(rows, "symb string, name string, updated_at timestamp").write.parquet(
        str(tmp_path / "symbol_names.parquet")
    )
    got = {r.symb: (r.n_names, r.needs_trim, r.not_nfc) for r in source_jobs.name_conflicts(spark, str(tmp_path)).collect()}
    assert got == {"A1": (2, False, False), "A2": (1, True, False), "A3": (1, False, True)}


def test_coverage_statuses_are_consistent(spark, sf_mid):
    from pastcast.plans import report_jobs, search_jobs

    cov = {r.symb: r for r in report_jobs.history_coverage(spark, sf_mid).collect()}
    found = {r.symb for r in search_jobs.pattern_search(spark, sf_mid).collect()}
    assert {s for s, r in cov.items() if r.status == "ok"} == found
    for r in cov.values():
        if r.status == "no_history":
            assert r.n_hist == 0
        if r.status == "short_query":
            assert 0 < r.n_query < 59
