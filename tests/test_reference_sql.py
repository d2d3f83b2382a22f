"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

import os

import pytest

import compare
from pastcast.plans import analysis_jobs, bars_jobs, message_jobs, reference_sql, report_jobs, search_jobs, source_jobs

JOBS = {
    "bars_clean": bars_jobs.bars_clean,
    "symbol_universe": bars_jobs.symbol_universe,
    "time_axis": bars_jobs.time_axis,
    "window_min_range": search_jobs.window_min_range,
    "latest_snapshot": message_jobs.latest_snapshot,
    "window_correlations": search_jobs.window_correlations,
    "best_window": search_jobs.best_window,
    "pattern_search": search_jobs.pattern_search,
    "top_k_matches": search_jobs.top_k_matches,
    "pattern_report": report_jobs.pattern_report,
    "message_dedup": message_jobs.message_dedup,
    "stream_micro_batches": None,
    "stream_late_messages": None,
    "batch_version": report_jobs.batch_version,
    "history_json_scan": source_jobs.history_json_scan,
    "unpivot_prices": source_jobs.unpivot_prices,
    "truncate6": bars_jobs.truncate6,
    "bars_quality": bars_jobs.bars_quality,
    "flat_stretches": bars_jobs.flat_stretches,
    "score_distribution": analysis_jobs.score_distribution,
    "matched_prices": report_jobs.matched_prices,
    "align_match": report_jobs.align_match,
    "attach_names": report_jobs.attach_names,
    "names_load": source_jobs.names_load,
    "query_overlap": report_jobs.query_overlap,
    "match_followthrough": analysis_jobs.match_followthrough,
    "filter_symbols": message_jobs.filter_symbols,
    "history_reconcile": source_jobs.history_reconcile,
    "message_quarantine": message_jobs.message_quarantine,
    "history_json_quarantine": source_jobs.history_json_quarantine,
}


def _job(name):
    from pastcast.plans import stream_jobs

    return JOBS[name] or getattr(stream_jobs, name)


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_matches_reference_sql(spark, folder, name):
    data_dir = f"{compare.DATA}/{folder}"
    if not os.path.exists(f"{data_dir}/daily_bars.parquet"):
        pytest.skip(f"no {folder} tables")
    df = _job(name)(spark, data_dir)
    got = compare.spark_rows(df)
    want = compare.duck_rows(compare.duck(data_dir), reference_sql.BY_QUERY[name], df.columns)
    assert got == want
