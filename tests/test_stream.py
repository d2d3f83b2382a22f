"""The streaming report against the batch plan, over several triggers and a restart."""

import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import compare
from pastcast.operators.dense_search import best_windows
from pastcast.operators.windows import prepared_windows
from pastcast.plans import inputs, stream_jobs
from pastcast.session import materialize


@pytest.fixture(scope="module")
def split_tables(spark, sf_small, tmp_path_factory):
    """The small tables, with the messages split into four files in arrival order."""
    out = tmp_path_factory.mktemp("stream-input")
    for t in ["history_json", "symbol_names", "daily_bars"]:
        spark.read.parquet(f"{sf_small}/{t}.parquet").write.parquet(str(out / f"{t}.parquet"))
    recs = spark.read.parquet(f"{sf_small}/quote_messages.parquet")
    part = F.ntile(4).over(Window.orderBy("kpartition", "koffset"))
    tagged = recs.withColumn("_part", part)
    for i in range(1, 5):
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(
            str(out / "quote_messages.parquet")
        )
    return str(out)


def _rows(df):
    return compare.spark_rows(df, digits=9)


def test_kept_windows_are_not_shuffled_by_a_trigger(spark, split_tables):
    kept = prepared_windows(inputs.history(spark, split_tables), 59).repartition(8, "symb").persist()
    try:
        queries = materialize(inputs.queries(spark, split_tables))
        best = best_windows(queries, kept, [])
        assert best.count() > 0
        plan = best._jdf.queryExecution().executedPlan().toString()
        above, cached = plan.split("InMemoryTableScan", 1)[0].splitlines(), "InMemoryTableScan" in plan
        group = next(i for i, line in enumerate(above) if "FlatMapCoGroupsInPandas" in line)
        assert cached and not any("Exchange" in line for line in above[group:])
        split = best_windows(queries, kept, [], bucket_size=0.5)
        assert _rows(split) == _rows(best)
    finally:
        kept.unpersist()


def test_latest_snapshot_state_equals_batch(spark, split_tables):
    from pastcast.plans import message_jobs

    streamed = stream_jobs.stream_latest_snapshot(spark, split_tables)
    batch = message_jobs.latest_snapshot(spark, split_tables)
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_micro_batch_counts_equal_batch(spark, split_tables):
    from pastcast.streaming import monitor

    streamed = stream_jobs.stream_micro_batches(spark, split_tables)
    batch = monitor.interval_counts(spark.read.parquet(f"{split_tables}/quote_messages.parquet"))
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_a_larger_topic_is_decoded_by_more_tasks_not_larger_ones(spark, split_tables, monkeypatch):
    tasks = []
    for stored in (400 << 20, 4000 << 20):
        monkeypatch.setattr(stream_jobs, "table_bytes", lambda *_: stored)
        plan = stream_jobs._spread_records(spark, split_tables)._jdf.queryExecution().logical().toString()
        tasks.append(int(re.search(r"Repartition (\d+)", plan)[1]))
    assert tasks == [100, 1000]
