"""Several triggers, late records, odd texts and failed reads (all values are made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

import builders
from pastcast.operators.merge import BarsTable
from pastcast.plans import stream_jobs
from pastcast.sources import history_json, messages
from pastcast.streaming import monitor


def _append(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_late_records_are_counted(spark, tmp_path):
    path = str(tmp_path / "quotes.parquet")
    start = dt.datetime(2020, 4, 6)
    schema = "kpartition int, koffset bigint, msg_ts timestamp"
    days = [0, 3, 0, 1, 3]
    for k, day in enumerate(days):
        offset = 1 if k == 4 else k  # the last one is read again
        _append(spark.createDataFrame([(0, offset, start + dt.timedelta(days=day, seconds=offset))], schema), path)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)
    found = stream_jobs.count_intervals(spark, stream)
    want = monitor.interval_counts(spark.read.parquet(path))
    assert sorted(found.select(*want.columns).collect()) == sorted(want.collect())
    assert sum(r.n_records for r in found.collect()) == 4


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        (b'{"20200401":5630,"symb":"A1"}', None),
        (b'{"20200401":"5.63e3","symb":"A1"}', None),
        (b'{"20200401":5630,"s\\u0079mb":"A1"}', None),
        (b"\xff{}", "not_one_object"),
        (b'{"20200401":5630,"symb":"A\xff"}', "not_one_object"),
        (b"{'20200401':5630,'symb':'A1'}", "not_one_object"),
        (b'{"20200401":NaN,"symb":"A1"}', "not_one_object"),
        (b'{"20200401":5630,"symb":7,"x":{"symb":"A1"}}', "no_symb"),
        (b'{"20200401":"5630d","symb":"A1"}', "no_prices"),
        (b'{"20200401":"0x1p3","symb":"A1"}', "no_prices"),
    ],
)
def test_only_strict_json_is_a_snapshot(spark, value, reason):
    row = messages.decode_records(builders.records(spark, [value])).first()
    assert row.reason == reason
    assert reason or row.symb == "A1"


def test_a_history_line_without_prices_has_no_labels(spark):
    lines = spark.createDataFrame([("f", 1, '{"symb":"A1"}')], "file_name string, line_no int, line string")
    assert history_json.scan(lines).first()[2:] == ("A1", 0, 0, None, None)


def test_a_merge_raises_when_the_table_cannot_be_read(spark, tmp_path):
    path = tmp_path / "bars"
    path.mkdir()
    (path / "trade_month=202004").mkdir()
    broken = path / "trade_month=202004" / "part-0.parquet"
    broken.write_text("not parquet")
    loads = [("A1", dt.date(2020, 4, 1), 1, 1, dt.datetime(2020, 4, 2))]
    with pytest.raises(Exception) as error:
        BarsTable(spark, str(path)).merge(
            spark.createDataFrame(loads, "symb string, trade_date date, close_price bigint, volume bigint, loaded_at timestamp")
        )
    assert not (isinstance(error.value, AnalysisException) and error.value.getCondition() == "PATH_NOT_FOUND")
    assert broken.read_text() == "not parquet"
    assert os.listdir(path / "trade_month=202004") == ["part-0.parquet"]
