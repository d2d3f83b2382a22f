"""Results that other jobs derive from the streaming report (prices are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from pastcast.plans import message_jobs, stream_jobs


def test_quarantine_counts_add_up_to_the_quarantined_messages(spark, sf_small):
    counts = stream_jobs.stream_quarantine_counts(spark, sf_small).groupBy("reason").agg(F.sum("n_messages").alias("n"))
    want = message_jobs.message_quarantine(spark, sf_small).groupBy("reason").count()
    assert {r.reason: r.n for r in counts.collect()} == {r.reason: r["count"] for r in want.collect()}
