"""One-minute price bars from the stream of snapshots.

A snapshot's tick is the day's price so far.  The stream's state keeps the
distinct ticks of each symbol and minute, so a message counts in its minute
however late it arrives, a repeated one counts once, and neither the reading
order nor the number of triggers changes a bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pastcast.functions.series import yyyymmdd
from pastcast.sources.messages import decode_records, valid_snapshots


def ticks(records: DataFrame) -> DataFrame:
    """(symb, minute_start, tick) of every valid message with a price for the UTC day of its msg_ts.

    ``message`` is what a producer's retry has in common with the message it repeats.
    """
    marked = records.withColumn("message", F.xxhash64("kpartition", "msg_ts", F.coalesce("msg_key", F.lit(b"")), F.col("msg_key").isNull(), "msg_value"))
    snaps = valid_snapshots(decode_records(marked), ["message"])
    place = F.array_position("labels", yyyymmdd(F.col("msg_ts"))).cast("int")
    priced = snaps.withColumn("price", F.when(place > 0, F.get("prices", place - 1)))
    tick = F.struct("message", "koffset", "kpartition", "msg_ts", "price")
    return priced.where("price is not null").select("symb", F.date_trunc("minute", "msg_ts").alias("minute_start"), tick.alias("tick"))


def _bar(found: Column) -> Column:
    """Open, high, low, close and number of the ticks, which are sorted by message and offset: of a repeated one the first counts."""
    none = "struct<message: bigint, n: bigint, high: double, low: double, first: {0}, last: {0}>".format("struct<msg_ts: timestamp, kpartition: int, koffset: bigint, price: double>")

    def add(bar: Column, tick: Column) -> Column:
        at = F.struct(tick["msg_ts"].alias("msg_ts"), tick["kpartition"].alias("kpartition"), tick["koffset"].alias("koffset"), tick["price"].alias("price"))
        with_tick = F.struct(
            tick["message"].alias("message"), (F.coalesce(bar["n"], F.lit(0)) + 1).alias("n"),
            F.greatest(bar["high"], tick["price"]).alias("high"), F.least(bar["low"], tick["price"]).alias("low"),
            F.least(bar["first"], at).alias("first"), F.greatest(bar["last"], at).alias("last"),
        )
        return F.when(bar["message"] == tick["message"], bar).otherwise(with_tick.cast(none))

    return F.aggregate(F.sort_array(found), F.from_json(F.lit("{}"), none), add)


def minute_bars(records: DataFrame) -> DataFrame:
    """symb, minute_start, open, high, low, close, n_ticks; of a stream, the bars that a trigger changed.

    Minutes without ticks have no bar.
    """
    found = ticks(records).groupBy("symb", "minute_start").agg(F.collect_set("tick").alias("ticks"))
    return found.withColumn("bar", _bar(F.col("ticks"))).select(
        "symb", "minute_start", F.col("bar.first.price").alias("open"), "bar.high", "bar.low", F.col("bar.last.price").alias("close"), F.col("bar.n").alias("n_ticks")
    )
