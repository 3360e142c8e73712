"""Pairs of intervals that overlap in time.

Intervals meet in buckets of time.  A bucket is as long as the intervals that
it holds, so each lies in two at most, however long it lasts: short ones look
for their partners in the buckets of every longer kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST_BITS = 32  # 2**32 microseconds are a little more than an hour; every next kind is twice as long


def overlapping(intervals: DataFrame, key: str, start: str, end: str, order: list[str]) -> DataFrame:
    """Every two of the distinct ``intervals`` with an equal ``key`` that share more than an instant, once.

    The first of a pair, by ``start``, then ``end``, then ``order`` (nulls
    first), is in the column ``first`` and the second in ``second``, both with
    all columns.  Intervals with a null among key, start and end, or without
    duration, overlap nothing.  Very active keys are spread over time.
    """
    a, b = F.unix_micros(start), F.unix_micros(end)
    longer = F.greatest(F.lit(1.0), (b - a) / (1 << SHORTEST_BITS))
    known = intervals.select(
        F.struct("*").alias("row"), F.col(key).alias("key"), a.alias("from"), b.alias("to"),
        F.ceil(F.log2(longer)).cast("int").alias("kind"), F.struct(start, end, *order).alias("rank"),
    ).where("key is not null and to > from")

    def bucket(instant: str) -> Column:
        return F.expr(f"shiftright({instant}, {SHORTEST_BITS} + at_kind)")

    def buckets(df: DataFrame) -> DataFrame:
        # The last instant of an interval does not belong to it.
        return df.withColumn("bucket", F.explode(F.sequence(bucket("from"), bucket("to - 1"))))

    held = buckets(known.withColumn("at_kind", F.col("kind"))).alias("a")
    # There are a few dozen kinds at most: twice as long each time.
    longest = known.agg(F.max("kind").alias("k")).scalar()
    seeking = buckets(known.withColumn("at_kind", F.explode(F.sequence("kind", longest)))).alias("b")
    met = held.join(seeking, ["key", "at_kind", "bucket"])
    later = F.greatest("a.from", "b.from")
    once = bucket("greatest(a.from, b.from)") == F.col("bucket")  # where the shared time begins
    pairs = met.where((later < F.least("a.to", "b.to")) & once & ((F.col("b.kind") < F.col("a.kind")) | (F.col("a.rank") < F.col("b.rank"))))
    swap = F.col("b.rank") < F.col("a.rank")
    return pairs.select(
        F.when(swap, F.col("b.row")).otherwise(F.col("a.row")).alias("first"),
        F.when(swap, F.col("a.row")).otherwise(F.col("b.row")).alias("second"),
    )
