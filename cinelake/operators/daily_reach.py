"""How many different people were active in any range of days, from one small summary a day.

A summary is a sketch of the people seen.  Sketches of several days can be
merged, so a range of days needs no look at the events, and somebody who comes
back counts once.  Estimates are within 5 % (their standard error is below 1 %).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_BITS = 14


def add_days(events: DataFrame, person: str, day: str, table: str) -> None:
    """Append the summaries of ``events`` to the table at ``table``, which may not exist yet.

    Days can come in any order and more than once: several summaries of a day
    are merged when they are read.  Rows without a person or a day are left out.
    """
    known = events.where(F.col(person).isNotNull() & F.col(day).isNotNull())
    # Distinct pairs are not needed: a sketch takes no notice of repeats, and Spark merges partial ones of a busy day.
    summary = known.groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(person, SKETCH_BITS).alias("seen"))
    summary.write.mode("append").parquet(table)


def active_between(spark: SparkSession, table: str, first: str, last: str) -> float:
    """The estimated number of different people from day ``first`` to day ``last``, both included."""
    days = spark.read.parquet(table).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return float(days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("seen")), F.lit(0))).first()[0])


def rolling_active(spark: SparkSession, table: str, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """``day``, ``window_days`` and ``active`` for each summarised day and each number of days that end with it."""
    days = spark.read.parquet(table)
    sizes = days.withColumn("window_days", F.explode(F.array(*map(F.lit, windows))))
    # A day counts in the windows that end with it or on one of the days after.
    ends = sizes.select("seen", "window_days", F.explode(F.sequence("day", F.date_add("day", F.col("window_days") - 1))).alias("day"))
    merged = ends.groupBy("day", "window_days").agg(F.hll_sketch_estimate(F.hll_union_agg("seen")).cast("double").alias("active"))
    return merged.join(days.select("day").distinct(), "day", "left_semi")
