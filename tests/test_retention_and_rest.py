"""Known answers for the return of raters and the rest between workouts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelake.plans import ratings, workouts


def _seconds(*date: int) -> int:
    return int(dt.datetime(*date, tzinfo=dt.timezone.utc).timestamp())


def test_retention_by_cohort(spark, tmp_dir):
    rows = [
        (1, _seconds(2024, 12, 31, 23)), (1, _seconds(2025, 2, 1)), (1, _seconds(2025, 2, 1)),
        (2, _seconds(2024, 12, 1)), (3, _seconds(2025, 1, 1)), (None, _seconds(2025, 1, 1)), (4, 0), (4, None),
    ]
    spark.createDataFrame(rows, "id_user bigint, time_stamp bigint").write.parquet(f"{tmp_dir}/ratings.parquet")
    december, january = dt.date(2024, 12, 1), dt.date(2025, 1, 1)
    assert sorted(map(tuple, ratings.rater_retention(spark, tmp_dir).collect())) == [
        (december, 0, 2, 2, 1.0), (december, 2, 2, 1, 0.5), (january, 0, 1, 1, 1.0),
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_rest_when_clocks_change(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        found = workouts.rest_gaps(spark.sql("""
            SELECT id_user, workout_id, timestamp(start) AS start_at, timestamp(stop) AS end_at FROM VALUES
              ('a', 'w1', '2025-03-29T10:00:00Z', '2025-03-29T11:00:00Z'),
              ('a', 'w1', '2025-03-29T10:00:00Z', '2025-03-29T11:00:00Z'),
              ('a', 'w2', '2025-03-30T10:00:00Z', '2025-03-30T12:00:00Z'),
              ('a', 'w3', '2025-03-30T10:30:00Z', '2025-03-30T11:00:00Z'),
              ('a', 'w4', '2025-03-30T11:00:00Z', '2025-03-30T10:00:00Z'),
              (null, 'w5', '2025-03-30T11:00:00Z', '2025-03-30T12:00:00Z') AS t(id_user, workout_id, start, stop)
        """))
        gaps = sorted((r.workout_id, r.elapsed_hours, r.clock_hours, r.clock_days) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert gaps == [("w1", None, None, None), ("w2", 23, 24, 1), ("w3", -1, -1, 0)]


def test_rest_of_a_busy_athlete_is_found_by_several_tasks(spark):
    days = [0, 1, 29, 30, 95, 96, *range(200, 900, 7)]
    rows = spark.createDataFrame([("a", f"w{d}", d) for d in days], "id_user string, workout_id string, day int").selectExpr(
        "id_user", "workout_id", "timestamp_seconds(day * 86400) AS start_at", "timestamp_seconds(day * 86400 + 3600) AS end_at"
    )
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = workouts.rest_gaps(rows).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    want = {f"w{b}": (b - a) * 24 - 1 for a, b in zip(days, days[1:])} | {"w0": None}
    assert {r.workout_id: r.elapsed_hours for r in found} == want and len(found) == len(days)
    assert len({r.task for r in found}) > 1
