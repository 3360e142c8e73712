"""Jobs over the fitness documents: athletes, workouts and their join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake import tables
from cinelake.functions import dates as D
from cinelake.operators import intervals, relational
from cinelake.sources import documents

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed athletes from the valid athlete documents (repeats kept)."""
    return documents.parse_athletes(tables.load(spark, data_dir, "athlete_docs"))


def workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed workouts from the valid workout documents (repeats kept)."""
    return documents.parse_workouts(tables.load(spark, data_dir, "workout_docs"))


def parse_workout_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed workouts from the valid workout documents."""
    return workouts(spark, data_dir)


def parse_workout_docs_job(spark: SparkSession, data_dir: str, target: str, quarantine: str) -> None:
    """Write typed workouts to ``target`` and invalid documents to ``quarantine``."""
    docs = tables.load(spark, data_dir, "workout_docs")
    documents.parse_workouts(docs).write.mode("overwrite").parquet(target)
    documents.invalid_documents(docs).write.mode("overwrite").parquet(quarantine)


JOIN_SQL = """
SELECT a.athlete_id, a.full_name, a.username, a.email, a.birthdate_ms, a.height, a.weight,
       w.workout_id, w.id_sport, w.start_at, w.end_at, w.calories, w.distance, w.average_heart_rate
FROM {workouts} w JOIN {athletes} a ON w.id_user = a.athlete_id
"""


def join_athlete_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workout joined to the athlete it names (inner equi-join in SQL)."""
    return relational.sql_join(
        spark, {"workouts": workouts(spark, data_dir), "athletes": athletes(spark, data_dir)}, JOIN_SQL
    )


def workouts_per_athlete_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete and sport: distinct workouts, distance and calories, mean heart rate."""
    joined = join_athlete_workouts(spark, data_dir)
    once = joined.dropDuplicates(["athlete_id", "workout_id"])
    return once.groupBy("athlete_id", "id_sport").agg(
        F.countDistinct("workout_id").alias("n_workouts"),
        F.sum("distance").alias("total_distance"),
        F.sum("calories").alias("total_calories"),
        F.avg("average_heart_rate").alias("mean_heart_rate"),
    )


def athlete_ages(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each athlete's birth instant and completed years at ``as_of`` (UTC)."""
    docs = tables.load(spark, data_dir, "athlete_docs").distinct()
    a = documents.parse_athletes(docs).dropDuplicates(["athlete_id"])
    as_of_ms = int(as_of.timestamp() * 1000)
    ms = F.col("birthdate_ms")
    age = D.completed_years(
        D.utc_date_of_millis(ms), D.milli_of_day(ms),
        D.utc_date_of_millis(F.lit(as_of_ms)), D.milli_of_day(F.lit(as_of_ms)),
    )
    return a.select(
        "athlete_id",
        F.timestamp_millis(ms).alias("birth"),
        F.when(ms.isNotNull(), age).alias("age_years"),
    )


def _micros_between(start: str, end: str):
    return F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))


def workout_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order of each workout's start and end, and elapsed whole minutes and days."""
    w = workouts(spark, data_dir)
    s, e = F.col("start_at"), F.col("end_at")
    direction = (
        F.when(s.isNull() & e.isNull(), 0)
        .when(e.isNull(), -1)
        .when(s.isNull(), 1)
        .when(e < s, -1)
        .when(e == s, 0)
        .otherwise(1)
    )
    diff = _micros_between("start_at", "end_at")
    return w.select(
        "workout_id",
        direction.cast("int").alias("direction"),
        (diff / F.lit(60_000_000)).cast("long").alias("elapsed_minutes"),
        (diff / F.lit(86_400_000_000)).cast("long").alias("elapsed_days"),
    )


def derive_workout_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, whole minutes and remainder, speed and log calories of each workout."""
    w = workouts(spark, data_dir)
    ms = F.unix_millis(F.col("end_at")) - F.unix_millis(F.col("start_at"))
    return w.select(
        "workout_id",
        ms.alias("duration_ms"),
        F.expr("(unix_millis(end_at) - unix_millis(start_at)) div 60000").alias("minutes"),
        F.expr("(unix_millis(end_at) - unix_millis(start_at)) % 60000").alias("rest_ms"),
        F.when(ms > 0, F.col("distance") / 1000 / (ms / 3_600_000)).alias("speed_kmh"),
        F.when(F.col("calories") > 0, F.ln(F.col("calories").cast("double"))).alias("log_calories"),
    )


LOCAL_ZONE = "Europe/Madrid"
MONTH = 30 * 86_400  # seconds


def rest_gaps(workouts: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each athlete's rest before every workout, as elapsed time and by the clocks of ``zone``.

    The clock difference ignores that clocks change in spring and autumn.
    Whole hours and days, truncated toward zero; overlaps are negative.
    """
    columns = ["id_user", "workout_id", "start_at", "end_at"]
    known = workouts.where("id_user is not null and end_at >= start_at").select(columns).distinct()
    # Workouts are sorted by athlete and month, so that no task gets all of a busy athlete.
    known = known.withColumn("month", F.floor(F.unix_seconds("start_at") / MONTH))
    before = Window.partitionBy("id_user", "month").orderBy("start_at", "end_at", "workout_id")
    last = known.groupBy("id_user", "month").agg(F.max(F.struct("start_at", "end_at", "workout_id")).alias("last"))
    month_before = F.lag("last.end_at").over(Window.partitionBy("id_user").orderBy("month"))
    known = known.join(last.select("id_user", "month", month_before.alias("earlier_end")), ["id_user", "month"])

    def hours(start: Column, end: Column, n: int) -> Column:
        gap = F.unix_micros(end) - F.unix_micros(start)
        return F.call_function("div", gap, F.lit(n * 3_600_000_000))

    previous, start = F.col("previous_end"), F.col("start_at")
    clocks = F.from_utc_timestamp(previous, zone), F.from_utc_timestamp(start, zone)
    return known.withColumn("previous_end", F.coalesce(F.lag("end_at").over(before), "earlier_end")).select(
        *columns, "previous_end", hours(previous, start, 1).alias("elapsed_hours"),
        hours(*clocks, 1).alias("clock_hours"), hours(*clocks, 24).alias("clock_days"),
    )


def overlapping_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two workouts of one athlete that overlap, such as one run recorded by two devices."""
    columns = ["workout_id", "start_at", "end_at"]
    known = workouts(spark, data_dir).where("id_user is not null and end_at >= start_at").select("id_user", *columns).distinct()
    pairs = intervals.overlapping(known, "id_user", "start_at", "end_at", ["workout_id"])
    shared = F.unix_micros(F.least("first.end_at", "second.end_at")) - F.unix_micros("second.start_at")
    return pairs.select(
        "first.*", *(F.col(f"second.{c}").alias(f"other_{c}") for c in columns),
        F.call_function("div", shared, F.lit(1_000_000)).alias("overlap_seconds"),
    )


def workout_rest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rest between each athlete's consecutive workouts."""
    return rest_gaps(workouts(spark, data_dir))


# --------------------------------------------------------- reference SQL (DuckDB)

_INSTANT = """CASE json_type(doc, '$.{f}')
  WHEN 'OBJECT' THEN make_timestamp(TRY_CAST(json_extract(doc, '$.{f}."$$date"') AS BIGINT) * 1000)
  WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(doc, '$.{f}'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T')
                           THEN make_timestamp(epoch_us(TRY_CAST(json_extract_string(doc, '$.{f}') AS TIMESTAMPTZ))) END
  END"""

_WORKOUTS = f"""
wd AS (SELECT doc FROM workout_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
w AS (SELECT json_extract_string(doc, '$._id') AS workout_id, json_extract_string(doc, '$.idUser') AS id_user,
             json_extract_string(doc, '$.idSport') AS id_sport,
             {_INSTANT.format(f='start')} AS start_at, {_INSTANT.format(f='end')} AS end_at,
             TRY_CAST(json_extract_string(doc, '$.calories') AS BIGINT) AS calories,
             TRY_CAST(json_extract_string(doc, '$.distance') AS BIGINT) AS distance,
             TRY_CAST(json_extract_string(doc, '$.averageHeartRate') AS BIGINT) AS average_heart_rate
      FROM wd)
"""

_ATHLETES = """
ad AS (SELECT doc FROM athlete_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
a AS (SELECT json_extract_string(doc, '$._id') AS athlete_id, json_extract_string(doc, '$.fullName') AS full_name,
             json_extract_string(doc, '$.username') AS username, json_extract_string(doc, '$.email') AS email,
             TRY_CAST(json_extract(doc, '$.birthdate."$$date"') AS BIGINT) AS birthdate_ms,
             TRY_CAST(json_extract_string(doc, '$.height') AS DOUBLE) AS height,
             TRY_CAST(json_extract_string(doc, '$.weight') AS BIGINT) AS weight
      FROM ad)
"""

PARSE_WORKOUT_DOCS_SQL = "WITH " + _WORKOUTS + "SELECT * FROM w"

JOIN_ATHLETE_WORKOUTS_SQL = "WITH " + _WORKOUTS + ", " + _ATHLETES + """
SELECT a.athlete_id, a.full_name, a.username, a.email, a.birthdate_ms, a.height, a.weight,
       w.workout_id, w.id_sport, w.start_at, w.end_at, w.calories, w.distance, w.average_heart_rate
FROM w JOIN a ON w.id_user = a.athlete_id
"""

WORKOUTS_PER_ATHLETE_SPORT_SQL = "WITH " + _WORKOUTS + ", " + _ATHLETES + """
, j AS (SELECT DISTINCT ON (a.athlete_id, w.workout_id) a.athlete_id, w.*
        FROM w JOIN a ON w.id_user = a.athlete_id)
SELECT athlete_id, id_sport, count(DISTINCT workout_id) AS n_workouts, sum(distance) AS total_distance,
       sum(calories) AS total_calories, avg(average_heart_rate) AS mean_heart_rate
FROM j GROUP BY athlete_id, id_sport
"""

ATHLETE_AGES_SQL = "WITH " + _ATHLETES + """
, b AS (SELECT DISTINCT ON (athlete_id) athlete_id, make_timestamp(birthdate_ms * 1000) AS birth FROM a)
SELECT athlete_id, birth,
       CAST((2027 - year(birth)) - CASE WHEN birth + to_years(CAST(2027 - year(birth) AS INTEGER))
                                             > TIMESTAMP '2027-01-01 00:00:00' THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM b
"""

WORKOUT_DURATIONS_SQL = "WITH " + _WORKOUTS + """
SELECT workout_id,
       CAST(CASE WHEN start_at IS NULL AND end_at IS NULL THEN 0 WHEN end_at IS NULL THEN -1
                 WHEN start_at IS NULL THEN 1 WHEN end_at < start_at THEN -1 WHEN end_at = start_at THEN 0
                 ELSE 1 END AS INTEGER) AS direction,
       CAST(trunc((epoch_us(end_at) - epoch_us(start_at)) / 60000000.0) AS BIGINT) AS elapsed_minutes,
       CAST(trunc((epoch_us(end_at) - epoch_us(start_at)) / 86400000000.0) AS BIGINT) AS elapsed_days
FROM w
"""

DERIVE_WORKOUT_MEASURES_SQL = "WITH " + _WORKOUTS + """
, d AS (SELECT workout_id, epoch_ms(end_at) - epoch_ms(start_at) AS ms, distance, calories FROM w)
SELECT workout_id, ms AS duration_ms, CAST(trunc(ms / 60000.0) AS BIGINT) AS minutes,
       ms - CAST(trunc(ms / 60000.0) AS BIGINT) * 60000 AS rest_ms,
       CASE WHEN ms > 0 THEN distance / 1000.0 / (ms / 3600000.0) END AS speed_kmh,
       CASE WHEN calories > 0 THEN ln(calories) END AS log_calories
FROM d
"""

WORKOUT_REST_GAPS_SQL = "WITH " + _WORKOUTS + f"""
, d AS (SELECT DISTINCT id_user, workout_id, start_at, end_at FROM w WHERE id_user IS NOT NULL AND end_at >= start_at),
g AS (SELECT *, lag(end_at) OVER (PARTITION BY id_user ORDER BY start_at, end_at, workout_id NULLS FIRST) AS previous_end
      FROM d),
c AS (SELECT *, epoch_us(start_at) - epoch_us(previous_end) AS elapsed,
             epoch_us(start_at AT TIME ZONE 'UTC' AT TIME ZONE '{LOCAL_ZONE}')
               - epoch_us(previous_end AT TIME ZONE 'UTC' AT TIME ZONE '{LOCAL_ZONE}') AS clock FROM g)
SELECT id_user, workout_id, start_at, end_at, previous_end, elapsed // 3600000000 AS elapsed_hours,
       clock // 3600000000 AS clock_hours, clock // 86400000000 AS clock_days
FROM c
"""

OVERLAPPING_WORKOUTS_SQL = "WITH " + _WORKOUTS + """
, d AS (SELECT DISTINCT id_user, workout_id, start_at, end_at FROM w WHERE id_user IS NOT NULL AND end_at >= start_at),
n AS (SELECT *, row_number() OVER (PARTITION BY id_user ORDER BY start_at, end_at, workout_id NULLS FIRST) AS nth FROM d)
SELECT a.id_user, a.workout_id, a.start_at, a.end_at, b.workout_id AS other_workout_id, b.start_at AS other_start_at,
       b.end_at AS other_end_at, (epoch_us(least(a.end_at, b.end_at)) - epoch_us(b.start_at)) // 1000000 AS overlap_seconds
FROM n a JOIN n b ON a.id_user = b.id_user AND a.nth < b.nth AND b.start_at < least(a.end_at, b.end_at)
"""
