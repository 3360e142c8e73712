"""Jobs over the ratings table (with raters and movies as dimensions).

Every job is a function of ``(spark, data_dir)`` returning a lazy DataFrame, so
callers decide whether to write, count or show it.  Jobs that also write a
result table have a ``*_job`` companion taking explicit target paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, IntegerType

from cinelake import tables
from cinelake.functions import dates as D
from cinelake.functions.text import trim_control
from cinelake.operators import daily_reach, pairs, relational, sequence
from cinelake.storage import run_dir

RATING_COLUMNS = ["id_user", "id_movie", "rating", "time_stamp"]
RATINGS_SCHEMA = StructType(
    [
        StructField("id_user", LongType()),
        StructField("id_movie", LongType()),
        StructField("rating", IntegerType()),
        StructField("time_stamp", LongType()),
    ]
)
TASK_ROWS = 500_000  # of which one task counts the distinct raters


def valid_rating():
    """Ratings on the 1-5 star scale."""
    return F.col("rating").between(1, 5)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "ratings")


# ------------------------------------------------------------------ co-occurrence


def pair_movies_within_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of a rater's rows naming different films (repeats multiply)."""
    return pairs.pair_within_key(_ratings(spark, data_dir), "id_user", "id_movie")


def movie_cooccurrence(ratings: DataFrame, distinct: bool = False) -> DataFrame:
    """(item1, item2, n): same-rater row pairs per ordered film pair."""
    return pairs.item_cooccurrence(ratings, "id_user", "id_movie", distinct=distinct)


def movie_cooccurrence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence counts of every ordered film pair over the ratings table."""
    return movie_cooccurrence(_ratings(spark, data_dir))


def movie_cooccurrence_job(
    ratings: DataFrame, target_root: str, source_name: str = "ratings", distinct: bool = False
) -> str:
    """The co-occurrence job: count pairs and write table ``<source>CB``.

    ``ratings`` is any DataFrame with the ratings columns, typically
    :func:`cinelake.sources.jdbc.read_jdbc` of the ratings table.  The write
    fails if the result table already exists.  Returns the table path.
    """
    target = f"{target_root.rstrip('/')}/{source_name}CB"
    relational.write_table(movie_cooccurrence(ratings, distinct), target, "errorifexists")
    return target


def top_cooccurring_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each film, the ``k`` films most often rated by the same raters, with titles."""
    co = movie_cooccurrence(_ratings(spark, data_dir), distinct=True)
    top = pairs.top_partners(co, k, "item1", "item2", "n")
    titles = tables.load(spark, data_dir, "movies").select(
        F.col("id_movie").alias("item2"), F.col("title").alias("other_title")
    )
    return top.join(titles, "item2", "left").select(
        F.col("item1").alias("id_movie"),
        F.col("rank").cast("int").alias("rank"),
        F.col("item2").alias("other_movie"),
        F.col("n").alias("n_raters"),
        "other_title",
    )


def raters_per_film(ratings: DataFrame) -> DataFrame:
    """(id_movie, n_raters): each film's number of distinct raters, by as many tasks as the ratings ask for."""
    rated = ratings.select("id_movie", "id_user").dropna()
    return pairs.dealt(rated, pairs.tasks_for(ratings.count()), "id_movie", "id_user").groupBy("id_movie").agg(
        F.countDistinct("id_user").alias("n_raters")
    )


def movie_pair_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ordered film pair: raters of both, raters of the first, and their ratio.

    The ratio is the share of the first film's raters who also rated the
    second (the confidence of "rated x, so rated y").  Both counts are of
    distinct raters; the per-film counts are one row per film.
    """
    r = _ratings(spark, data_dir)
    co = movie_cooccurrence(r, distinct=True)
    per_film = raters_per_film(r).select(F.col("id_movie").alias("item1"), F.col("n_raters").alias("raters_first"))
    if r.select("id_movie").distinct().count() <= pairs.GRID_BROADCAST_ROWS:
        per_film = F.broadcast(per_film)  # otherwise all pairs may be shuffled and sorted once more
    return co.join(per_film, "item1").select(
        "item1", "item2", F.col("n").alias("raters_both"), "raters_first",
        (F.col("n") / F.col("raters_first")).alias("ratio"),
    )


def rater_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: rating rows, distinct films, first and last rating time, mean valid rating."""
    r = _ratings(spark, data_dir).where(F.col("id_user").isNotNull())
    return r.groupBy("id_user").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id_movie").alias("n_movies"),
        F.min("time_stamp").alias("first_rated"),
        F.max("time_stamp").alias("last_rated"),
        F.avg(F.when(valid_rating(), F.col("rating"))).alias("mean_rating"),
    )


# --------------------------------------------------------------- current ratings


def latest_ratings_of(ratings: DataFrame) -> DataFrame:
    """The current rating of each rater for each film (latest time, then highest rating)."""
    return relational.latest_per_key(
        ratings, ["id_user", "id_movie"], "time_stamp", "rating"
    ).select(*RATING_COLUMNS)


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (rater, film): the current rating, repeats and re-ratings removed."""
    return latest_ratings_of(_ratings(spark, data_dir))


def _current_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(spark, data_dir).where(valid_rating())


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: raters with a current valid rating, their mean, and the title."""
    per_movie = _current_valid(spark, data_dir).groupBy("id_movie").agg(
        F.count(F.lit(1)).alias("n_raters"), F.avg("rating").alias("mean_rating")
    )
    titles = tables.load(spark, data_dir, "movies").select("id_movie", "title")
    return per_movie.join(titles, "id_movie", "left").select(
        "id_movie", "title", "n_raters", "mean_rating"
    )


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: current valid ratings of its films and their mean."""
    movies = tables.load(spark, data_dir, "movies")
    genre_names = F.array(
        *[F.when(F.col(g) == 1, F.lit(g)) for g in tables.GENRES]
    )
    movie_genres = movies.select(
        "id_movie", F.explode(F.filter(genre_names, lambda g: g.isNotNull())).alias("genre")
    )
    rated = _current_valid(spark, data_dir).select("id_movie", "rating")
    # Pre-aggregate per film before fanning out to genres: one row per film
    # crosses the genre join instead of one per rating.
    per_movie = rated.groupBy("id_movie").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    return (
        per_movie.join(movie_genres, "id_movie")
        .groupBy("genre")
        .agg(F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("mean_rating"))
    )


def occupation_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised occupation: raters who rated, their current valid ratings and mean."""
    raters = (
        tables.load(spark, data_dir, "raters")
        .select("id_user", F.lower(trim_control(F.col("occupation"))).alias("occupation"))
        .distinct()
    )
    per_user = _current_valid(spark, data_dir).groupBy("id_user").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    return (
        per_user.join(raters, "id_user")
        .groupBy("occupation")
        .agg(
            F.count("*").alias("n_raters"),
            F.sum("_n").alias("n_ratings"),
            (F.sum("_s") / F.sum("_n")).alias("mean_rating"),
        )
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: how many current valid ratings gave 1, 2, 3, 4 and 5 stars, and their total.

    A pivot over the five fixed star values, so no pass is needed to find them.
    """
    cur = _current_valid(spark, data_dir)
    stars = cur.groupBy("id_movie").pivot("rating", [1, 2, 3, 4, 5]).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(str(k)), F.lit(0)).cast("long").alias(f"n_{k}") for k in range(1, 6)]
    out = stars.select("id_movie", *cols)
    return out.withColumn("n_total", sum((F.col(f"n_{k}") for k in range(1, 6)), F.lit(0).cast("long")))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC calendar month: rating rows, distinct raters and mean valid rating.

    Many rows are first dealt by month and rater to as many tasks as they ask
    for, so that no task has to remember more raters when there are more rows.
    """
    month = F.trunc(D.utc_date_of_seconds("time_stamp"), "month")
    r = _ratings(spark, data_dir).select(month.alias("month"), "id_user", "rating")
    tasks = -(-r.count() // TASK_ROWS)
    if tasks > 1:
        r = r.repartition(tasks, "month", "id_user")
    return r.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id_user").alias("n_raters"),
        F.avg(F.when(valid_rating(), F.col("rating"))).alias("mean_rating"),
    )


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each monthly cohort of new raters, the share that rates in each later month (UTC)."""
    month = F.trunc(D.utc_date_of_seconds("time_stamp"), "month").alias("month")
    known = _ratings(spark, data_dir).where("id_user is not null and time_stamp > 0")
    active = known.select("id_user", month).distinct()
    first = active.groupBy("id_user").agg(F.min("month").alias("cohort_month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.join(first, "id_user").groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count("*").alias("n_active")
    )
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("n_raters"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "n_raters", "n_active", (F.col("n_active") / F.col("n_raters")).alias("retention")
    )


# ------------------------------------------------------------------ data quality


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings naming a rater or a film absent from its table (null ids are not orphans)."""
    r = _ratings(spark, data_dir)
    users = tables.load(spark, data_dir, "raters").select("id_user").distinct().withColumn("_u", F.lit(True))
    movies = tables.load(spark, data_dir, "movies").select("id_movie").withColumn("_m", F.lit(True))
    flagged = r.join(users, "id_user", "left").join(movies, "id_movie", "left").select(
        *RATING_COLUMNS,
        (F.col("id_user").isNotNull() & F.col("_u").isNull()).alias("missing_user"),
        (F.col("id_movie").isNotNull() & F.col("_m").isNull()).alias("missing_movie"),
    )
    return flagged.where(F.col("missing_user") | F.col("missing_movie"))


def orphan_ratings_job(spark: SparkSession, data_dir: str, quarantine_path: str) -> None:
    """Write the orphan ratings to a quarantine table."""
    relational.write_table(orphan_ratings(spark, data_dir), quarantine_path, "overwrite")


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row profiling nulls, invalid values, repeated rows and re-rated pairs.

    Computed as a chain of aggregates: distinct rows with their multiplicity,
    then (rater, film) groups, then one global row, so no join is needed.
    """
    r = _ratings(spark, data_dir)
    rows = r.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")
    pairs_ = rows.groupBy("id_user", "id_movie").agg(
        F.sum("_c").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("rating").isNull(), c).otherwise(0)).alias("_null_rating"),
        F.sum(F.when(~valid_rating(), c).otherwise(0)).alias("_bad"),
        F.sum(F.when(F.col("time_stamp") <= 0, c).otherwise(0)).alias("_zero"),
    )
    return pairs_.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("id_user").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_user"),
        F.coalesce(F.sum(F.when(F.col("id_movie").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_movie"),
        F.coalesce(F.sum("_null_rating"), F.lit(0)).cast("long").alias("null_rating"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("bad_rating"),
        F.coalesce(F.sum("_zero"), F.lit(0)).cast("long").alias("zero_time"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), F.lit(0)).cast("long").alias("repeated_rows"),
        F.count(
            F.when(
                F.col("id_user").isNotNull() & F.col("id_movie").isNotNull() & (F.col("_distinct") >= 2),
                F.lit(1),
            )
        ).alias("rerated_pairs"),
    )


# ------------------------------------------------------------- sketches (approx)


def approx_movie_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per film from mergeable theta sketches."""
    r = _ratings(spark, data_dir).where(F.col("id_movie").isNotNull())
    return r.groupBy("id_movie").agg(relational.approx_distinct("id_user").alias("reach"))


def approx_daily_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active raters per UTC day of rating time."""
    r = _ratings(spark, data_dir).where(F.col("id_user").isNotNull())
    return r.groupBy(D.utc_date_of_seconds("time_stamp").alias("day")).agg(
        relational.approx_distinct("id_user").alias("active")
    )


# ----------------------------------------------------------- baskets and grids


def rolling_active_raters(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """How many different raters were active in the last week and month, for every day, from stored daily summaries."""
    table = f"{run_dir(spark, 'daily-raters')}/days"
    day = F.date_from_unix_date(F.floor(F.col("time_stamp") / 86_400).cast("int"))
    daily_reach.add_days(_ratings(spark, data_dir).where("time_stamp > 0").withColumn("day", day), "id_user", "day", table)
    return daily_reach.rolling_active(spark, table, windows)


def rater_baskets_of(ratings: DataFrame) -> DataFrame:
    """(id_user, movies): the ascending distinct films of each rater.

    Distinct (rater, film) rows are formed by an aggregate first, so a rater's
    repeated rows never reach the collecting task; a basket is bounded by the
    number of films.
    """
    pairs_ = (
        ratings.where(F.col("id_user").isNotNull() & F.col("id_movie").isNotNull())
        .select("id_user", "id_movie")
        .distinct()
    )
    return pairs_.groupBy("id_user").agg(F.array_sort(F.collect_list("id_movie")).alias("movies"))


def rater_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's set of rated films, whatever the rating."""
    return rater_baskets_of(_ratings(spark, data_dir))


def rater_movie_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (rater, film) combination of the raters and films present in ratings."""
    return pairs.key_grid(_ratings(spark, data_dir), "id_user", "id_movie")


# ----------------------------------------------------------- keys and inserts


def assign_rating_sequence(spark: SparkSession, data_dir: str, start: int = 1, step: int = 1) -> DataFrame:
    """Every ratings row with a gap-free key in (time, rater, film, rating) order."""
    r = _ratings(spark, data_dir).select(*RATING_COLUMNS)
    out = sequence.assign_sequence(
        r, ["time_stamp", "id_user", "id_movie", "rating"], start=start, step=step
    )
    return out.select("seq", *RATING_COLUMNS)


def aggregate_ratings(ratings: DataFrame) -> DataFrame:
    """Per film: non-null ratings, distinct raters and last rating time, keys last."""
    return relational.grouped_aggregate(
        ratings,
        ["id_movie"],
        [
            ("n_ratings", "count(@COLUMN)", "rating"),
            ("n_distinct_raters", "count(DISTINCT @COLUMN)", "id_user"),
            ("last_rated", "max(@COLUMN)", "time_stamp"),
        ],
    )


def aggregate_ratings_into(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-film summary rows that the summary-table job writes."""
    return aggregate_ratings(_ratings(spark, data_dir))


def aggregate_ratings_into_job(ratings: DataFrame, target: str, mode: str = "append") -> DataFrame:
    """Append (or overwrite) the per-film summary into the table at ``target``."""
    out = aggregate_ratings(ratings)
    relational.write_table(out, target, mode)
    return out


FILTER_FROM = 1704067200  # 2024-01-01 00:00 UTC


def filtered_ratings(ratings: DataFrame, since: int = FILTER_FROM) -> DataFrame:
    """Valid ratings from ``since`` on, columns mapped by position to the ratings schema."""
    return relational.insert_filtered(
        ratings.select(*ratings.columns[:4]),
        valid_rating() & (F.col("time_stamp") >= since),
        RATING_COLUMNS,
    )


def insert_filtered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings rows that the filtered insert appends to the target table."""
    return filtered_ratings(_ratings(spark, data_dir).select(*RATING_COLUMNS))


def insert_filtered_ratings_job(ratings: DataFrame, target: str, mode: str = "append") -> DataFrame:
    """Append the filtered ratings to the existing table at ``target`` (or overwrite)."""
    out = filtered_ratings(ratings)
    relational.write_table(out, target, mode)
    return out


# --------------------------------------------------------------- time rendering


def format_rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating times as UTC export text: plain, with offset, and in Spanish words."""
    r = _ratings(spark, data_dir)
    ts = F.col("time_stamp")
    return r.select(
        "id_user",
        "id_movie",
        "time_stamp",
        D.format_utc(ts, "yyyy-MM-dd HH:mm:ss").alias("rated_text"),
        F.concat(D.format_utc(ts, "yyyy-MM-dd HH:mm:ss.SSS"), F.lit("+00:00")).alias("rated_offset"),
        D.format_spanish_long(ts).alias("rated_es"),
    )


def rating_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each rating time in UTC, and its month's first and last day."""
    r = _ratings(spark, data_dir)
    ts = F.col("time_stamp")
    d = D.utc_date_of_seconds(ts)
    sod = D.second_of_day(ts)
    return r.select(
        "id_user",
        "id_movie",
        "time_stamp",
        F.year(d).alias("year"),
        (F.month(d) - 1).alias("month0"),
        (F.floor(sod / 3600) % 12).cast("int").alias("hour12"),
        (F.floor(sod / 60) % 60).cast("int").alias("minute_of_hour"),
        (sod % 60).cast("int").alias("second_of_minute"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"),
        D.instant_of_date(F.trunc(d, "month"), sod).alias("month_first"),
        D.instant_of_date(F.last_day(d), sod).alias("month_last"),
    )


# --------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over tables registered
# under their own names; the test suite compares each job with its statement.

_LATEST_CTE = """
latest AS (
  SELECT id_user, id_movie, rating, time_stamp FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_user, id_movie ORDER BY time_stamp DESC, rating DESC NULLS LAST) AS rn
    FROM ratings WHERE id_user IS NOT NULL AND id_movie IS NOT NULL)
  WHERE rn = 1)
"""

LATEST_RATINGS_SQL = "WITH " + _LATEST_CTE + "SELECT * FROM latest"

PAIR_MOVIES_WITHIN_USER_SQL = """
SELECT a.id_user, a.id_movie AS item1, b.id_movie AS item2
FROM ratings a JOIN ratings b ON a.id_user = b.id_user AND a.id_movie <> b.id_movie
"""

MOVIE_COOCCURRENCE_SQL = """
SELECT a.id_movie AS item1, b.id_movie AS item2, count(*) AS n
FROM ratings a JOIN ratings b ON a.id_user = b.id_user AND a.id_movie <> b.id_movie
GROUP BY 1, 2
"""

TOP_COOCCURRING_MOVIES_SQL = """
WITH d AS (SELECT DISTINCT id_user, id_movie FROM ratings
           WHERE id_user IS NOT NULL AND id_movie IS NOT NULL),
p AS (SELECT a.id_movie AS x, b.id_movie AS y, count(*) AS n
      FROM d a JOIN d b ON a.id_user = b.id_user AND a.id_movie <> b.id_movie GROUP BY 1, 2),
r AS (SELECT x, y, n, row_number() OVER (PARTITION BY x ORDER BY n DESC, y ASC) AS rk FROM p)
SELECT r.x AS id_movie, CAST(r.rk AS INTEGER) AS rank, r.y AS other_movie, r.n AS n_raters,
       m.title AS other_title
FROM r LEFT JOIN movies m ON m.id_movie = r.y WHERE r.rk <= 10
"""

MOVIE_RATING_STATS_SQL = "WITH " + _LATEST_CTE + """
, s AS (SELECT id_movie, count(*) AS n_raters, avg(rating) AS mean_rating
        FROM latest WHERE rating BETWEEN 1 AND 5 GROUP BY id_movie)
SELECT s.id_movie, m.title, s.n_raters, s.mean_rating FROM s LEFT JOIN movies m USING (id_movie)
"""

_GENRE_LIST = ", ".join(tables.GENRES)

GENRE_RATING_SUMMARY_SQL = "WITH " + _LATEST_CTE + f"""
, g AS (UNPIVOT (SELECT id_movie, {_GENRE_LIST} FROM movies) ON {_GENRE_LIST}
        INTO NAME genre VALUE flag)
SELECT g.genre, count(*) AS n_ratings, avg(l.rating) AS mean_rating
FROM latest l JOIN g ON g.id_movie = l.id_movie
WHERE l.rating BETWEEN 1 AND 5 AND g.flag = 1
GROUP BY g.genre
"""

OCCUPATION_RATING_SUMMARY_SQL = "WITH " + _LATEST_CTE + """
, r AS (SELECT DISTINCT id_user,
          lower(regexp_replace(occupation, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS occupation
        FROM raters)
SELECT r.occupation, count(DISTINCT l.id_user) AS n_raters, count(*) AS n_ratings,
       avg(l.rating) AS mean_rating
FROM latest l JOIN r ON r.id_user = l.id_user
WHERE l.rating BETWEEN 1 AND 5
GROUP BY r.occupation
"""

MONTHLY_RATING_COUNTS_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(time_stamp * 1000000)) AS DATE) AS month,
       count(*) AS n_rows, count(DISTINCT id_user) AS n_raters,
       avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating
FROM ratings GROUP BY 1
"""

RATER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT id_user, date_trunc('month', make_timestamp(time_stamp * 1000000)) AS month
           FROM ratings WHERE id_user IS NOT NULL AND time_stamp > 0),
c AS (SELECT *, min(month) OVER (PARTITION BY id_user) AS cohort FROM a),
n AS (SELECT cohort, count(DISTINCT id_user) AS n_raters FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       n_raters, count(*) AS n_active, count(*) / n_raters AS retention
FROM c JOIN n USING (cohort) GROUP BY cohort, month, n_raters
"""

ORPHAN_RATINGS_SQL = """
SELECT r.id_user, r.id_movie, r.rating, r.time_stamp,
       (r.id_user IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raters u WHERE u.id_user = r.id_user)) AS missing_user,
       (r.id_movie IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.id_movie = r.id_movie)) AS missing_movie
FROM ratings r
WHERE (r.id_user IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raters u WHERE u.id_user = r.id_user))
   OR (r.id_movie IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.id_movie = r.id_movie))
"""

RATINGS_QUALITY_REPORT_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE id_user IS NULL) AS null_user,
       count(*) FILTER (WHERE id_movie IS NULL) AS null_movie,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) AS bad_rating,
       count(*) FILTER (WHERE time_stamp <= 0) AS zero_time,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_rows,
       (SELECT count(*) FROM (
          SELECT id_user, id_movie FROM (SELECT DISTINCT * FROM ratings)
          WHERE id_user IS NOT NULL AND id_movie IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) >= 2)) AS rerated_pairs
FROM ratings
"""

RATER_BASKETS_SQL = """
SELECT id_user, list_sort(list(DISTINCT id_movie)) AS movies
FROM ratings WHERE id_user IS NOT NULL AND id_movie IS NOT NULL GROUP BY id_user
"""

RATER_MOVIE_GRID_SQL = """
SELECT u.id_user, m.id_movie
FROM (SELECT DISTINCT id_user FROM ratings WHERE id_user IS NOT NULL) u
CROSS JOIN (SELECT DISTINCT id_movie FROM ratings WHERE id_movie IS NOT NULL) m
"""

ASSIGN_RATING_SEQUENCE_SQL = """
SELECT row_number() OVER (ORDER BY time_stamp ASC NULLS FIRST, id_user ASC NULLS FIRST,
                          id_movie ASC NULLS FIRST, rating ASC NULLS FIRST) AS seq,
       id_user, id_movie, rating, time_stamp
FROM ratings
"""

AGGREGATE_RATINGS_INTO_SQL = """
SELECT count(rating) AS n_ratings, count(DISTINCT id_user) AS n_distinct_raters,
       max(time_stamp) AS last_rated, id_movie
FROM ratings GROUP BY id_movie
"""

INSERT_FILTERED_RATINGS_SQL = """
SELECT id_user, id_movie, rating, time_stamp FROM ratings
WHERE rating BETWEEN 1 AND 5 AND time_stamp >= 1704067200
"""

_SPANISH = ", ".join(f"'{m}'" for m in D.SPANISH_MONTHS)

FORMAT_RATING_TIMES_SQL = f"""
SELECT id_user, id_movie, time_stamp,
       strftime(make_timestamp(time_stamp * 1000000), '%Y-%m-%d %H:%M:%S') AS rated_text,
       strftime(make_timestamp(time_stamp * 1000000), '%Y-%m-%d %H:%M:%S.%g') || '+00:00' AS rated_offset,
       CAST(day(make_timestamp(time_stamp * 1000000)) AS VARCHAR) || ' de ' ||
         [{_SPANISH}][month(make_timestamp(time_stamp * 1000000))] || ' de ' ||
         lpad(CAST(year(make_timestamp(time_stamp * 1000000)) AS VARCHAR), 4, '0') AS rated_es
FROM ratings
"""

RATING_CALENDAR_PARTS_SQL = """
WITH t AS (SELECT id_user, id_movie, time_stamp, make_timestamp(time_stamp * 1000000) AS t FROM ratings)
SELECT id_user, id_movie, time_stamp,
       CAST(year(t) AS INTEGER) AS year, CAST(month(t) - 1 AS INTEGER) AS month0,
       CAST(hour(t) % 12 AS INTEGER) AS hour12, CAST(minute(t) AS INTEGER) AS minute_of_hour,
       CAST(second(t) AS INTEGER) AS second_of_minute, CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week,
       CAST(day(t) AS INTEGER) AS day_of_month, CAST(dayofyear(t) AS INTEGER) AS day_of_year,
       CAST(week(t) AS INTEGER) AS iso_week,
       date_trunc('month', t) + (t - date_trunc('day', t)) AS month_first,
       CAST(last_day(t) AS TIMESTAMP) + (t - date_trunc('day', t)) AS month_last
FROM t
"""

MOVIE_PAIR_RATIO_SQL = """
WITH d AS (SELECT DISTINCT id_user, id_movie FROM ratings WHERE id_user IS NOT NULL AND id_movie IS NOT NULL),
p AS (SELECT a.id_movie AS item1, b.id_movie AS item2, count(*) AS raters_both
      FROM d a JOIN d b ON a.id_user = b.id_user AND a.id_movie <> b.id_movie GROUP BY 1, 2),
f AS (SELECT id_movie AS item1, count(*) AS raters_first FROM d GROUP BY 1)
SELECT p.item1, p.item2, p.raters_both, f.raters_first, p.raters_both / f.raters_first AS ratio
FROM p JOIN f USING (item1)
"""

RATER_ACTIVITY_SQL = """
SELECT id_user, count(*) AS n_rows, count(DISTINCT id_movie) AS n_movies, min(time_stamp) AS first_rated,
       max(time_stamp) AS last_rated, avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating
FROM ratings WHERE id_user IS NOT NULL GROUP BY id_user
"""

RATING_DISTRIBUTION_SQL = "WITH " + _LATEST_CTE + """
SELECT id_movie,
       count(*) FILTER (WHERE rating = 1) AS n_1, count(*) FILTER (WHERE rating = 2) AS n_2,
       count(*) FILTER (WHERE rating = 3) AS n_3, count(*) FILTER (WHERE rating = 4) AS n_4,
       count(*) FILTER (WHERE rating = 5) AS n_5, count(*) AS n_total
FROM latest WHERE rating BETWEEN 1 AND 5 GROUP BY id_movie
"""
