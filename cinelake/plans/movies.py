"""Jobs over the movies table: dates, titles, export text and genre masks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import tables
from cinelake.functions import dates as D
from cinelake.functions import text as T
from cinelake.operators import merge
from cinelake.plans import loads
from cinelake.sources import tables as versioned

BLOCKBUSTER = 3  # the film whose genre mask the others are compared with
GENRE_BITS = (1 << len(tables.GENRES)) - 1


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "movies")


def release_at(col: str = "release_date"):
    """Midnight UTC of a strictly parsed ``dd-MMM-yyyy`` release date (null if invalid)."""
    return D.instant_of_date(D.parse_strict_date(F.col(col)))


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's release date typed strictly, with a validity flag."""
    m = _movies(spark, data_dir).select("id_movie", "release_date")
    at = release_at()
    return m.select(
        "id_movie", "release_date", at.alias("release_at"), at.isNotNull().alias("is_valid")
    )


def shift_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release dates moved by calendar amounts: +1 month, -10 years, +90 days, month set to 2."""
    m = _movies(spark, data_dir).select("id_movie", "release_date")
    d = D.parse_strict_date(F.col("release_date"))
    return m.select(
        "id_movie",
        D.instant_of_date(d).alias("release_at"),
        D.instant_of_date(D.add_months_clamped(d, 1)).alias("plus_1_month"),
        D.instant_of_date(D.add_months_clamped(d, -120)).alias("minus_10_years"),
        D.instant_of_date(F.date_add(d, 90)).alias("plus_90_days"),
        D.instant_of_date(D.set_month_rolling(d, 2)).alias("month_set_2"),
    )


def fold_title_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film titles with Latin-1 accented letters folded to ASCII."""
    m = _movies(spark, data_dir)
    return m.select("id_movie", T.fold_accents("title").alias("title_folded"))


def build_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display prefixes and suffixes of titles, padded ids and a composite text key."""
    m = _movies(spark, data_dir)
    return m.select(
        "id_movie",
        T.left_chars("title", 12).alias("title_head"),
        T.right_chars("title", 6).alias("title_tail"),
        T.pad_left(F.col("id_movie").cast("string"), 12).alias("id_padded"),
        T.join_with_null_text("|", "id_movie", "release_date", "imdb_url").alias("key_text"),
    )


def escape_titles_for_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles escaped for XML and quoted text, and links with special characters escaped."""
    m = _movies(spark, data_dir)
    return m.select(
        "id_movie",
        T.xml_escape("title").alias("title_xml"),
        T.quote("title").alias("title_quoted"),
        T.escape_chars("imdb_url").alias("url_escaped"),
    )


def genre_mask_expr():
    """The 19 genre flags packed into an int, bit i for the i-th flag (non-zero sets it)."""
    bits = [
        F.when(F.col(g) != 0, F.lit(1 << i)).otherwise(F.lit(0))
        for i, g in enumerate(tables.GENRES)
    ]
    mask = bits[0]
    for b in bits[1:]:
        mask = mask.bitwiseOR(b)
    return mask.cast("int")


def genre_bitmask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's genre bit mask and its AND, XOR and complement against film 3."""
    m = _movies(spark, data_dir).select("id_movie", genre_mask_expr().alias("genre_mask"))
    # Film 3's mask is a single-row scalar subquery, not a join.
    ref = m.where(F.col("id_movie") == BLOCKBUSTER).select(F.max("genre_mask")).scalar()
    return m.select(
        "id_movie",
        "genre_mask",
        F.col("genre_mask").bitwiseAND(ref).alias("shared"),
        F.col("genre_mask").bitwiseXOR(ref).alias("differing"),
        F.bitwise_not(F.col("genre_mask")).bitwiseAND(F.lit(GENRE_BITS)).alias("missing"),
    )


CATALOGUE_COLUMNS = ["title", "release_date", "imdb_url", *tables.GENRES]


def merge_catalogue(movies: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Films with known genres updated, and new films with any genre added; ``load_note`` tells which.

    Video release dates are not taken from the catalogue.
    """
    flags = [F.col(f"source.{g}") != 0 for g in tables.GENRES]
    return merge.merge_upsert(
        movies, catalogue.distinct(), ["id_movie"], CATALOGUE_COLUMNS,
        update_extra={"load_note": F.lit("updated")}, update_where=F.col("source.unknown") == 0,
        insert_extra={"load_note": F.lit("inserted")}, insert_where=reduce(Column.__or__, flags),
    )


def merge_film_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies after merging the delivered film catalogue, with a note on what changed."""
    movies = _movies(spark, data_dir).withColumn("load_note", F.lit(None).cast("string"))
    return merge_catalogue(movies, loads.load_movies_file(spark, data_dir))


def merge_film_catalogue_job(spark: SparkSession, data_dir: str, movies_root: str) -> str:
    """Write the merged films as the next version of the table at ``movies_root``."""
    return versioned.write_version(merge_film_catalogue(spark, data_dir), movies_root)


# --------------------------------------------------------- reference SQL (DuckDB)

_RELEASE = """
CASE WHEN regexp_full_match(release_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
     THEN try_strptime(substr(release_date, 1, 3) || upper(substr(release_date, 4, 1))
                       || lower(substr(release_date, 5, 2)) || substr(release_date, 7), '%d-%b-%Y') END
"""

PARSE_RELEASE_DATES_SQL = f"""
SELECT id_movie, release_date, {_RELEASE} AS release_at, ({_RELEASE}) IS NOT NULL AS is_valid FROM movies
"""

SHIFT_RELEASE_DATES_SQL = f"""
WITH d AS (SELECT id_movie, CAST({_RELEASE} AS DATE) AS d FROM movies)
SELECT id_movie, CAST(d AS TIMESTAMP) AS release_at,
       CAST(d + INTERVAL 1 MONTH AS TIMESTAMP) AS plus_1_month,
       CAST(d - INTERVAL 10 YEAR AS TIMESTAMP) AS minus_10_years,
       CAST(d + INTERVAL 90 DAY AS TIMESTAMP) AS plus_90_days,
       CAST(make_date(year(d), 2, 1) + (day(d) - 1) * INTERVAL 1 DAY AS TIMESTAMP) AS month_set_2
FROM d
"""

FOLD_TITLE_ACCENTS_SQL = f"""
SELECT id_movie, translate(replace(replace(title, 'Æ', 'AE'), 'æ', 'ae'), '{T.FOLD_FROM}', '{T.FOLD_TO}') AS title_folded
FROM movies
"""

BUILD_COMPOSITE_KEYS_SQL = """
SELECT id_movie, left(title, 12) AS title_head, right(title, 6) AS title_tail,
       CASE WHEN length(CAST(id_movie AS VARCHAR)) >= 12 THEN CAST(id_movie AS VARCHAR)
            ELSE lpad(CAST(id_movie AS VARCHAR), 12, ' ') END AS id_padded,
       coalesce(CAST(id_movie AS VARCHAR), 'null') || '|' || coalesce(release_date, 'null') || '|'
         || coalesce(imdb_url, 'null') AS key_text
FROM movies
"""

ESCAPE_TITLES_FOR_XML_SQL = """
SELECT id_movie,
       CASE WHEN starts_with(title, '<![CDATA[') AND ends_with(title, ']]>') THEN title
            ELSE replace(replace(replace(replace(replace(title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                         '''', '&apos;'), '"', '&quot;') END AS title_xml,
       '"' || title || '"' AS title_quoted,
       regexp_replace(imdb_url, '[^\\p{L}\\p{Nd}_\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}]', '\\\\\\0', 'g') AS url_escaped
FROM movies
"""

_MASK = " | ".join(f"(CASE WHEN {g} <> 0 THEN {1 << i} ELSE 0 END)" for i, g in enumerate(tables.GENRES))

GENRE_BITMASK_SQL = f"""
WITH m AS (SELECT id_movie, CAST({_MASK} AS INTEGER) AS genre_mask FROM movies),
r AS (SELECT max(genre_mask) AS ref FROM m WHERE id_movie = {BLOCKBUSTER})
SELECT id_movie, genre_mask, genre_mask & (SELECT ref FROM r) AS shared,
       xor(genre_mask, (SELECT ref FROM r)) AS differing, (~genre_mask) & {GENRE_BITS} AS missing
FROM m
"""

_CHANGED = "s.id_movie IS NOT NULL AND s.unknown = 0"
_MERGED = {c: f"CASE WHEN {_CHANGED} THEN s.{c} ELSE t.{c} END AS {c}" for c in CATALOGUE_COLUMNS}

MERGE_FILM_CATALOGUE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({loads.LOAD_MOVIES_FILE_SQL}))
SELECT t.id_movie, {_MERGED["title"]}, {_MERGED["release_date"]}, t.video_release_date, {_MERGED["imdb_url"]},
       {", ".join(_MERGED[g] for g in tables.GENRES)}, CASE WHEN {_CHANGED} THEN 'updated' END AS load_note
FROM movies t LEFT JOIN s ON s.id_movie = t.id_movie
UNION ALL
SELECT id_movie, title, release_date, NULL, imdb_url, {", ".join(tables.GENRES)}, 'inserted'
FROM s
WHERE ({" OR ".join(f"{g} <> 0" for g in tables.GENRES)})
  AND (id_movie IS NULL OR NOT EXISTS (SELECT 1 FROM movies t WHERE t.id_movie = s.id_movie))
"""
