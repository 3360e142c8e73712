"""Bounded runs of the streaming jobs over the posts table, returning their output.

Each function streams the posts table (as a Parquet file source), drains it
with an ``availableNow`` trigger into a fresh folder under the shared folder,
and returns the sink's contents as a DataFrame: the final result the
continuous job would have produced for the same arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake import storage, tables
from cinelake.plans import posts as _posts
from cinelake.streaming import capture

DRAIN = {"availableNow": True}


def _posts_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/posts.parquet"


def _post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = tables.schema_of(spark, data_dir, "posts")
    return capture.read_post_stream(spark, _posts_path(data_dir), schema)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def archive_tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived (text, archived_at) rows of the tracked posts, posts kept whole as JSON."""
    run = storage.run_dir(spark, "archive")
    _run(capture.archive_tracked_posts(
        _post_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint", fmt="json", trigger=DRAIN
    ))
    return spark.read.schema("text string, archived_at bigint").json(f"{run}/out")


def stream_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts passed once each by the deduplicating capture stream."""
    run = storage.run_dir(spark, "distinct-posts")
    _run(capture.distinct_posts(_post_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{run}/out")


def _read_scored(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema("text string, score double, batch bigint").json(sink).select("text", "score")


def stream_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(text, score) documents written by the streaming sentiment job, one per delivery."""
    run = storage.run_dir(spark, "post-sentiment")
    lex = tables.load(spark, data_dir, "lexicon")
    _run(capture.post_sentiment(_post_stream(spark, data_dir), lex, f"{run}/out", f"{run}/checkpoint", trigger=DRAIN))
    return _read_scored(spark, f"{run}/out")


def tracked_posts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracked posts per UTC hour of posting, as the stream counts them."""
    run = storage.run_dir(spark, "tracked-hourly")
    _run(capture.tracked_per_hour(_post_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint", trigger=DRAIN))
    return capture.latest_per_window(spark, f"{run}/out")


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each author was active at a stretch, with those sessions that are still open at the end."""
    run = storage.run_dir(spark, "author-sessions")
    _run(capture.author_sessions(_post_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint", trigger=DRAIN))
    return capture.all_sessions(spark, f"{run}/out", f"{run}/checkpoint")


def repost_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many seconds after a post each of its reposts came, as the stream matches them."""
    run = storage.run_dir(spark, "repost-delays")
    _run(capture.repost_delays(_post_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint", trigger=DRAIN))
    return spark.read.schema("repost_id long, original_id long, delay_seconds long").parquet(f"{run}/out")


def score_archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the text archive of tracked posts, each scored as it appears."""
    run = storage.run_dir(spark, "archive-scores")
    archive = f"{run}/archive"
    _run(capture.archive_tracked_posts(
        _post_stream(spark, data_dir), archive, f"{run}/archive-checkpoint", fmt="text", trigger=DRAIN
    ))
    lex = tables.load(spark, data_dir, "lexicon")
    lines = capture.read_text_stream(spark, archive)
    _run(capture.score_lines(lines, lex, f"{run}/out", f"{run}/checkpoint", trigger=DRAIN))
    return _read_scored(spark, f"{run}/out")


# --------------------------------------------------------- reference SQL (DuckDB)

STREAM_DISTINCT_POSTS_SQL = "SELECT DISTINCT ON (post_id) * FROM posts"

STREAM_POST_SENTIMENT_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, text FROM posts), """ + _posts.sentences_sql("r", "rid") + """
SELECT r.text, CAST(sum(c.cls * c.len) AS DOUBLE) / sum(c.len) AS score
FROM r LEFT JOIN c ON c.k = r.rid GROUP BY r.rid, r.text
"""

_TRACKED = "list_has_any(list_transform(regexp_extract_all(text, '[\\p{L}\\p{Nd}_#@]+'), lambda x: lower(x)), ['#planmovilidad'])"

TRACKED_POSTS_PER_HOUR_SQL = f"""
WITH p AS (SELECT DISTINCT ON (post_id) * FROM posts WHERE {_TRACKED}),
h AS (SELECT make_timestamp(CAST(floor(epoch_us(created_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start FROM p)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_posts FROM h GROUP BY window_start
"""

SCORE_ARCHIVED_POSTS_SQL = f"""
WITH kept AS (SELECT text FROM posts WHERE {_TRACKED}),
r AS (SELECT row_number() OVER () AS rid, text FROM (
        SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS text FROM kept)), """ + _posts.sentences_sql("r", "rid") + """
SELECT r.text, CAST(sum(c.cls * c.len) AS DOUBLE) / sum(c.len) AS score
FROM r LEFT JOIN c ON c.k = r.rid GROUP BY r.rid, r.text
"""

REPOST_DELAYS_SQL = r"""
WITH p AS (SELECT DISTINCT ON (post_id) * FROM posts),
r AS (SELECT *, regexp_extract(text, '^RT (@[A-Za-z0-9_]+): ((?:.|\n)*)$', ['handle', 'said']) AS q FROM p
      WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+: '))
SELECT r.post_id AS repost_id, o.post_id AS original_id, (epoch_us(r.created_at) - epoch_us(o.created_at)) // 1000000 AS delay_seconds
FROM r JOIN p o ON lower(o.author) = lower(r.q.handle) AND o.text = r.q.said
WHERE r.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 24 HOUR
"""

AUTHOR_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) lower(author) AS author, created_at FROM posts),
b AS (SELECT *, coalesce(created_at - lag(created_at) OVER (PARTITION BY author ORDER BY created_at) > INTERVAL 30 MINUTE, true) AS starts FROM p),
s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY author ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS nth FROM b)
SELECT author, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_posts FROM s GROUP BY author, nth
"""
