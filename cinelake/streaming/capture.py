"""Structured Streaming jobs over the social-post capture.

Every job reads an unbounded source, keeps its progress in a checkpoint on
shared storage and writes through a sink that survives restarts without loss
or duplicates:

* file sinks (``archive_tracked_posts``, ``distinct_posts``) commit each batch
  in their metadata log, so a replayed batch is never listed twice;
* ``foreachBatch`` sinks (sentiment, hourly counts) write each batch to its own
  ``batch=<id>`` folder in overwrite mode, so a replayed batch replaces its own
  output.

All jobs take a ``trigger`` so the same code runs continuously
(``{"processingTime": "10 seconds"}``) or drains what is available and stops
(``{"availableNow": True}``).
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cinelake.operators import sentiment, tokens
from cinelake.storage import is_dir

TEN_SECONDS = {"processingTime": "10 seconds"}
POST_STREAM_SCHEMA = (
    "post_id bigint, created_at timestamp, received_at timestamp, "
    "author string, lang string, text string"
)


def read_post_stream(
    spark: SparkSession, path: str, schema: StructType | str = POST_STREAM_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Posts arriving as Parquet files under ``path`` (new files become new batches).

    ``path`` may also name a single Parquet file; its folder is then watched
    for files of that name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_dir(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files that appear under ``path`` (column ``value``)."""
    return spark.readStream.text(path)


def _start(writer, trigger: Mapping, name: str | None) -> StreamingQuery:
    writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


# ---------------------------------------------------------------------- capture


def archive_tracked_posts(
    posts: DataFrame,
    out_dir: str,
    checkpoint: str,
    terms: list[str] | None = None,
    fmt: str = "text",
    trigger: Mapping = TEN_SECONDS,
) -> StreamingQuery:
    """Keep posts mentioning a tracked term and archive their text per batch.

    Each batch goes under ``archived_at=<epoch second>``, the batch's own clock
    reading in UTC (recorded in the offset log, so a replayed batch lands in the
    same folder).  ``fmt="json"`` keeps posts with line breaks whole.
    """
    terms = terms or ["#PlanMovilidad"]
    kept = posts.where(tokens.mentions_any("text", terms)).select(
        "text", F.unix_seconds(F.current_timestamp()).alias("archived_at")
    )
    writer = (
        kept.writeStream.format(fmt)
        .partitionBy("archived_at")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger, None)


def distinct_posts(
    posts: DataFrame,
    out_dir: str,
    checkpoint: str,
    redelivery_window: str = "7 hours",
    trigger: Mapping = TEN_SECONDS,
) -> StreamingQuery:
    """Pass each post once: drop redeliveries within ``redelivery_window`` of arrival.

    Deduplication state is bounded by a watermark on ``received_at``.
    """
    once = posts.withWatermark("received_at", redelivery_window).dropDuplicatesWithinWatermark(["post_id"])
    writer = (
        once.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger, None)


def _batch_writer(sink_dir: str, fmt: str = "json", lexicon: DataFrame | None = None):
    """Write each batch to its own folder; with a lexicon, each row with its text's score."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if lexicon is not None:
            batch = sentiment.with_scores(batch, "text", lexicon).select("text", "score")
        batch.write.mode("overwrite").format(fmt).save(f"{sink_dir.rstrip('/')}/batch={batch_id}")

    return write


def post_sentiment(
    posts: DataFrame,
    lexicon: DataFrame,
    sink_dir: str,
    checkpoint: str,
    trigger: Mapping = TEN_SECONDS,
) -> StreamingQuery:
    """Score every arriving post's text and append (text, score) documents.

    Each delivery is its own record (equal texts included).  Batch ``n`` is
    written to ``batch=n`` in overwrite mode, so a replay replaces its output.
    """
    sink = _batch_writer(sink_dir, lexicon=lexicon)
    writer = posts.select("text").writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, None)


def score_lines(
    lines: DataFrame,
    lexicon: DataFrame,
    sink_dir: str,
    checkpoint: str,
    trigger: Mapping = TEN_SECONDS,
) -> StreamingQuery:
    """Score each arriving text line and append (text, score) documents per batch."""
    sink = _batch_writer(sink_dir, lexicon=lexicon)
    writer = lines.select(F.col("value").alias("text")).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _start(writer, trigger, None)


def tracked_per_hour(
    posts: DataFrame,
    out_dir: str,
    checkpoint: str,
    terms: list[str] | None = None,
    lateness: str = "7 hours",
    output_mode: str = "update",
    trigger: Mapping = TEN_SECONDS,
) -> StreamingQuery:
    """Distinct tracked posts per UTC hour of posting, accepting posts up to ``lateness`` late.

    ``output_mode="append"`` emits each hour once the watermark passes it
    (file sink); ``"update"`` writes every changed hour per batch to
    ``batch=<id>`` so the newest row per hour is always the current count,
    including hours still open when the stream stops.
    """
    terms = terms or ["#PlanMovilidad"]
    tracked = (
        posts.where(tokens.mentions_any("text", terms))
        .withWatermark("created_at", lateness)
        .dropDuplicates(["post_id", "created_at"])
    )
    counts = tracked.groupBy(F.window("created_at", "1 hour")).agg(F.count(F.lit(1)).alias("n_posts"))
    out = counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n_posts",
    )
    if output_mode == "append":
        writer = (
            out.writeStream.format("parquet")
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )
    else:
        writer = (
            out.writeStream.outputMode("update")
            .foreachBatch(_batch_writer(out_dir, "parquet"))
            .option("checkpointLocation", checkpoint)
        )
    return _start(writer, trigger, None)


def author_sessions(
    posts: DataFrame, out_dir: str, checkpoint: str, gap: str = "30 minutes", lateness: str = "7 hours",
    trigger: Mapping = TEN_SECONDS,
) -> StreamingQuery:
    """Write the sessions of authors, posts that follow each other within ``gap``, once no late post can change them.

    Until then they are kept in the checkpoint's state, where a late post
    extends a session or joins two; :func:`all_sessions` reads both kinds.
    """
    once = posts.withWatermark("created_at", lateness).dropDuplicates(["post_id", "created_at"])
    sessions = once.withColumn("author", F.lower("author")).groupBy("author", F.session_window("created_at", gap)).agg(
        F.max("created_at").alias("session_end"), F.count("*").alias("n_posts")
    )
    out = sessions.select("author", F.col("session_window.start").alias("session_start"), "session_end", "n_posts")
    writer = out.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), trigger, None)


def all_sessions(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """The sessions that a stopped stream has written, and those still open in its state."""
    closed = spark.read.schema("author string, session_start timestamp, session_end timestamp, n_posts long").parquet(out_dir)
    stores = spark.read.format("state-metadata").load(checkpoint).where("operatorName like 'sessionWindow%'")
    state = spark.read.format("statestore").option("operatorId", stores.first()["operatorId"]).load(checkpoint)
    still_open = state.select("value.author", "value.session_window.start", "value.max", "value.count")
    return closed.union(still_open)


REPOST = r"(?s)\ART (@[A-Za-z0-9_]+): (.*)\z"


def repost_delays(
    posts: DataFrame, out_dir: str, checkpoint: str, max_delay: str = "24 hours", lateness: str = "7 hours",
    trigger: Mapping = TEN_SECONDS,
) -> StreamingQuery:
    """Match each repost with the posts it repeats, whichever arrives first, and write how long it took.

    Posts are remembered as digests of their text and only as long as a repost
    within ``max_delay`` can still arrive, at most ``lateness`` after others of its time.
    """
    once = posts.withWatermark("created_at", lateness).dropDuplicates(["post_id", "created_at"])
    originals = once.select(
        F.col("post_id").alias("original_id"), F.col("created_at").alias("said_at"),
        F.lower("author").alias("handle"), F.sha2("text", 256).alias("said"),
    )
    quoted = F.regexp_extract("text", REPOST, 2)
    reposts = once.where(F.col("text").rlike(REPOST)).select(
        F.col("post_id").alias("repost_id"), F.col("created_at").alias("passed_on_at"),
        F.lower(F.regexp_extract("text", REPOST, 1)).alias("handle"), F.sha2(quoted, 256).alias("said"),
    )
    soon = F.expr(f"passed_on_at >= said_at AND passed_on_at <= said_at + INTERVAL {max_delay}")
    pairs = reposts.join(originals, ["handle", "said"]).where(soon)
    micros = F.unix_micros("passed_on_at") - F.unix_micros("said_at")
    out = pairs.select("repost_id", "original_id", F.call_function("div", micros, F.lit(1_000_000)).alias("delay_seconds"))
    writer = out.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), trigger, None)


def latest_per_window(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count per hour from an update-mode output: the row of the newest batch."""
    rows = spark.read.parquet(out_dir)
    best = rows.groupBy("window_start").agg(
        F.max(F.struct(F.col("batch"), F.col("window_end"), F.col("n_posts"))).alias("_b")
    )
    return best.select("window_start", F.col("_b.window_end").alias("window_end"), F.col("_b.n_posts").alias("n_posts"))
