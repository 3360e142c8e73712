"""Streaming jobs: equal to batch results, and exactly-once across restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinelake.streaming import capture

DRAIN = {"availableNow": True}
SCHEMA = "post_id bigint, created_at timestamp, received_at timestamp, author string, lang string, text string"


def _post(i, text, minute=0, late=0):
    # Made-up posts for the test.
    created = dt.datetime(2026, 3, 1, 10, minute)
    return (i, created, created + dt.timedelta(seconds=5 + late), "@a", "es", text)


def _write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_archive_resumes_without_duplicates(spark, tmp_dir):
    src, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    _write(spark, [_post(1, "hola #PlanMovilidad"), _post(2, "nada #PlanMovil"), _post(3, "#planmovilidad.\nlinea")], src)
    _run(capture.archive_tracked_posts(capture.read_post_stream(spark, src, SCHEMA), out, ck, fmt="json", trigger=DRAIN))
    _write(spark, [_post(4, "otra #PLANMOVILIDAD"), _post(1, "hola #PlanMovilidad")], src)
    _run(capture.archive_tracked_posts(capture.read_post_stream(spark, src, SCHEMA), out, ck, fmt="json", trigger=DRAIN))
    texts = sorted(r.text for r in spark.read.json(out).collect())
    assert texts == sorted(["hola #PlanMovilidad", "#planmovilidad.\nlinea", "otra #PLANMOVILIDAD", "hola #PlanMovilidad"])
    assert all(r.archived_at > 1_700_000_000 for r in spark.read.json(out).collect())


def test_dedup_across_restart(spark, tmp_dir):
    src, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    _write(spark, [_post(1, "a"), _post(2, "b"), _post(1, "a")], src)
    _run(capture.distinct_posts(capture.read_post_stream(spark, src, SCHEMA), out, ck, trigger=DRAIN))
    _write(spark, [_post(2, "b"), _post(3, "c")], src)
    _run(capture.distinct_posts(capture.read_post_stream(spark, src, SCHEMA), out, ck, trigger=DRAIN))
    assert sorted(r.post_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_sentiment_stream_equals_batch(spark, tmp_dir):
    # A made-up word list for the test.
    lex = spark.createDataFrame(
        [("good", 1, "en"), ("bad", -2, "en")] + [(f"word{i}", 1, "en") for i in range(25_000)],
        "word string, polarity int, lang string",
    )
    rows = [_post(1, "good. bad"), _post(2, ""), _post(3, None), _post(4, "good good"), _post(4, "good good")]
    src, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    _write(spark, rows, src)
    _run(capture.post_sentiment(capture.read_post_stream(spark, src, SCHEMA), lex, out, ck, trigger=DRAIN))
    got = sorted(((r.text or "~"), r.score) for r in spark.read.schema("text string, score double").json(out).collect())
    assert got == [("good good", 4.0)] * 2 + [("good. bad", (3 * 4 + 0 * 3) / 7), ("~", None), ("~", None)]


def test_lines_are_scored_with_a_long_word_list(spark, tmp_dir):
    # A made-up word list for the test.
    lex = spark.createDataFrame([(f"word{i}", 1, "en") for i in range(25_000)], "word string, polarity int, lang string")
    spark.createDataFrame([("word7 word9",), ("",), ("",), ("x",)], "value string").write.text(f"{tmp_dir}/in")
    lines = capture.read_text_stream(spark, f"{tmp_dir}/in")
    _run(capture.score_lines(lines, lex, f"{tmp_dir}/out", f"{tmp_dir}/ck", trigger=DRAIN))
    found = spark.read.schema("text string, score double").json(f"{tmp_dir}/out").collect()
    assert sorted((r.text, r.score or 0) for r in found) == [("", 0), ("", 0), ("word7 word9", 4.0), ("x", 2.0)]


def test_hourly_counts_include_open_windows(spark, tmp_dir):
    src, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    _write(spark, [_post(1, "#PlanMovilidad", 5), _post(2, "#planmovilidad", 50), _post(2, "#planmovilidad", 50), _post(3, "x", 10)], src)
    _run(capture.tracked_per_hour(capture.read_post_stream(spark, src, SCHEMA), out, ck, trigger=DRAIN))
    _write(spark, [_post(5, "#PlanMovilidad", 20)], src)
    _run(capture.tracked_per_hour(capture.read_post_stream(spark, src, SCHEMA), out, ck, trigger=DRAIN))
    rows = capture.latest_per_window(spark, out).collect()
    start = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    assert [(r.window_start.timestamp(), r.n_posts) for r in rows] == [(start.timestamp(), 3)]


def test_hourly_counts_append_mode_emits_closed_windows(spark, tmp_dir):
    src, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    _write(spark, [_post(1, "#PlanMovilidad", 5), _post(2, "#planmovilidad", 50)], src)
    _run(capture.tracked_per_hour(capture.read_post_stream(spark, src, SCHEMA), out, ck, output_mode="append", trigger=DRAIN))
    late = _post(3, "#PlanMovilidad", 0)
    # A made-up post eight hours later moves the watermark past the 10:00 window.
    later = (4, late[1] + dt.timedelta(hours=8), late[2] + dt.timedelta(hours=8), "@a", "es", "#PlanMovilidad")
    _write(spark, [later], src)
    _run(capture.tracked_per_hour(capture.read_post_stream(spark, src, SCHEMA), out, ck, output_mode="append", trigger=DRAIN))
    rows = spark.read.parquet(out).select(F.unix_seconds("window_start").alias("s"), "n_posts").collect()
    start = int(dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    assert [(r.s, r.n_posts) for r in rows] == [(start, 2)]


def test_a_late_post_joins_two_sessions(spark, tmp_dir):
    def deliver(*posts):
        start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
        rows = [(i, start + dt.timedelta(seconds=s), None, author, "en", "") for i, s, author in posts]  # made up
        _write(spark, rows, f"{tmp_dir}/in")
        posts = capture.read_post_stream(spark, f"{tmp_dir}/in", SCHEMA)
        _run(capture.author_sessions(posts, f"{tmp_dir}/out", f"{tmp_dir}/ck", trigger=DRAIN))
        found = capture.all_sessions(spark, f"{tmp_dir}/out", f"{tmp_dir}/ck").collect()
        seconds = lambda t: round(t.astimezone(dt.timezone.utc).timestamp() - start.timestamp())
        return sorted((r.author, seconds(r.session_start), seconds(r.session_end), r.n_posts) for r in found)

    assert deliver((1, 0, "@Ann"), (2, 1800, "@ann"), (3, 5000, "@ANN"), (1, 0, "@Ann"), (4, 0, "@bob"), (5, 1801, "@bob")) == [
        ("@ann", 0, 1800, 2), ("@ann", 5000, 5000, 1), ("@bob", 0, 0, 1), ("@bob", 1801, 1801, 1),
    ]
    assert deliver((6, 3400, "@ann"), (3, 5000, "@ANN"))[0] == ("@ann", 0, 5000, 4)
    # After half a day the old sessions are closed and written; nothing is lost or listed twice.
    assert deliver((7, 50_000, "@ann")) == [("@ann", 0, 5000, 4), ("@ann", 50_000, 50_000, 1), ("@bob", 0, 0, 1), ("@bob", 1801, 1801, 1)]
    assert deliver((8, 50_001, "@cy"))[:2] == [("@ann", 0, 5000, 4), ("@ann", 50_000, 50_000, 1)]
