"""Inputs that look right and are not, failed merges, and results that must not depend on the cluster or time zone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinelake.functions import numbers
from cinelake.operators import prepare, sentence_model
from cinelake.plans import raters
from cinelake.sources import documents, files, tables

RATERS = "id_user bigint, age int, gender string, occupation string, zip_code string"


def test_failed_merge_leaves_the_table_readable(spark, tmp_dir):
    root = f"{tmp_dir}/raters"
    old = [(1, 30, "F", "artist", "01234")]
    tables.write_version(spark.createDataFrame(old, RATERS), root)
    delivery = spark.createDataFrame([(1, 31, "F", "artist", "01234"), (1, 32, "F", "artist", "01234")], RATERS)
    for kind in ("update", "upsert"):
        with pytest.raises(Exception, match="several source rows"):
            raters.merge_raters_job(root, delivery, spark, kind)
        assert [tuple(r) for r in tables.read_current(spark, root).collect()] == old


def test_csv_keeps_line_breaks_and_marker_like_text(spark, tmp_dir):
    values = ["a\nb", "a\r\nb", "\\N", "\\\\N", "N", "", None, ' "q", ', "x"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")
    files.write_csv(rows.coalesce(1), f"{tmp_dir}/csv")
    assert [r.v for r in files.read_csv(spark, f"{tmp_dir}/csv").orderBy("id").collect()] == values


def test_csv_without_line_breaks_is_read_by_several_tasks(spark, tmp_dir):
    rows = spark.range(2000).selectExpr("id", "concat('v ', id) AS v")
    files.write_csv(rows.coalesce(1), f"{tmp_dir}/csv")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = files.read_csv(spark, f"{tmp_dir}/csv", line_breaks=False)
        assert back.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, back.collect())) == [(i, f"v {i}") for i in range(2000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_only_whole_json_objects_are_documents(spark):
    # Made-up documents, most of them broken on purpose.
    docs = ['{"_id": "a"}', ' {"_id": "b"} ', '{"_id": "c"} xyz', '{"_id": "d"}}', '{"_id": "e"},{"_id": "f"}', "[]", "", None]
    rows = spark.createDataFrame([(d,) for d in docs], "doc string")
    assert [r.workout_id for r in documents.parse_workouts(rows).collect()] == ["a", "b"]


def test_times_without_a_zone_are_no_instants(spark):
    texts = ["2024-01-01T10:00:00Z", "2024-01-01T10:00:00.5+01:00", "2024-01-01T10:00:00", "2024-01-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(F.unix_millis(documents.store_instant(F.col("t")))).collect()]
    start = int(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1000
    assert found == [start, start - 3_600_000 + 500, None, None]


@pytest.mark.parametrize(
    "text,fmt,want",
    [
        ("425", "9V99", "4.25"), ("4.25", "9V99", "0.0425"), ("123456789", "9V99999999", "1.23456789"), ("-7", "9", "-7"),
        ("+.5", "9V9", "0.05"), ("12e3", "9V99", "120"), ("5", "9v9", "5"), ("0e99", "V9", "0"), ("1", "V" + "9" * 12, "0.000000000001"),
        ("1", "V" + "9" * 13, None), ("10", "V" + "9" * 13, "0.000000000001"), ("9" * 26, "9", "9" * 26), ("1e26", "9", None),
        (" 4", "9", None), ("4 ", "9", None), ("n/a", "9", None), ("", "9", None), (".", "9", None), (None, "9", None), ("4", None, None),
        ("1e99999999999999999999999999999999999999999", "9", None),
    ],
)
def test_implied_decimals_are_exact(spark, text, fmt, want):
    rows = spark.createDataFrame([(text, fmt)], "t string, f string")
    assert rows.select(numbers.implied_decimal("t", F.col("f"))).first()[0] == (Decimal(want) if want else None)


def test_hexadecimal_integers(spark):
    cases = {"-1F": -31, "ffffffff": None, "0x1F": None, "7fffffff": 2**31 - 1, "-80000000": -(2**31), "000000000a": 10,
             "": None, "1 ": None, "+0": 0, "123456789": None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.n for r in rows.select("t", numbers.hex_int("t").alias("n")).collect()} == cases


def test_adding_to_dates_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([(1710000000,)], "s bigint").select(F.timestamp_seconds("s").alias("t"))  # before a clock change
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            moved = {u: prepare.shift_dates(rows, "t", u, add=1).select(F.unix_seconds("t")).first()[0] for u in ("dd", "MM", "HH")}
            assert moved == {"dd": 1710000000 + 86_400, "MM": 1710000000 + 31 * 86_400, "HH": 1710000000 + 3600}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_training_sentences_are_bounded_and_repeatable(spark):
    rows = spark.range(500).select(F.concat(F.lit("s"), F.col("id") % 200).alias("sentence"), F.lit(2).alias("sentence_class"))
    first, again = ({r.sentence for r in sentence_model.labelled_sentences(x, 50).collect()} for x in (rows, rows.repartition(7)))
    assert len(first) == 50 and first == again
