"""Argument checks and edge inputs of the building blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelake.functions import numbers as N
from cinelake.functions import text as T
from cinelake.sources import files, jdbc


def test_number_and_text_edges(spark):
    df = spark.createDataFrame([("12", "zz", " aaxbaa ", "a.b")], "n string, h string, p string, r string")
    row = df.select(
        N.implied_decimal("n", "9999").alias("no_point"),
        N.from_hex("h").alias("bad_hex"),
        N.from_hex(F.lit("-ff")).alias("neg_hex"),
        N.digit_char(F.lit(10)).alias("no_digit"),
        N.truncated_div(F.lit(-7), F.lit(2)).alias("q"),
        N.truncated_div(F.lit(1), F.lit(0)).alias("q0"),
        N.remainder(F.lit(-7), F.lit(2)).alias("m"),
        T.trim_pad(F.col("p"), " ", 0).alias("both"),
        T.trim_pad(F.col("p"), " a", 1).alias("left"),
        T.trim_pad(F.col("p"), " a", -1).alias("right"),
        T.regex_replace_all("r", None, "x").alias("kept"),
        T.right_chars("r", 0).alias("none"),
    ).first()
    assert float(row.no_point) == 12 and row.bad_hex is None and row.neg_hex == -255 and row.no_digit is None
    assert (row.q, row.q0, row.m) == (-3, None, -1)
    assert (row.both, row.left, row.right, row.kept, row.none) == ("aaxbaa", "xbaa ", " aaxb", "a.b", "")


def test_text_lines_any_separator(spark, tmp_dir):
    with open(f"{tmp_dir}/f.txt", "w", newline="") as fh:
        fh.write("a\r\nb\rc\n")
    assert sorted(r.value for r in files.read_text(spark, f"{tmp_dir}/f.txt", line_sep=None).collect()) == ["a", "b", "c"]
    assert sorted(r.value for r in files.read_text(spark, f"{tmp_dir}/f.txt").collect()) == ["a\r", "b\rc"]
