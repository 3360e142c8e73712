"""Gap-free sequences, file round trips, versioned tables and constraint checks."""

from __future__ import annotations
from cinelake.sources import constraints, files, tables as versioned


def test_csv_round_trip_keeps_values(spark, tmp_dir):
    rows = [("NURSE", " F"), ("nurse  ", "M "), ("", None), (None, "f")]
    df = spark.createDataFrame(rows, "occupation string, gender string")
    files.write_csv(df, f"{tmp_dir}/csv")
    back = files.read_csv(spark, f"{tmp_dir}/csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_text_round_trip_keeps_empty_lines(spark, tmp_dir):
    df = spark.createDataFrame([("a\nb",), ("",), ("c\r",)], "value string")
    files.write_text(df, f"{tmp_dir}/txt")
    lines = sorted(r.value for r in files.read_text(spark, f"{tmp_dir}/txt").collect())
    assert lines == sorted(["a", "b", "", "c\r"])


def test_versioned_table(spark, tmp_dir):
    root = f"{tmp_dir}/raters"
    versioned.write_version(spark.createDataFrame([(1,)], "k int"), root)
    first = versioned.read_current(spark, root)
    versioned.write_version(first.union(spark.createDataFrame([(2,)], "k int")), root)
    assert sorted(r.k for r in versioned.read_current(spark, root).collect()) == [1, 2]


def test_constraint_counts_and_gated_load(spark, tmp_dir):
    df = spark.createDataFrame(
        [(1, "M"), (1, "M"), (2, None), (3, "FF"), (None, "F")], "id bigint, g string"
    )
    got = {(r.rule, r.column_name): r.violations for r in constraints.constraint_violations(df, ["id"], ["g"], {"g": 1}).collect()}
    assert got == {("not_null", "id"): 1, ("not_null", "g"): 1, ("primary_key", "id"): 2, ("max_length", "g"): 1}
    constraints.load_constrained(df, f"{tmp_dir}/bad", ["id"], ["g"], {"g": 1})
    assert not (spark.sparkContext._jvm.java.io.File(f"{tmp_dir}/bad").exists())
    clean = spark.createDataFrame([(1, "M")], "id bigint, g string")
    constraints.load_constrained(clean, f"{tmp_dir}/good", ["id"], ["g"], {"g": 1})
    assert spark.read.parquet(f"{tmp_dir}/good").count() == 1


def test_composite_key_ignores_null_parts(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2), (1, 2), (2, 2)], "a int, b int")
    got = {(r.rule, r.column_name): r.violations for r in constraints.constraint_violations(df, ["a", "b"], [], {}).collect()}
    assert got[("primary_key", "a,b")] == 2
    assert got[("not_null", "b")] == 2
