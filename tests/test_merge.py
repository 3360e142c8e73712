"""Merge insert, update and upsert with null and duplicate keys."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinelake.operators import merge

SCHEMA = "k bigint, v string"


def _rows(df):
    return Counter((r.k, r.v) for r in df.collect())


@pytest.fixture()
def frames(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], SCHEMA)
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], SCHEMA)
    return target, source


def test_merge_insert(frames):
    t, s = frames
    assert _rows(merge.merge_insert(t, s, ["k"])) == Counter(
        [(1, "a"), (2, "b"), (None, "n"), (3, "C"), (None, "N")]
    )


def test_merge_update(frames):
    t, s = frames
    assert _rows(merge.merge_update(t, s, ["k"])) == Counter([(1, "a"), (2, "B"), (None, "n")])


def test_merge_upsert(frames):
    t, s = frames
    assert _rows(merge.merge_upsert(t, s, ["k"])) == Counter(
        [(1, "a"), (2, "B"), (None, "n"), (3, "C"), (None, "N")]
    )
    assert _rows(merge.merge_upsert(t, s, ["k"], update=False, insert=False)) == _rows(t)


def test_null_source_value_overwrites(spark):
    t = spark.createDataFrame([(1, "a")], SCHEMA)
    s = spark.createDataFrame([(1, None)], SCHEMA)
    assert _rows(merge.merge_update(t, s, ["k"])) == Counter([(1, None)])


def test_repeated_target_rows_all_updated(spark):
    t = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], SCHEMA)
    s = spark.createDataFrame([(1, "z")], SCHEMA)
    assert _rows(merge.merge_update(t, s, ["k"])) == Counter([(1, "z"), (1, "z"), (2, "b")])


def test_ambiguous_source_fails(spark):
    t = spark.createDataFrame([(1, "a")], SCHEMA)
    s = spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA)
    with pytest.raises(Exception):
        merge.merge_update(t, s, ["k"]).collect()
    with pytest.raises(Exception):
        merge.merge_upsert(t, s, ["k"]).collect()
    # Duplicates of an unmatched key are simply inserted.
    s2 = spark.createDataFrame([(5, "x"), (5, "y")], SCHEMA)
    assert _rows(merge.merge_upsert(t, s2, ["k"])) == Counter([(1, "a"), (5, "x"), (5, "y")])


def test_names_filters_and_extra_values(spark):
    target = spark.createDataFrame([(1, "a", None), (2, "b", None), (None, "n", None)], "k bigint, v string, note string")
    source = spark.createDataFrame(
        [(1, "A", True), (2, "B", False), (3, "C", True), (4, "D", False), (None, None, True)],
        "code bigint, label string, ready boolean",
    )
    clause = {"on": {"k": "code"}, "columns": {"v": "label"}}
    ready, old = F.col("source.ready"), F.concat(F.lit("was "), F.col("target.v"))

    def rows(df):
        assert df.columns == target.columns
        return Counter(map(tuple, df.collect()))

    updated = [(1, "A", "was a"), (2, "b", None), (None, "n", None)]
    inserted = [(3, "C", "new"), (None, None, "new")]
    assert rows(merge.merge_update(target, source, **clause, extra={"note": old}, where=ready)) == Counter(updated)
    found = merge.merge_insert(target, source, **clause, extra={"note": F.lit("new")}, where=ready)
    assert rows(found) == rows(target) + Counter(inserted)
    found = merge.merge_upsert(
        target, source, **clause, update_extra={"note": old}, update_where=ready,
        insert_extra={"note": F.lit("new")}, insert_where=ready,
    )
    assert rows(found) == Counter(updated + inserted)
