"""Former values of changed raters."""

from __future__ import annotations

from datetime import date

import pytest

from cinelake import storage
from cinelake.plans import raters
from cinelake.sources import tables as versioned

SCHEMA = "id_user long, age int, gender string, occupation string, zip_code string"
FIRST, SECOND = date(2026, 1, 1), date(2026, 2, 1)


def people(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_later_deliveries_keep_all_earlier_versions(spark):
    root = storage.run_dir(spark, "test")
    old = people(spark, (1, 30, "F", "nurse", "1"), (1, 30, "F", "nurse", "1"), (2, None, None, "x", "2"), (3, 40, "M", "y", "3"))
    delivery = people(spark, (1, 31, "F", "nurse", "1"), (2, None, None, "x", "2"), (4, 5, "F", "z", "4"), (4, 5, "F", "z", "4"), (None, 9, "M", "z", "9"))
    after = rows_of(raters.rater_history_job(spark, root, delivery, FIRST, old))
    same = [(2, None, None, "x", "2", None, None, True), (3, 40, "M", "y", "3", None, None, True)]
    first = (1, 30, "F", "nurse", "1", None, FIRST, False)
    assert after == sorted([first, (1, 31, "F", "nurse", "1", FIRST, None, True), *same, (4, 5, "F", "z", "4", FIRST, None, True)], key=str)

    assert rows_of(raters.rater_history_job(spark, root, delivery, FIRST)) == after

    # Back to the former value, and a value that becomes null.
    later = people(spark, (1, 30, "F", "nurse", "1"), (3, 40, None, "y", "3"))
    want = [
        first, (1, 31, "F", "nurse", "1", FIRST, SECOND, False), (1, 30, "F", "nurse", "1", SECOND, None, True), same[0],
        (3, 40, "M", "y", "3", None, SECOND, False), (3, 40, None, "y", "3", SECOND, None, True), (4, 5, "F", "z", "4", FIRST, None, True),
    ]
    assert rows_of(raters.rater_history_job(spark, root, later, SECOND, old)) == sorted(want, key=str)


def test_conflicts_leave_the_table_as_it_was(spark):
    root = storage.run_dir(spark, "test")
    raters.rater_history_job(spark, root, people(spark, (1, 31, "F", "a", "1")), SECOND, people(spark, (1, 30, "F", "a", "1")))
    version = versioned.current_version(spark, root)
    with pytest.raises(ValueError, match="2 different source rows have id_user 7"):
        raters.rater_history_job(spark, root, people(spark, (7, 1, "F", "a", "1"), (7, 2, "F", "a", "1")), SECOND)
    with pytest.raises(Exception, match="id_user 1 has a version from a later delivery"):
        raters.rater_history_job(spark, root, people(spark, (1, 32, "F", "a", "1")), FIRST)
    assert versioned.current_version(spark, root) == version


def test_an_empty_delivery_and_an_empty_table(spark):
    none, one = people(spark), people(spark, (1, 30, "F", "a", "1"))
    assert rows_of(raters.rater_history_job(spark, storage.run_dir(spark, "test"), none, FIRST, one)) == [(1, 30, "F", "a", "1", None, None, True)]
    assert rows_of(raters.rater_history_job(spark, storage.run_dir(spark, "test"), one, FIRST, none)) == [(1, 30, "F", "a", "1", FIRST, None, True)]
