"""Tables that keep the former values of their rows.

A history has the columns of its table and ``valid_from``, ``valid_to`` and
``is_current``.  Each key has one current version; a change closes it and opens
another.  ``valid_from`` is null where nobody knows since when a version holds.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = ("valid_from", "valid_to", "is_current")


def start_history(table: DataFrame) -> DataFrame:
    """Every distinct row as a current version without a known start."""
    unknown = F.lit(None).cast("date")
    return table.distinct().select("*", unknown.alias("valid_from"), unknown.alias("valid_to"), F.lit(True).alias("is_current"))


def apply_changes(history: DataFrame, source: DataFrame, key: str, delivered_on: date) -> DataFrame:
    """The history after a delivery of rows that hold from ``delivered_on``.

    Changed rows close their current version and open one; new keys open one;
    all other versions stay.  Two nulls are equal.  Exact repeats in ``source``
    count once, and rows without a key are left out.  A delivery that was
    applied before changes nothing.

    Fails at once if different source rows share a key, and when the result is
    computed if a row would change before its current version began.
    """
    values = [c for c in history.columns if c not in (key, *PERIOD)]
    source = source.select(key, *values).where(F.col(key).isNotNull()).distinct()
    twice = source.groupBy(key).count().where("count > 1").first()
    if twice is not None:
        raise ValueError(f"{twice['count']} different source rows have {key} {twice[key]}")

    def version(side: str, valid_from, valid_to, is_current: bool):
        fields = [F.col(f"{side}.{c}").alias(c) for c in (key, *values)]
        return F.struct(*fields, valid_from.alias("valid_from"), valid_to.alias("valid_to"), F.lit(is_current).alias("is_current"))

    day, began, none = F.lit(delivered_on), F.col("old.valid_from"), F.lit(None).cast("date")
    late = F.raise_error(F.concat(F.lit(f"{key} "), F.col(f"old.{key}").cast("string"), F.lit(" has a version from a later delivery")))
    closed = version("old", began, F.when(began > day, late.cast("date")).otherwise(day), False)
    opened = version("new", day, none, True)
    kept = F.struct(*(F.col(f"old.{c}").alias(c) for c in (key, *values, *PERIOD)))
    same = reduce(and_, (F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values), F.lit(True))
    # Closed versions match nothing, so one join passes all versions on.
    matches = (F.col(f"old.{key}") == F.col(f"new.{key}")) & F.col("old.is_current")
    versions = (
        F.when(F.col("old.is_current").isNull(), F.array(opened))
        .when(F.col(f"new.{key}").isNull() | same, F.array(kept))
        .otherwise(F.array(closed, opened))
    )
    return history.alias("old").join(source.alias("new"), matches, "full").select(F.inline(versions)).select(history.columns)
