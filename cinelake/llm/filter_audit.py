"""What each of several filters removes from a corpus, in every order in which they can be applied.

A row is removed by the first filter that it fails, so the step of its removal
is the least place, in the order, of the filters that it fails.  Rows that fail
the same filters are removed together.  So only their number is needed, which
Spark counts, and one small matrix product, with the minimum in place of the
sum, gives the steps for all sets of filters and all orders at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_FILTERS = 7  # 5,040 orders


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 0) at which each order removes each set of failures.

    Sets are numbered by their bits.  The step of the empty set is the number of filters.
    """
    orders = np.array(list(permutations(range(n_filters))), dtype=np.int64).reshape(-1, n_filters)
    places = np.argsort(orders, axis=1)  # the inverse permutation: where each filter stands
    fails = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    mask = np.where(fails, 0, n_filters)
    return orders, np.minimum((mask[:, None, :] + places[None, :, :]).min(axis=2), n_filters)


def filter_audit(
    rows: DataFrame, fails: dict[str, Column], part: Column, weights: dict[str, Column] | None = None
) -> DataFrame:
    """What the filters ``fails`` (a letter and a failure condition each) remove from each part of ``rows``.

    One row for each ``part``, ``filter_order`` (the letters) and ``step`` (from
    1; it applies the filter with that letter): the rows ``kept`` after it and
    ``removed`` by it; those ``redundant``, which fail its filter but were removed
    before; ``unique_fails``, which fail this filter only; ``shapley``, what its
    filter removes, summed over all orders; and ``<name>_lost`` for each of
    ``weights``, the sum of this column over the removed rows.

    A null condition is no failure and a null weight counts 0.  Repeated rows
    count each.  Null parts are a part of their own.  A part may hold most rows:
    they are counted before they are shuffled.
    """
    if not 1 <= len(fails) <= MOST_FILTERS or any(len(letter) != 1 for letter in fails):
        raise ValueError(f"between 1 and {MOST_FILTERS} filters with one letter each are needed")
    weights = weights or {}
    bits = [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(fails.values())]
    counted = (
        rows.select(part.alias("part"), sum(bits[1:], bits[0]).alias("failed"), *(w.alias(f"w_{n}") for n, w in weights.items()))
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), *(F.coalesce(F.sum(f"w_{n}"), F.lit(0)).cast("long").alias(f"{n}_lost") for n in weights))
    )
    sums = ["n", *(f"{n}_lost" for n in weights)]
    sets = F.collect_list(F.struct("failed", *sums)).alias("sets")  # at most 2 ** MOST_FILTERS
    parts = counted.groupBy("part").agg(sets).select("part", *(F.col(f"sets.{c}").alias(c) for c in ("failed", *sums)))
    letters = list(fails)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, steps = removal_steps(len(letters))
        n_orders, n_filters = orders.shape
        sets = np.arange(len(steps))
        applied = orders.ravel()  # the filter of every order's every step
        failing = sets[:, None] >> orders.ravel() & 1
        now = (steps[:, :, None] == np.arange(n_filters)).reshape(len(sets), -1)
        before = (steps[:, :, None] < np.arange(n_filters)).reshape(len(sets), -1) & (failing == 1)
        named = pa.array(["".join(letters[f] for f in o) for o in orders for _ in o])
        nth = pa.array(np.tile(np.arange(1, n_filters + 1, dtype=np.int32), n_orders))
        for batch in batches:
            for i in range(len(batch)):
                count = np.zeros((len(sums), len(sets)), dtype=np.int64)
                for j, name in enumerate(sums):
                    count[j, batch["failed"][i].values.to_numpy()] = batch[name][i].values.to_numpy()
                removed, *lost = count @ now
                taken = np.bincount(applied, removed, n_filters).astype(np.int64)
                kept = count[0].sum() - np.cumsum(removed.reshape(-1, n_filters), axis=1).ravel()
                columns = [kept, removed, count[0] @ before, count[0][1 << applied], taken[applied], *lost]
                yield pa.RecordBatch.from_arrays(
                    [batch["part"].take(pa.array(np.full(len(applied), i))), named, nth, *map(pa.array, columns)],
                    names=["part", "filter_order", "step", *measures],
                )

    measures = ["kept", "removed", "redundant", "unique_fails", "shapley", *sums[1:]]
    kind = counted.schema["part"].dataType.simpleString()
    return parts.mapInArrow(audit, f"part {kind}, filter_order string, step int, " + ", ".join(f"{m} long" for m in measures))


def later_copies(rows: DataFrame, key: str, digest: str) -> DataFrame:
    """``rows`` with ``is_copy``: whether a row with a smaller ``key`` has the same ``digest``.

    A null key is neither smaller nor larger than another.  Rows are joined by
    key and digest together, so that a large group of copies is no hot spot.
    """
    first = rows.groupBy(digest).agg(F.min(key).alias(key)).withColumn("is_first", F.lit(True))
    found = rows.join(first, [digest, key], "left")
    return found.withColumn("is_copy", F.col("is_first").isNull() & F.col(key).isNotNull()).drop("is_first")
