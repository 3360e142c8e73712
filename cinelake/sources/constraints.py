"""Checking a table against its declared schema before a constrained load.

The checks are the ones a relational target enforces on creation: primary key
(unique and not null), NOT NULL columns and maximum string lengths.  Parquet
tables enforce none of them, so the loader counts violations first and writes
only a clean table.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.relational import write_table


def constraint_violations(
    df: DataFrame,
    key: Sequence[str],
    not_null: Sequence[str],
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """(rule, column_name, violations): one row per declared constraint.

    Rows come in the order not_null (for the key columns and then ``not_null``),
    primary_key, max_length.  A primary-key violation is every row whose
    non-null key occurs in more than one row.  Lengths count characters.
    """
    key = list(key)
    nn_cols = key + [c for c in not_null if c not in key]
    per_key = (
        df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("pk"))
    )
    checks = df.agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"nn_{c}") for c in nn_cols],
        *[
            F.count(F.when(F.length(F.col(c)) > n, 1)).alias(f"len_{c}")
            for c, n in max_lengths.items()
        ],
    )
    rows = (
        [("not_null", c, f"nn_{c}") for c in nn_cols]
        + [("primary_key", ",".join(key), None)]
        + [("max_length", c, f"len_{c}") for c in max_lengths]
    )
    # Both sides are single-row aggregates; a scalar subquery joins them.
    merged = checks.withColumn("pk", per_key.scalar())
    stack_args = ", ".join(
        f"'{rule}', '{col}', cast({src or 'pk'} as bigint)" for rule, col, src in rows
    )
    return merged.selectExpr(f"stack({len(rows)}, {stack_args}) as (rule, column_name, violations)")


def load_constrained(
    df: DataFrame,
    target: str,
    key: Sequence[str],
    not_null: Sequence[str],
    max_lengths: Mapping[str, int],
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` to ``target`` only when no constraint is violated.

    Returns the violation counts; the table is written only if all are zero.
    """
    counts = constraint_violations(df, key, not_null, max_lengths).cache()
    total = counts.agg(F.sum("violations")).first()[0]
    if total == 0:
        write_table(df, target, mode)
    return counts
