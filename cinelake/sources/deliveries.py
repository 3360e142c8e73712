"""Deliveries of new rows to a table that keeps its old ones.

A delivery can be applied again, after a stop or by mistake, without adding a
row twice: rows that the table already has are recognised by their values.
Every delivered line is accounted for by one outcome:

* ``empty``: the line holds nothing;
* ``rejected``: a field is missing or not of its type;
* ``orphan``: it names a row that its parent table lacks;
* ``repeat``: the table, or an earlier line, has the same row;
* ``loaded``: it is new.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.sources.delimited import Layout, lines_of, parse_lines, strip_carriage_return
from cinelake.storage import path_exists, run_dir


def check_lines(lines: DataFrame, layout: Layout, parents: dict[str, DataFrame]) -> DataFrame:
    """The lines of a layout's files with their typed values and, where something is wrong, the ``outcome``.

    ``parents`` holds, for each column that refers to another table, a table
    with the known values under the same column name.  A null reference is an
    orphan.  Values of empty and rejected lines are null.
    """
    mine = lines_of(lines, layout).select("file", "line_no", "line")
    parsed = parse_lines(mine, layout)
    accepted = F.col("error_code").isNull()
    names = [f.name for f in layout.fields]
    checked = parsed.select(*mine.columns, *(F.when(accepted, F.col(n)).alias(n) for n in names), "error_message", accepted.alias("accepted"))
    for column, parent in parents.items():
        known = parent.select(column).where(F.col(column).isNotNull()).distinct().withColumn(f"known_{column}", F.lit(True))
        checked = checked.join(known, column, "left")
    orphan = reduce(or_, (F.col(f"known_{c}").isNull() for c in parents), F.lit(False))
    outcome = F.when(~F.col("accepted"), "rejected").when(orphan, "orphan")
    columns = [*mine.columns, *names, "error_message"]
    empty = mine.where(strip_carriage_return("line") == "").withColumn("outcome", F.lit("empty"))
    return checked.select(*columns, outcome.alias("outcome")).unionByName(empty, allowMissingColumns=True)


def settle(checked: DataFrame, layout: Layout, existing: DataFrame) -> DataFrame:
    """Give the lines without an outcome theirs: ``loaded``, or ``repeat`` where a row or an earlier line is equal.

    Earlier is by file name, then by line number.  The lines to load are found
    by their values and marked by their place, so that a row which is repeated
    very often is not brought together anywhere.
    """
    names = [f.name for f in layout.fields]
    new = (
        checked.where("outcome is null")
        .groupBy(*names).agg(F.min(F.struct("file", "line_no")).alias("first"))
        .join(existing.select(names), names, "left_anti")
        .select("first.*", F.lit(True).alias("is_new"))
    )
    outcome = F.coalesce("outcome", F.when(F.col("is_new"), "loaded").otherwise("repeat"))
    return checked.join(new, ["file", "line_no"], "left").withColumn("outcome", outcome).drop("is_new")


def apply_delivery(
    lines: DataFrame, layout: Layout, parents: dict[str, DataFrame], table: str, quarantine: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Append the new rows of a delivery to the Parquet table at ``table`` and return every line with its outcome.

    Rejected and orphan lines go to the table at ``quarantine``, each once.
    ``history`` holds rows of the table that are kept elsewhere and never change.

    The outcomes are written to the shared folder before anything is appended,
    so appending does not alter them.  If a run stops, however far it came, run
    the delivery again: only what is still missing is appended.
    """
    spark, folder = lines.sparkSession, run_dir(lines.sparkSession, "delivery")
    names = [f.name for f in layout.fields]
    check_lines(lines, layout, parents).write.parquet(f"{folder}/checked")
    existing = spark.read.parquet(table).select(names) if path_exists(spark, table) else spark.createDataFrame([], layout.schema)
    if history is not None:
        existing = existing.unionByName(history.select(names))
    settle(spark.read.parquet(f"{folder}/checked"), layout, existing).write.parquet(f"{folder}/outcomes")
    outcomes = spark.read.parquet(f"{folder}/outcomes")

    aside = outcomes.where("outcome in ('rejected', 'orphan')").select("file", "line_no", "line", "outcome", "error_message")
    if path_exists(spark, quarantine):
        aside = aside.join(spark.read.parquet(quarantine), ["file", "line_no", "outcome"], "left_anti").select(aside.columns)
    aside.write.mode("append").parquet(quarantine)
    outcomes.where("outcome = 'loaded'").select(names).write.mode("append").parquet(table)
    return outcomes.select("file", "line_no", *names, "outcome")
