"""Relational database tables over JDBC.

Connection details are always arguments; nothing is read from the
environment.  Reads can be split into parallel range scans on a numeric
column; writes batch their inserts.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a whole table; with a partition column, as ``num_partitions`` parallel range scans."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if None in (lower_bound, upper_bound, num_partitions):
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "errorifexists",
    batch_size: int = 10000,
) -> None:
    """Create ``table`` from ``df``; by default fails when the table exists."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10000,
    column_types: str | None = None,
) -> None:
    """Drop ``table`` if present, create it, and insert every row in batches."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if column_types:
        props["createTableColumnTypes"] = column_types
    df.write.jdbc(url, table, mode="overwrite", properties=props)
