"""Access to the input tables of a data folder.

Every table is one Parquet dataset named ``<name>.parquet`` under the data
folder.  Reading goes through ``spark.read.parquet`` so that Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 19 genre flags of the movies table, in their column order.
GENRES = [
    "unknown", "action", "adventure", "animation", "childrens", "comedy",
    "crime", "documentary", "drama", "fantasy", "film_noir", "horror",
    "musical", "mystery", "romance", "sci_fi", "thriller", "war", "western",
]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def schema_of(spark: SparkSession, data_dir: str, name: str):
    """The stored schema of table ``name`` (read from the file footer only)."""
    return load(spark, data_dir, name).schema
