"""Path-based tables with versioned replacement.

A merge reads the current table and produces its successor.  Overwriting the
files being read in the same job is unsafe in Spark, so a replacement writes a
new version folder beside the old ones (``<root>/v=<millis>-<id>``) and readers
take the newest complete version.  Old versions stay until removed by an
operator's own retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelake.storage import list_dirs, path_exists

_DONE = "_SUCCESS"  # Spark writes it last, so a version that failed half-way has none


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its folder."""
    name = f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version of the table at ``root`` (None when there is none)."""
    versions = (f"{root.rstrip('/')}/{d}" for d in reversed(list_dirs(spark, root)) if d.startswith("v="))
    return next((v for v in versions if path_exists(spark, f"{v}/{_DONE}")), None)


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest version of the table at ``root``."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no version of table {root}")
    return spark.read.format(fmt).load(path)
