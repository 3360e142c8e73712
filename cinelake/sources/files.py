"""Readers and writers for text lines, CSV and JSON documents.

All readers return lazy DataFrames over files on any Hadoop-compatible file
system; writers produce one part file per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """One row (``value``) per line, empty lines kept.

    With the default ``line_sep`` only ``\\n`` ends a line, so a carriage
    return stays in the line; ``None`` also splits at ``\\r`` and ``\\r\\n``.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per row of the single string column, one part file per partition."""
    if len(df.columns) != 1:
        raise ValueError("write_text needs exactly one string column")
    df.write.mode(mode).text(path)


FILE_ROWS = 1_000_000  # a file whose values hold line breaks is read by one task

# CSV options that keep every value as written: no trimming on either side,
# empty strings written quoted, and nulls written as the marker \N so that an
# empty string and a null stay different after a round trip.
NULL_MARKER = "\\N"
_CSV_EXACT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "escape": '"',
}


def _texts(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string"]


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = ",") -> None:
    """Write CSV with a header line, preserving white space, line breaks, case, empties and nulls.

    Text that looks like the null marker gets one more backslash, which
    :func:`read_csv` takes away.
    """
    escaped = {c: F.when(F.col(c).rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in _texts(df)}
    df.withColumns(escaped).write.option("maxRecordsPerFile", FILE_ROWS).mode(mode).options(**_CSV_EXACT).option("header", "true").option("sep", sep).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    infer: bool = True,
    sep: str = ",",
    schema: StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV: names from the header, types inferred (or the given schema).

    Without ``line_breaks`` in values, several tasks share a large file.
    """
    reader = (
        spark.read.options(**{k: v for k, v in _CSV_EXACT.items() if k != "emptyValue"})
        .option("emptyValue", "")
        .option("multiLine", str(line_breaks).lower())
        .option("header", str(header).lower())
        .option("sep", sep)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    df = reader.csv(path)
    return df.withColumns(
        {c: F.when(F.col(c).rlike(r"\A\\{2,}N\z"), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c)) for c in _texts(df)}
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is the union of all fields unless given, missing fields null."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_documents(df: DataFrame, path: str, fmt: str = "json", mode: str = "append") -> None:
    """Append each row as a document (JSON lines by default) to the collection at ``path``."""
    df.write.mode(mode).format(fmt).save(path)
