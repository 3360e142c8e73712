"""From raw documents to packed training sequences.

    python -c "import corpus_pipeline; corpus_pipeline.main()" DATA_DIR OUTPUT

Each stage takes the documents that the stage before it kept.  What it returns
is written to the session's shared folder and read again, so a lost executor
costs one stage at most.  Whether a document stays depends on its text; a
repeated or missing ``doc_id`` does not matter.  Columns beyond those of the
documents table are kept, whatever their names.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import jobs, near_copies, packing, pii, toxicity
from cinelake.llm.encoding import default_tokenizer
from cinelake.storage import run_dir
from cinelake.tables import load


def _with_ids(docs: DataFrame) -> DataFrame:
    """Documents as ``row_id``, which rows with equal ids and texts share, ``doc_id``, ``text`` and ``doc``, the whole row."""
    name = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    return docs.select(F.unhex(F.md5(name)).alias("row_id"), "doc_id", "text", F.struct("*").alias("doc"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``row_id`` is not listed.  The list is written first, so that Spark joins it by its true size."""
    folder = run_dir(rows.sparkSession, "dropped")
    dropped.distinct().write.parquet(folder)
    kept = rows.select("row_id", "doc").join(rows.sparkSession.read.parquet(folder), "row_id", "left_anti")
    return kept.select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity of less than one half."""
    model = jobs.toxicity_model(docs, load(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or without one if none has an id."""
    rows = _with_ids(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    found = near_copies.near_copies(rows.select(order.alias("order"), "text"), key="order")
    return _without(rows.dropDuplicates(["row_id"]), found.where("key != class_id").select("key.row_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words of a benchmark item."""
    rows = _with_ids(docs)
    _, hits = jobs.contamination(rows, load(spark, sf_dir, "benchmark"), key="row_id")
    return _without(rows, hits.select(F.col("key").alias("row_id")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place; ``n_chars`` follows the text."""
    redacted = docs.withColumn("text", pii.redacted(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length("text"), F.col("n_chars"))
        redacted = redacted.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences."""
    pieces = packing.cut_pieces(docs, default_tokenizer(), jobs.SEQUENCE_TOKENS)
    return packing.pack(pieces, jobs.SEQUENCE_TOKENS).withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return what the last one returns."""
    folder = run_dir(spark, "pipeline")
    docs = load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


def main() -> None:
    """Run the pipeline over a data folder and write its result."""
    data_dir, output = sys.argv[1:3]
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), data_dir).write.parquet(output)
