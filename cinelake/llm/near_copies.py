"""Near copies among documents: an exact join on the Jaccard similarity of their five-word shingles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.similar import identity, probable, similar_texts

BANDS, ROWS = 16, 3


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` of every document.

    Documents are linked if their texts are equal or have a similarity of 0.8
    or more; ``n_links`` counts the other documents that one is linked with.
    ``class_id`` is the smallest key of all that are connected by links.  Null
    and empty texts are equal.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = similar_texts(rows.select("text"), BANDS, ROWS, probable)
    members = rows.select("key", identity(F.col("text")).alias("text_id")).join(found, "text_id")
    classes = members.groupBy("group_id").agg(F.min("key").alias("class_id"))
    return members.join(classes, "group_id").select(
        "key", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links")
    )
