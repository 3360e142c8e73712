"""Files on disk, JSON collections joined in SQL, and the relational building blocks."""

from __future__ import annotations

import json
import os
from cinelake.sources import files


def test_write_documents_appends(spark, tmp_dir):
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "text string, score double")
    files.write_documents(df, f"{tmp_dir}/docs")
    files.write_documents(df, f"{tmp_dir}/docs")
    back = spark.read.schema("text string, score double").json(f"{tmp_dir}/docs")
    assert back.count() == 4 and back.where("score is null").count() == 2
