"""Connected components of graphs of any size, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.storage import discard, run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Each step hangs the neighbours of every node on the smallest of them: first
    the larger neighbours, then the node and its smaller ones.  When nothing
    changes, every component is a star.  Steps are written to the shared
    folder, so that no step depends on the work of the ones before it.  Edges
    from a node to itself keep nodes without others; null nodes are left out.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    edges.select("a", "b").where("a is not null and b is not null").write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    state, step = None, 0
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a or b = a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        small.distinct().write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        discard(spark, f"{folder}/{step - 1}" if step else f"{folder}/edges")
        if now == state:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        state, step = now, step + 1
