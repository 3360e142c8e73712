"""Influence in a network of links: an account counts for much when accounts that count for much link to it.

Everyone starts with the same base and passes 85 % of their influence on to the
accounts they link to, in equal parts; who links to nobody passes it to all.
That last part gives everyone the same, as the base does.  So it only scales
the result, and it is enough to solve ``y = 1 + 0.85 * links * y`` and to divide
by the sum.  Accounts to which nobody links keep ``y = 1`` and take no part in
the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.storage import discard, run_dir

DAMPING = 0.85
STEPS = 4  # between two looks at the error; each look writes the state to the shared folder


def influence(accounts: DataFrame, links: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """``account``, ``n_linked_by`` and ``influence`` (summing to 1) for each of the distinct ``accounts``.

    ``links`` holds pairs ``source`` and ``target`` of accounts; repeated pairs
    and links to oneself add nothing.  Every influence is within ``tolerance``,
    relative, of the exact solution: steps go on until a proven bound of the
    error is below half of it, the other half being left to the sum.
    """
    spark = accounts.sparkSession
    folder = run_dir(spark, "influence")
    links.where("source <> target").distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    out = links.groupBy("source").agg((F.lit(DAMPING) / F.count("*")).alias("share"))
    edges = links.join(out, "source").repartition("source").persist()
    incoming = links.groupBy("target").agg(F.count("*").alias("n_linked_by"))

    # The first guess gives all linked accounts the same and already has the right sum.
    n_targets, n_sources, both = incoming.count(), out.count(), out.join(incoming, F.col("source") == F.col("target")).count()
    guess = (n_targets + DAMPING * (n_sources - both)) / max(1.0, n_targets - DAMPING * both)
    state = incoming.select(F.col("target").alias("account"), F.lit(guess).alias("y"))

    def passed_on(state: DataFrame) -> DataFrame:
        joined = edges.join(state, F.col("source") == F.col("account"), "left")
        return joined.select(F.col("target").alias("account"), (F.col("share") * F.coalesce("y", F.lit(1.0))).alias("part"))

    look, done = 0, n_targets == 0
    while not done:
        for _ in range(STEPS - 1):
            state = passed_on(state).groupBy("account").agg((1 + F.sum("part")).alias("y"))
        parts = passed_on(state).withColumn("before", F.lit(None).cast("double"))
        parts = parts.union(state.select("account", F.lit(0.0), "y"))
        state = parts.groupBy("account").agg((1 + F.sum("part")).alias("y"), F.max("before").alias("before"))
        state.write.parquet(f"{folder}/{look}")
        state = spark.read.parquet(f"{folder}/{look}")
        change = F.abs(F.col("y") - F.col("before"))
        total, most, growth = state.agg(F.sum(change), F.max(change / F.col("before")), F.max((F.col("y") - 1) / F.col("before"))).first()
        # What later steps can still change: in sum, as every step keeps 85 % at most, or for each account, as no
        # step lets the state grow by more than ``growth``.
        bounds = [total * DAMPING / (1 - DAMPING)] + [most * growth / (1 - growth)] * (growth < 1)
        done = min(bounds) < tolerance / 2
        if look:
            discard(spark, f"{folder}/{look - 1}")
        look += 1
    edges.unpersist()
    found = accounts.join(incoming.withColumnRenamed("target", "account"), "account", "left").join(state.select("account", "y"), "account", "left")
    value = F.coalesce("y", F.lit(1.0))
    return found.select(
        "account", F.coalesce("n_linked_by", F.lit(0)).alias("n_linked_by"),
        (value / found.agg(F.sum(value).alias("s")).scalar()).alias("influence"),
    )
