"""Frequent itemsets and association rules over baskets.

Itemsets come from Spark ML's parallel FP-growth.  Its itemsets are a lazy
result that would be mined again by every consumer, so they are checkpointed
once to the shared folder, and the rules are derived from that materialised
table with a join (each itemset with one item removed, looked up among the
itemsets) instead of a second mining pass.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.storage import shared_dir


def frequent_itemsets(
    baskets: DataFrame,
    items: str = "items",
    min_support: float = 0.3,
    num_partitions: int | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """(items, freq): every itemset in at least ceil(min_support x baskets) baskets.

    Baskets must hold distinct, non-null items.  ``items`` of the result is the
    ascending array of the itemset.
    """
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select(F.col(items)))
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))
    if not checkpoint:
        return sets
    shared_dir(baskets.sparkSession)  # registers the checkpoint folder if the session has none
    return sets.checkpoint(eager=True)


def association_rules(itemsets: DataFrame, min_confidence: float = 0.95) -> DataFrame:
    """(antecedent, consequent, confidence) for rules X => y with one consequent.

    For every frequent itemset S of two or more items and every y in S, X is
    S without y; confidence = freq(S) / freq(X), kept when at least
    ``min_confidence``.  Every subset of a frequent itemset is frequent, so X
    is always found.
    """
    multi = itemsets.where(F.size("items") >= 2)
    candidates = multi.select(
        F.col("freq").alias("_freq_s"),
        F.explode("items").alias("consequent"),
        F.col("items").alias("_s"),
    ).select(
        F.array_remove("_s", F.col("consequent")).alias("antecedent"), "consequent", "_freq_s"
    )
    lookup = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_freq_x"))
    rules = candidates.join(lookup, "antecedent").select(
        "antecedent",
        "consequent",
        (F.col("_freq_s") / F.col("_freq_x")).alias("confidence"),
    )
    return rules.where(F.col("confidence") >= min_confidence)


def mine(
    baskets: DataFrame,
    items: str = "items",
    min_support: float = 0.3,
    min_confidence: float = 0.95,
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(itemsets, rules) from one mining pass."""
    sets = frequent_itemsets(baskets, items, min_support, num_partitions)
    return sets, association_rules(sets, min_confidence)


def frequent_sequences(events: DataFrame, who: str, item: str, time: str, min_support: float) -> DataFrame:
    """``items`` and ``n``: every sequence of items that a share of ``min_support`` of all followed, however long.

    Who follows a sequence had each item at a later time than the one before;
    others may lie between.  What counts is the first time.  Items at equal
    times have no order.  Rows with a null are left out.
    """
    first = events.select(who, item, time).dropna().groupBy(who, item).agg(F.min(time).alias("at"))
    total = first.select(who).distinct().count()
    # Only frequent items can be in frequent sequences; without the others the histories stay short.
    counts = first.groupBy(item).agg(F.count("*").alias("n")).where(F.col("n") / F.lit(total) >= min_support)
    at_once = first.join(counts.select(item), item).groupBy(who, "at").agg(F.sort_array(F.collect_list(item)).alias("items"))
    steps = F.transform(F.array_sort(F.collect_list(F.struct("at", "items"))), lambda s: s["items"])
    histories = at_once.groupBy(who).agg(steps.alias("sequence")).select("sequence").persist()
    # A share of the histories that are left, a little lower so that rounding loses nothing.
    share = min(1.0, min_support * total * (1 - 1e-9) / max(1, histories.count()))
    span = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = span.findFrequentSequentialPatterns(histories)
    histories.unpersist()
    single = F.forall("sequence", lambda s: F.size(s) == 1) & (F.col("freq") / F.lit(total) >= min_support)
    return found.where(single).select(F.flatten("sequence").alias("items"), F.col("freq").alias("n"))
