"""Frequent itemsets and rules against brute force, and factor-model laws."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from cinelake.tables import GENRES
from cinelake.operators import mining

BASKETS = [[10, 20, 30], [10, 20], [10, 30], [10, 20, 40]]


def _brute_itemsets(baskets, min_support):
    need = math.ceil(min_support * len(baskets))
    items = sorted({i for b in baskets for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        for combo in combinations(items, k):
            f = sum(1 for b in baskets if set(combo) <= set(b))
            if f >= need:
                out[combo] = f
    return out


def test_itemsets_and_rules_known_answer(spark):
    df = spark.createDataFrame([(b,) for b in BASKETS], "items array<bigint>")
    sets, rules = mining.mine(df, "items", 0.3, 0.95)
    got = {tuple(r.items): r.freq for r in sets.collect()}
    assert got == {(10,): 4, (20,): 3, (30,): 2, (10, 20): 3, (10, 30): 2}
    got_rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in rules.collect()}
    assert got_rules == {((20,), 10): 1.0, ((30,), 10): 1.0}


def test_itemsets_match_brute_force(spark):
    rng = np.random.default_rng(7)
    baskets = [sorted(set(rng.choice(8, size=rng.integers(1, 6), replace=False).tolist())) for _ in range(60)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<int>")
    sets = mining.frequent_itemsets(df, "items", 0.2)
    got = {tuple(r.items): r.freq for r in sets.collect()}
    assert got == _brute_itemsets(baskets, 0.2)
    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in mining.association_rules(sets, 0.5).collect()}
    want = {}
    for s, f in got.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = f / got[x]
            if conf >= 0.5:
                want[(x, y)] = conf
    assert rules.keys() == want.keys()
    assert all(abs(rules[k] - want[k]) < 1e-12 for k in want)


def _ratings(spark):
    rng = np.random.default_rng(3)
    rows = []
    for u in range(1, 41):
        for m in rng.choice(30, size=12, replace=False):
            rows.append((u, int(m) + 1, int(1 + (u * 7 + int(m) * 3) % 5), 1_600_000_000))
    rows += [(None, 1, 3, 0), (1, None, 3, 0), (2, 2, None, 0)]
    return spark.createDataFrame(rows, "id_user bigint, id_movie bigint, rating int, time_stamp bigint")
