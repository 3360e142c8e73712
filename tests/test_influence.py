"""Influence against a direct solution of its equations.  All accounts and posts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinelake import storage
from cinelake.operators import influence


def solve(accounts, links):
    at = {a: i for i, a in enumerate(accounts)}
    n = len(accounts)
    passed = np.zeros((n, n))
    for a, b in {(a, b) for a, b in links if a != b}:
        passed[at[b], at[a]] = 1
    out = passed.sum(axis=0)
    passed[:, out == 0] = 1
    passed /= passed.sum(axis=0)
    return dict(zip(accounts, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def chain_and_hub():
    # A long chain into a hub that answers, pairs that only know each other, and some who link to nobody.
    links = [(f"c{i}", f"c{i + 1}") for i in range(30)] + [("c30", "hub"), ("hub", "c0"), ("hub", "hub")]
    links += [(f"f{i}", "hub") for i in range(60)] + [(f"p{i}", f"p{i ^ 1}") for i in range(20)] + [("c0", "quiet")] * 3
    return links


def random_links():
    rng = random.Random(4)
    return [(f"a{rng.randrange(200)}", f"a{int(200 * rng.random() ** 3)}") for _ in range(500)]


@pytest.mark.parametrize("links", [chain_and_hub(), random_links(), [("a", "b")], [("a", "a")]], ids=["chain", "random", "one", "none"])
def test_influence_is_close_to_the_solution(spark, links):
    accounts = sorted({x for pair in links for x in pair} | {"alone"})
    found = influence.influence(spark.createDataFrame([(a,) for a in accounts], "account string"), spark.createDataFrame(links, "source string, target string"))
    got = {r["account"]: r["influence"] for r in found.collect()}
    want = solve(accounts, links)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[a] / want[a] - 1) for a in accounts) < 0.001


def test_only_own_intermediate_folders_are_removed(spark, tmp_dir):
    own = storage.run_dir(spark, "test")
    for folder in (tmp_dir, own, f"{own}/../x", storage.shared_dir(spark)):
        with pytest.raises(ValueError):
            storage.discard(spark, folder)
    spark.range(1).write.parquet(f"{own}/a")
    storage.discard(spark, f"{own}/a")
    assert not storage.path_exists(spark, f"{own}/a")
