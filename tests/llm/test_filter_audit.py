"""What filters remove in every order, against applying them one after another.  All texts are made up."""

from __future__ import annotations

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cinelake.llm import filter_audit, jobs

TEXTS = [
    None, "", " \x0b\x0c ", "short", "word " * 60, " ".join(f"w{i}" for i in range(60)), " ".join(f"W{i}" for i in range(60)),
    " ".join(f"w{i}" for i in range(60)) + " a|b", "word " * 60, "word " * 60, "ÉTÉ " * 5, "w x " * 55, "A" + "b" * 19, "A" + "b" * 18,
    " ".join(f"long{i}" for i in range(40_000)), "$",
]


def fails(i: int, texts: list) -> str:
    text = texts[i] or ""
    words = text.translate(dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ")
    words = [w for w in words if w]
    failed = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
    failed += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text)) + "D" * any(c in "#$%&*|" for c in text)
    return failed + "E" * (text in [t or "" for t in texts[:i]])


def test_five_filters_in_all_orders(spark, tmp_dir):
    texts = TEXTS + [t for t in TEXTS if t and len(t) < 400] * 2
    parts = [("a", "b", None, "")[i % 4] if i % 3 else "a" for i in range(len(texts))]
    docs = [(i, t, p) for i, (t, p) in enumerate(zip(texts, parts))]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 2)}
    spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(3).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in jobs.filter_interactions(spark, tmp_dir).collect()}
    assert len(found) == 3 * 120 * 5
    failed = [fails(i, texts) for i in range(len(texts))]
    shapley = dict.fromkeys(((p, f) for p in ("a", "b", "") for f in "ABCDE"), 0)
    for order in map("".join, permutations("ABCDE")):
        for part in ("a", "b", ""):
            left = [i for i in range(len(texts)) if (parts[i] or "") == part]
            every = list(left)
            for step, f in enumerate(order, start=1):
                gone = [i for i in left if f in failed[i]]
                redundant = sum(f in failed[i] for i in every) - len(gone)
                left = [i for i in left if i not in gone]
                row = found[part, order, step]
                assert (row["kept"], row["removed"], row["redundant"]) == (len(left), len(gone), redundant)
                assert row["unique_fails"] == sum(failed[i] == f for i in every)
                assert [row["good_lost"], row["toxic_lost"]] == [sum(labels.get(i, (0, 0))[k] for i in gone) for k in (0, 1)]
                shapley[part, f] += len(gone)
    assert all(r["shapley"] == shapley[p, order[step - 1]] for (p, order, step), r in found.items())


def test_edges(spark):
    rows = spark.createDataFrame([(None, True), ("x", None), ("x", True), ("x", True)], "part string, bad boolean")
    found = filter_audit.filter_audit(rows, {"Z": F.col("bad")}, F.col("part")).collect()
    assert {(r["part"], r["kept"], r["removed"], r["unique_fails"]) for r in found} == {(None, 0, 1, 1), ("x", 1, 2, 2)}
    assert filter_audit.filter_audit(rows.where("false"), {"Z": F.col("bad")}, F.col("part")).count() == 0
    with pytest.raises(ValueError):
        filter_audit.filter_audit(rows, {}, F.col("part"))
    keys = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (2, "a"), (2, None)], "key int, digest string")
    copies = filter_audit.later_copies(keys.where("digest is not null"), "key", "digest").collect()
    assert sorted((str(r["key"]), r["is_copy"]) for r in copies) == [("1", False), ("1", False), ("2", True), ("None", False)]
