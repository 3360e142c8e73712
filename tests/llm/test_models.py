"""Vector search against all products, toxicity on held-out labels, and the pipeline's stages on made-up documents."""

from __future__ import annotations

import math
import os
import random

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from cinelake.llm import jobs, nearest, toxicity
from cinelake.storage import run_dir
from cinelake.tables import load


def test_search_returns_the_highest_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SAMPLE", 40)
    monkeypatch.setattr(nearest, "PIVOTS", 8)
    monkeypatch.setattr(nearest, "RING", 7)
    monkeypatch.setattr(nearest, "QUERIES", 20)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (600, 6)).astype(float)  # small numbers give many ties
    vectors[100:200] = vectors[7]
    odd = [(9001, None), (9002, [1.0, None, 2.0]), (9003, [math.nan] * 6), (9004, [math.inf] * 6), (None, [9.0] * 6)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, vector array<double>")
    found = nearest.top_inner_products(rows, rows.where("vec_id % 10 = 0"), run_dir(spark, "test-pivots"), k=5).collect()
    got = {(r["query_id"], r["rank"]): (r["key"], r["score"]) for r in found}
    want = {}
    for q in range(0, 600, 10):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, n + 1): (i, scores[i]) for n, i in enumerate(best)}
    assert got == want
    none = rows.where("false")
    assert nearest.top_inner_products(none, none, run_dir(spark, "test-pivots"), k=5).count() == 0


def test_toxicity_ranks_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = jobs.toxicity_scores(spark, folder).join(load(spark, folder, "labels"), "doc_id").where("held_out and toxic is not null")
    rows = scored.select("score", "predicted", "toxic").toPandas()
    toxic, clean = rows[rows["toxic"] == 1], rows[rows["toxic"] == 0]
    better = (toxic["score"].values[:, None] > clean["score"].values).mean()
    assert better > 0.88
    assert clean["predicted"].mean() < 0.02
    assert toxic["predicted"].mean() > 0.5


def test_shared_counts_cover_the_whole_corpus(spark):
    texts = ["abcde abcdx", "zbcde ybcdf é", None, "bcdq abcdq"]
    sequences = {g for t in texts for w in (t or "").split() for g in toxicity.grams(w.encode())}
    lows = [g[1:] for g in sequences]
    shared, around = toxicity._shared_counts(spark.createDataFrame([(t,) for t in texts], "text string"), {"bcde", "b", "none"})
    assert shared == {g: lows.count(g) for g in ("bcde", "b")}
    assert around == {h: sum(g[:-1] == h for g in lows) for h in ("bcd", "")}


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (9, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert all(0 <= r[0] < 0.5 for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect())
    assert toxicity.fit(docs.where("false"), labels).weights[0] < 0


def test_stages_keep_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rng = random.Random(6)
    text = lambda n=60: " ".join(f"k{rng.randrange(10**6)}" for _ in range(n))
    copied, leaked = text(), load(spark, folder, "benchmark").where("length(text) > 200").first()["text"]
    clean = [text() for _ in range(4)]
    rows = [
        (1, copied), (2, copied), (2, copied), (3, copied + " more"), (None, copied), (4, clean[0]), (5, f"{clean[1]} {leaked}"),
        (5, clean[1]), (None, clean[2]), (None, clean[3]), (6, None), (7, ""), (8, "write to ann@mail.example"),
    ]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, row_id int, doc int")
    stages = dict(corpus_pipeline.STAGES)
    kept = sorted((r["doc_id"] or 0, r["text"] or "") for r in stages["near copies"](spark, docs, folder).collect())
    want = {r for r in rows if r[1] != copied and r[0] not in (3, 7)} | {(1, copied)}
    assert kept == sorted((i or 0, t or "") for i, t in want)
    kept = stages["benchmark decontamination"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) - 1 and kept.where(F.contains("text", F.lit(leaked))).count() == 0
    kept = stages["personal data"](spark, docs, folder)
    assert kept.count() == len(rows) and kept.where("doc_id = 8").first()["text"] == "write to <EMAIL>"
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0


def test_pipeline_packs_what_it_keeps(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    pieces = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert pieces.where(f"n > {jobs.SEQUENCE_TOKENS}").count() == 0
    assert 0 < packed.select("doc_id").distinct().count() < load(spark, folder, "documents").count()
