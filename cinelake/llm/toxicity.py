"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary texts.

The models predict the letters of words from the letters before them, so an
insult is known in every inflected form.  What is rare in the labelled texts
falls back, in both models alike, on counts from the whole corpus: in how many
different surroundings a letter sequence occurs.  A word's evidence is the
difference of its log-likelihoods under the two models.  A text is judged by
its evidence for each word, on average and in its most toxic passage, since a
few insults make a long text toxic.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.encoding import slices
from cinelake.llm.phrases import words
from cinelake.storage import run_dir

LABELLED = 4000  # texts of each class, at most, that the models learn from
ORDER = 5  # letters, the predicted one included
DISCOUNT = 1.5
PASSAGES = (1, 8)  # words
REMEMBERED = 200_000  # words or letter sequences that a task keeps


def grams(word: bytes) -> list[str]:
    """Each letter of a word, and its end, with up to four letters before it; ``^`` stands before the first."""
    text = f"^{word.decode(errors='replace')}$"
    return [text[max(0, i - ORDER + 1) : i + 1] for i in range(1, len(text))]


class Model(NamedTuple):
    """Log-likelihood ratios by letter sequence, and by context for letters that neither class has there."""

    ratios: dict[str, float]
    contexts: dict[str, float]
    weights: tuple[float, ...]

    def evidence(self, word: bytes) -> float:
        """How much likelier a word is in toxic texts, as a logarithm."""
        ratios, contexts = self.ratios, self.contexts
        return sum(ratios[g] if g in ratios else contexts.get(g[:-1], 0.0) for g in grams(word))


def kneser_ney_ratios(counts: dict[str, tuple[int, int]], shared: dict[str, int], around: dict[str, int]) -> Model:
    """The two models, as ratios, from each sequence's counts in ordinary and toxic texts and the shared counts.

    ``around`` has the sum of the shared counts of all sequences that go on from a context.
    """
    seen = defaultdict(lambda: [0.0, 0.0])
    kept = defaultdict(lambda: [0.0, 0.0])  # what the discount leaves to the shared counts
    for gram, of in counts.items():
        for c in (0, 1):
            seen[gram[:-1]][c] += of[c]
            kept[gram[:-1]][c] += min(of[c], DISCOUNT)
    contexts = {
        h: math.log((kept[h][1] / n[1] if n[1] else 1.0) / (kept[h][0] / n[0] if n[0] else 1.0)) for h, n in seen.items()
    }
    ratios = {}
    for gram, of in counts.items():
        h, low = gram[:-1], gram[1:]
        back = max(shared.get(low, 0), 0.5) / max(around.get(low[:-1], 0), 1)
        p = [
            (max(of[c] - DISCOUNT, 0) + kept[h][c] * back) / seen[h][c] if seen[h][c] else back for c in (0, 1)
        ]
        ratios[gram] = math.log(p[1] / p[0])
    return Model(ratios, contexts, ())


def _features(model: Model, texts: pa.Array, known: dict[bytes, float]) -> Iterator[list[float]]:
    """For every text, the mean evidence of its words and the highest mean of a passage of each length."""
    for at, to in slices(texts):
        for text in texts.slice(at, to - at):
            of = words(text.as_py())
            if len(known) > REMEMBERED:
                known.clear()
            known.update((w, model.evidence(w)) for w in set(of) if w not in known)
            sums = np.cumsum([0.0, *map(known.__getitem__, of)])
            tops = [(sums[n:] - sums[:-n]).max() / n if len(of) >= n else sums[-1] / n for n in PASSAGES]
            yield [1.0, sums[-1] / max(1, len(of)), *tops]


def _fit_weights(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a small penalty on all but the constant."""
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-6 * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty @ w)
        w = w + step * min(1, 5 / max(1e-9, np.abs(step).max()))
    return tuple(w.tolist())


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn from labelled texts, ``LABELLED`` of each class at most, and from the shared counts of all ``docs``.

    The labelled texts are chosen by a hash of their keys.  The weights of the
    score come from a quarter of them, judged by models of the other three; the
    final models then count them all.  Without texts
    of both classes every score is the share of toxic labels, or 0.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    chosen = None
    for value in (0, 1):
        of = labels.where(F.col(label) == value).select(F.col(key).alias("key"), F.lit(value).alias("label"))
        of = of.orderBy(F.xxhash64("key"), "key").limit(LABELLED)
        chosen = of if chosen is None else chosen.unionAll(of)
    folder = run_dir(spark, "labelled")
    part = F.pmod(F.xxhash64("key", F.lit("part")), F.lit(4))
    rows.join(F.broadcast(chosen), "key").select("text", "label", part.alias("part")).write.parquet(folder)
    labelled = spark.read.parquet(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for value, label in zip(batch["text"], batch["label"].to_pylist()):
                counts[label].update({g for w in set(words(value.as_py())) for g in grams(w)})
        for label, of in counts.items():
            yield pa.RecordBatch.from_pydict({"gram": list(of), "label": [label] * len(of), "n": list(of.values())},
                schema=pa.schema([("gram", pa.string()), ("label", pa.int64()), ("n", pa.int64())]))

    def counts_of(texts: DataFrame) -> dict[str, tuple[int, int]]:
        found = texts.mapInArrow(count, "gram string, label long, n long").groupBy("gram").pivot("label", [0, 1])
        table = found.agg(F.sum("n")).fillna(0).toArrow()
        return dict(zip(table["gram"].to_pylist(), zip(table["0"].to_pylist(), table["1"].to_pylist())))

    every = counts_of(labelled)
    shared, around = _shared_counts(rows, {g[1:] for g in every})
    final = kneser_ney_ratios(every, shared, around)
    model = kneser_ney_ratios(counts_of(labelled.where("part > 0")), shared, around)
    held = labelled.where("part = 0").select("text", "label").toArrow().combine_chunks()
    y = np.array(held["label"].to_pylist(), dtype=float)
    if not len(y) or y.min() == y.max():
        share = float(y.mean()) if len(y) else 0.0
        return final._replace(weights=(30.0 * (2 * share - 1), 0.0) + (0.0,) * len(PASSAGES))
    x = np.array(list(_features(model, pa.concat_arrays(held["text"].chunks), {})))
    return final._replace(weights=_fit_weights(x, y))


def _shared_counts(rows: DataFrame, wanted: set[str]) -> tuple[dict[str, int], dict[str, int]]:
    """For each wanted letter sequence, after how many different letters it stands in the whole corpus.

    The second result has, for the context of each, the sum over all sequences
    of the corpus that go on from it, wanted or not.
    """

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[str] = set()
        seen: set[bytes] = set()
        for batch in batches:
            for text in batch["text"]:
                new = set(words(text.as_py())) - seen
                found = {g for w in new for g in grams(w)} - told
                if len(seen) > REMEMBERED:
                    seen.clear()
                if len(told) > REMEMBERED:
                    told.clear()
                seen |= new
                told |= found
                if found:
                    yield pa.RecordBatch.from_pydict({"gram": list(found)})

    found = rows.select("text").mapInArrow(sequences, "gram string").distinct()
    counted = found.groupBy(F.expr("substring(gram, 2)").alias("name")).count()
    folder = run_dir(rows.sparkSession, "sequences")
    counted.write.parquet(folder)
    counted = rows.sparkSession.read.parquet(folder)
    context = F.expr("substring(name, 1, length(name) - 1)").alias("name")
    sums = counted.groupBy(context).agg(F.sum("count").alias("count"))

    def needed(counts: DataFrame, names: set[str]) -> dict[str, int]:
        """The counts of some names, which the labelled texts bound."""
        keys = rows.sparkSession.createDataFrame(pa.table({"name": pa.array(sorted(names), pa.string())}))
        table = counts.join(keys, "name").toArrow()
        return dict(zip(table["name"].to_pylist(), table["count"].to_pylist()))

    return needed(counted, wanted), needed(sums, {g[:-1] for g in wanted})


def toxicity(text: Column, model: Model) -> Column:
    """The score, from 0 to 1, of a column of whole texts; null and empty texts have no evidence."""
    shared = SparkSession.active().sparkContext.broadcast(tuple(model))  # bounded by the labelled texts

    @F.arrow_udf("double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, known = Model(*shared.value), {}
        for texts in batches:
            features = np.array(list(_features(own, texts, known))).reshape(-1, len(own.weights))
            yield pa.array(1 / (1 + np.exp(-np.clip(features @ np.array(own.weights), -30, 30))))

    return judge(text)
