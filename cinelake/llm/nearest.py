"""Exact search of the vectors with the highest inner products, by a pivot-distance index.

Vectors get one more component that gives all of them the same length; the
distance to a query then falls as the inner product grows, and the triangle
inequality holds.  The index keys every vector by its nearest pivot and its
distance to it and keeps them in this order.  A search goes through the rings
around the pivots from the nearest on, and stops where the distance to a pivot
alone shows that no vector beyond can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 64
SAMPLE = 2048  # vectors that pivots and first bounds are taken from; every vector is indexed and searched
RING = 256  # vectors
QUERIES = 2048  # that one pass over the index answers


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Rows of ``dims`` components; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the component that brings each to the squared length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, longest - (vectors**2).sum(axis=1)))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(0, squares))


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, folder: str, k: int, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner products: ``query_id``, ``rank``, ``key``, ``score``.

    Both tables have a ``key`` and an array of doubles; a vector is no result of
    the query with its own key.  Ties go to the smaller key.  Null vectors and
    those with null or non-finite components take no part.  Scores are exact
    for whole numbers below 2**53.  The index is written to the new ``folder``.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where(F.col("key").isNotNull() & ~F.coalesce(bad, F.lit(True)))

    rows = usable(vectors)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    dims, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    dims, longest = dims or 1, longest or 0.0
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).toArrow()
    known = _matrix(sample["vector"].combine_chunks(), dims)
    known_keys = sample["key"].to_numpy()
    pivots = _lifted(known[:PIVOTS] if len(known) else np.zeros((1, dims)), longest)
    kind = rows.schema["key"].dataType.simpleString()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_lifted(_matrix(batch["vector"], dims), longest), pivots)
            nearest = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest), pa.array(away[np.arange(len(away)), nearest])],
                names=["key", "vector", "pivot", "distance"],
            )

    order = ["pivot", "distance", "key"]
    index = rows.mapInArrow(keyed, f"key {kind}, vector array<double>, pivot long, distance double")
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)

    asked = usable(queries)
    blocks = asked.count() // QUERIES + 1
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toArrow()
        q, q_keys = _matrix(part["vector"].combine_chunks(), dims), part["key"].to_numpy()
        least = np.full(len(q), -np.inf)  # the k-th best score within the sample bounds the result from below
        if len(known) > k:
            scores = np.where(q_keys[:, None] == known_keys, -np.inf, q @ known.T)
            least = np.partition(scores, -k, axis=1)[:, -k]
        search = _searcher(q, q_keys, least, pivots, longest, k)
        hits = spark.read.parquet(folder).mapInArrow(search, f"query_id {kind}, key {kind}, score double")
        found = hits if found is None else found.unionAll(hits)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _searcher(q: np.ndarray, q_keys: np.ndarray, least: np.ndarray, pivots: np.ndarray, longest: float, k: int):
    to_pivots = _distances(np.column_stack([q, np.zeros(len(q))]), pivots)
    squares = (q**2).sum(axis=1) + longest
    slack = 1e-9 * (squares + 1)  # for rounding, so that nothing is left out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = least.copy()
        top = np.full((len(q), k), -np.inf)
        for batch in batches:
            if not len(q) or not len(batch):
                continue
            vectors, keys = _matrix(batch["vector"], q.shape[1]), batch["key"].to_numpy()
            pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            new_pivot = np.flatnonzero(np.diff(pivot)) + 1
            cuts = np.unique(np.concatenate([np.arange(0, len(keys), RING), new_pivot, [len(keys)]]))
            first, last = cuts[:-1], cuts[1:] - 1
            away = to_pivots[:, pivot[first]]
            low, high = np.minimum(distance[first], distance[last]), np.maximum(distance[first], distance[last])
            gap = np.maximum(0, np.maximum(away - high, low - away))
            most = (squares[:, None] - gap**2) / 2 + slack[:, None]  # no score in the ring is higher
            nearest_first = np.argsort(gap, axis=1, kind="stable")
            hits = []
            for ring_of in nearest_first.T:
                going = np.flatnonzero(most[np.arange(len(q)), ring_of] >= bound)
                if not len(going):
                    break
                for ring in np.unique(ring_of[going]):
                    who = going[ring_of[going] == ring]
                    at = slice(cuts[ring], cuts[ring + 1])
                    scores = np.where(q_keys[who, None] == keys[at], -np.inf, q[who] @ vectors[at].T)
                    top[who] = np.partition(np.hstack([top[who], scores]), -k, axis=1)[:, -k:]
                    bound[who] = np.maximum(bound[who], top[who].min(axis=1))
                    query, row = np.nonzero((scores >= bound[who, None]) & (scores > -np.inf))
                    hits.append((who[query], row + cuts[ring], scores[query, row]))
            if hits:
                query, row, score = map(np.concatenate, zip(*hits))
                order = np.lexsort((keys[row], -score, query))
                query, row, score = query[order], row[order], score[order]
                nth = np.arange(len(query)) - np.searchsorted(query, query)
                keep = (nth < k) & (score >= bound[query])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_keys[query[keep]]), pa.array(keys[row[keep]]), pa.array(score[keep])],
                    names=["query_id", "key", "score"],
                )

    return search
