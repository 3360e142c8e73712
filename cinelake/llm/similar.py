"""Links between texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Every text gets a MinHash signature.  Texts that agree in a band of it meet
   in a bucket; the bands are chosen so that a pair at the threshold misses all
   of them about once in 100,000.
2. Buckets form candidate groups, either as they are or after a step that
   compares signatures piece by piece and drops a pair once the posterior
   probability that it reaches the threshold is below ``TOLERANCE``.
3. Within the groups all pairs are verified with their whole shingle sets.

Equal texts take part once.  No step lists pairs: tasks compare blocks of at
most ``BLOCK`` texts with each other and return, for each text, how many links
it has and a text of its local group.  Larger buckets and groups are cut into
blocks, and every two of these meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.encoding import slices
from cinelake.llm.phrases import WORD_BYTES
from cinelake.storage import discard, run_dir

SHINGLE = 5  # words
THRESHOLD = 0.8
STEPS = (32, 64, 96)  # signature values compared so far
TOLERANCE = 1e-6
BLOCK = 2048
MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 1 << 63, STEPS[-1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = np.random.default_rng(7).integers(0, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SLICE_BYTES = 250_000
OFFSETS = _random.integers(0, 1 << 63, STEPS[-1], dtype=np.uint64)


def identity(text: Column) -> Column:
    """What equal texts share; a null text is empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The 64-bit hashes of the words of every text, in order.

    A hash is the sum of the word's bytes, each times a factor for its place,
    which whole slices of texts compute at once.
    """
    for at, to in slices(texts, SLICE_BYTES):
        part = [(t or "").encode() for t in texts.slice(at, to - at).to_pylist()]
        data = np.frombuffer(b" ".join([b"", *part, b""]).translate(WORD_BYTES), np.uint8)
        inside = data != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        first = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum()), dtype=np.uint64) - np.repeat(first, sizes).astype(np.uint64)
        values = (data[inside] + np.uint64(1)) * (PLACES[place % np.uint64(len(PLACES))] + place)
        sums = np.add.reduceat(values, first) if len(first) else np.zeros(0, np.uint64)
        ends = np.cumsum([len(t) + 1 for t in part])
        yield from np.split((sums ^ (sums >> np.uint64(32))) * MIX, np.searchsorted(starts, ends[:-1] + 1))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of every text as ascending 64-bit hashes; one shingle for fewer than five words."""
    for hashes in word_hashes(texts):
        width = min(SHINGLE, len(hashes))
        joined = np.full(len(hashes) - width + 1 if width else 0, width, np.uint64)
        for i in range(width):
            joined = (joined ^ (joined >> np.uint64(29))) * MIX + hashes[i : i + len(joined)]
        yield np.unique(joined)


def signature(shingles: np.ndarray, length: int = STEPS[-1]) -> np.ndarray:
    """The first ``length`` MinHash values of a set that is not empty."""
    least = np.full(length, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None] * FACTORS[:length] + OFFSETS[:length]
        least = np.minimum(least, part.min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def least_matches(n: int) -> int:
    """How many of ``n`` equal values keep a pair: with a uniform prior the posterior is a binomial sum."""
    total = 0.0
    for m in range(n + 1):
        total += math.comb(n + 1, m) * THRESHOLD**m * (1 - THRESHOLD) ** (n + 1 - m)
        if total >= TOLERANCE:
            return m
    return n


LEAST = [least_matches(n) for n in STEPS]


def likely_links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of two blocks of signatures may still reach the threshold, as a matrix."""
    out = np.zeros((len(a), len(b)), bool)
    high = max(1, 2_000_000 // (len(b) * STEPS[0]))
    for at in range(0, len(a), high):
        part = a[at : at + high]
        i, j = np.nonzero((part[:, None, : STEPS[0]] == b[None, :, : STEPS[0]]).sum(axis=2) >= LEAST[0])
        for n, least in zip(STEPS[1:], LEAST[1:]):
            keep = np.concatenate(
                [(part[i[k : k + 65536], :n] == b[j[k : k + 65536], :n]).sum(axis=1) >= least for k in range(0, len(i), 65536)]
                or [np.zeros(0, bool)]
            )
            i, j = i[keep], j[keep]
        out[at + i, j] = True
    return out


def exact_links(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Which sets of two blocks have a Jaccard similarity of at least the threshold, as a matrix."""
    sizes_a, sizes_b = (np.array([len(s) for s in x], np.float64) for x in (a, b))
    values, column = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    often = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(often) - 1
    row = np.repeat(np.arange(len(a) + len(b)), np.concatenate([sizes_a, sizes_b]).astype(np.int64))
    row, column = row[often[column]], place[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, int(often.sum()), 4096):
        part = slice(*np.searchsorted(column, [at, at + 4096]))
        has = np.zeros((len(a) + len(b), 4096), np.float32)
        has[row[part], column[part] - at] = 1
        common += has[: len(a)] @ has[len(a) :].T
    return common >= THRESHOLD * (sizes_a[:, None] + sizes_b - common) - 1e-6


def local_groups(links: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix, the first row of its group."""
    group = np.full(len(links), -1)
    for first in range(len(links)):
        if group[first] < 0:
            new = np.array([first])
            while len(new):
                group[new] = first
                new = np.flatnonzero(links[new].any(axis=0) & (group < 0))
    return group


def compare_in_blocks(
    rows: DataFrame, group: str, links: Callable[[pa.Table, pa.Table], np.ndarray]
) -> DataFrame:
    """Compare all texts of every group: ``text_id``, ``root`` (of its local group) and ``links``.

    ``rows`` has the group, ``text_id``, ``copies`` and what ``links`` needs; it
    is read twice.  Texts without a link are left out.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = (
        rows.join(sizes, group)
        .withColumn("own", F.pmod(F.xxhash64("text_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("n", "other")
    )
    keys = [group, "low", "high"]

    def compare(block: pa.Table) -> pa.RecordBatch | None:
        if block["low"][0] == block["high"][0]:
            found = links(block, block)
            np.fill_diagonal(found, False)
        else:
            first = np.array(block["own"]) == block["low"][0].as_py()
            order = np.argsort(~first, kind="stable")
            block, n = block.take(pa.array(order)), int(first.sum())
            found = np.zeros((len(block), len(block)), bool)
            if 0 < n < len(block):
                found[:n, n:] = links(block.slice(0, n), block.slice(n))
                found |= found.T
        linked = np.flatnonzero(found.any(axis=1))
        if not len(linked):
            return None
        copies = np.array(block["copies"], np.int64)
        ids = block["text_id"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(linked)), ids.take(pa.array(local_groups(found)[linked])), pa.array(found[linked] @ copies)],
            names=["text_id", "root", "links"],
        )

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in consecutive(batches, keys):
            if len(block) > 1 and (out := compare(block)) is not None:
                yield out

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        compare_all, "text_id binary, root binary, links long"
    )


def consecutive(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal keys, also where they go on in the next batch."""
    open_parts: list[pa.Table] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        change = np.zeros(len(batch) - 1, bool)
        for key in keys:
            values = batch[key].to_numpy(zero_copy_only=False)
            change |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
        for at, to in zip(cuts[:-1], cuts[1:]):
            of = tuple(batch[key][at].as_py() for key in keys)
            if open_parts and of != last:
                yield pa.concat_tables(open_parts)
                open_parts = []
            open_parts.append(table.slice(at, to - at))
            last = of
    if open_parts:
        yield pa.concat_tables(open_parts)


def _signatures(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), -1)


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u8") for x in column.to_pylist()]


def write_sketches(texts: DataFrame, folder: str, bands: int, rows: int, length: int) -> DataFrame:
    """Write and read ``text_id``, ``copies``, ``bands`` and ``signature`` of every distinct value of ``text``.

    ``text_id`` is the text's :func:`identity`, ``copies`` the number of rows
    that have it.  A text without words is in no band.  A signature has
    ``length`` values, at least those of the bands.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, signatures = [], []
            for shingles in shingle_sets(batch["text"]):
                if not len(shingles):
                    hashes.append([])
                    signatures.append(b"")
                    continue
                values = signature(shingles, length)
                of = np.arange(bands, dtype=np.uint64)
                for part in values[: bands * rows].reshape(bands, rows).T:
                    of = (of ^ (of >> np.uint64(29))) * MIX + part
                hashes.append(of.view(np.int64))
                signatures.append(values.astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["text_id"], pa.array(hashes, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["text_id", "bands", "signature"],
            )

    sketched = texts.select(identity(F.col("text")).alias("text_id"), "text").mapInArrow(
        sketch, "text_id binary, bands array<long>, signature binary"
    )
    sketched.groupBy("text_id").agg(
        F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("signature").alias("signature")
    ).write.parquet(f"{folder}/sketches")
    return texts.sparkSession.read.parquet(f"{folder}/sketches")


def colliding(sketches: DataFrame) -> DataFrame:
    """Candidate groups, as edges ``a``, ``b``: all texts that meet in a bucket."""
    buckets = sketches.select("text_id", F.explode("bands").alias("bucket"))
    first = F.min("text_id").over(Window.partitionBy("bucket"))
    return buckets.select(F.col("text_id").alias("a"), first.alias("b")).where("a != b").distinct()


def probable(sketches: DataFrame) -> DataFrame:
    """Candidate groups, as edges ``a``, ``b``: texts that meet in a bucket and have a similar signature."""
    buckets = sketches.select("text_id", F.lit(1).alias("copies"), "signature", F.explode("bands").alias("bucket"))
    likely = compare_in_blocks(
        buckets, "bucket", lambda a, b: likely_links(_signatures(a["signature"]), _signatures(b["signature"]))
    )
    return likely.select(F.col("text_id").alias("a"), F.col("root").alias("b"))


def similar_texts(
    texts: DataFrame, bands: int, rows: int, candidates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``text_id``, ``group_id``, ``copies`` and ``links`` of every distinct value of the column ``text``.

    Texts with the same ``group_id`` are connected by links; ``links`` counts
    the rows with another text that a text is linked with.  Texts without words
    have no links.  ``candidates`` is :func:`colliding` or :func:`probable`.
    """
    spark, folder = texts.sparkSession, run_dir(texts.sparkSession, "similar")
    # Only probable() compares more values than those that choose the buckets.
    sketches = write_sketches(texts, folder, bands, rows, STEPS[-1] if candidates is probable else bands * rows)
    groups = connected_components(candidates(sketches))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.astype("<u8").tobytes() for s in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("text_id", "candidates", "copies")), pa.array(sets, pa.binary())],
                names=["text_id", "candidates", "copies", "shingles"],
            )

    wanted = groups.select(F.col("node").alias("text_id"), F.col("component").alias("candidates"))
    wanted = wanted.join(sketches.select("text_id", "copies"), "text_id")
    rows_with_id = texts.select(identity(F.col("text")).alias("text_id"), "text")
    rows_with_id.join(wanted, "text_id").dropDuplicates(["text_id"]).mapInArrow(
        hashed, "text_id binary, candidates binary, copies long, shingles binary"
    ).write.parquet(f"{folder}/candidates")
    verified = compare_in_blocks(
        spark.read.parquet(f"{folder}/candidates"), "candidates",
        lambda a, b: exact_links(_sets(a["shingles"]), _sets(b["shingles"])),
    )
    verified.write.parquet(f"{folder}/links")
    discard(spark, f"{folder}/candidates")
    verified = spark.read.parquet(f"{folder}/links")
    groups = connected_components(verified.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("text_id").agg(F.sum("links").alias("links"))
    return (
        sketches.select("text_id", "copies")
        .join(links, "text_id", "left")
        .join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select(
            "text_id", F.coalesce("component", "text_id").alias("group_id"), "copies",
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )
