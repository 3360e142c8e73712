"""Exact and near phrase search with a distributed positional inverted index.

The index is a table of segments.  A segment covers a few megabytes of whole
documents and holds, for every word in them, the ascending positions of the
word.  A phrase is looked up in every segment from its rarest word on: the
positions of each further word, less its offset in the phrase, are intersected
with what is left, so most phrases end after one or two short lists.

Words are runs of characters other than ASCII signs and white space, with A-Z
in lower case.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.encoding import slices

ITEM_BYTES = 8_000_000  # of phrase texts that one pass over the index looks for
# Bytes of a word: 0-9, a-z and all of characters beyond ASCII; A-Z count in lower case, the rest is a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """The words of a text, in order; none for a null text."""
    return (text or "").encode().translate(WORD_BYTES).split()


def write_index(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the index of all whole texts to the new ``folder``, which all executors share."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in slices(batch["text"]):
                found, sizes = [], []
                for text in batch["text"].slice(at, to - at):
                    of = words(text.as_py())
                    found += of
                    sizes.append(len(of))
                coded = pa.array(found, pa.binary()).dictionary_encode()
                codes = coded.indices.to_numpy()
                order = np.argsort(codes, kind="stable").astype("<i4")
                ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary))).astype("<i4")
                yield pa.RecordBatch.from_pydict({
                    "segment": [uuid.uuid4().hex],
                    "keys": pa.array([batch["key"].slice(at, to - at).to_pylist()], pa.list_(batch["key"].type)),
                    "n_words": pa.array([sizes], pa.list_(pa.int32())),
                    "terms": [b" ".join(coded.dictionary.to_pylist())],
                    "ends": [ends.tobytes()],
                    "positions": [order.tobytes()],
                })

    rows.mapInArrow(
        segments,
        f"segment string, keys array<{kind}>, n_words array<int>, terms binary, ends binary, positions binary",
    ).write.parquet(folder)


def indexed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of an index: ``segment`` and ``doc``, which name one together, ``key`` and ``n_words``."""
    docs = spark.read.parquet(folder).select("segment", F.posexplode(F.arrays_zip("keys", "n_words")).alias("doc", "of"))
    return docs.select("segment", "doc", F.col("of.keys").alias("key"), F.col("of.n_words").cast("long").alias("n_words"))


class Phrases(NamedTuple):
    """Distinct windows of the items, by length, and the items of each."""

    windows: dict[tuple[bytes, ...], list[int]]
    items: list


def windows_of(items: list[tuple[object, str | None]], width: int) -> Phrases:
    """Every ``width`` consecutive words of an item; all its words where it has fewer."""
    found: dict[tuple[bytes, ...], list[int]] = defaultdict(list)
    for i, (_, text) in enumerate(items):
        of = words(text)
        for window in {tuple(of[j : j + width]) for j in range(max(1, len(of) - width + 1))} - {()}:
            found[window].append(i)
    return Phrases(dict(found), [key for key, _ in items])


def occurrences(window: tuple[bytes, ...], lists: dict[bytes, np.ndarray], slop: int) -> np.ndarray:
    """Where a window starts: every word within ``slop`` of its place, seen from the rarest word."""
    if not all(w in lists for w in window):
        return np.empty(0, np.int64)
    rarest, *others = sorted(range(len(window)), key=lambda i: len(lists[window[i]]))
    starts = lists[window[rarest]] - rarest
    for i in others:
        if not len(starts):
            break
        of = lists[window[i]]
        first = np.searchsorted(of, starts + (i - slop), "left")
        starts = starts[(first < len(of)) & (of[np.minimum(first, len(of) - 1)] <= starts + (i + slop))]
    return starts


def _runs(starts: np.ndarray, width: np.ndarray) -> Iterator[tuple[int, int]]:
    """Overlapping or touching spans as one."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate((starts + width)[order])
    cuts = np.flatnonzero(np.append(True, starts[1:] > stops[:-1]))
    yield from zip(starts[cuts].tolist(), stops[np.append(cuts[1:], len(starts)) - 1].tolist())


def find_phrases(
    spark: SparkSession, folder: str, items: DataFrame, item: str = "item_id", text: str = "text",
    width: int = 10, slop: int = 0,
) -> DataFrame:
    """Where windows of ``width`` consecutive words of the items occur in the documents of an index.

    Returns ``segment``, ``doc``, ``key``, ``item``, ``start`` and ``stop``,
    which count words; an item's windows that overlap or touch are one row.
    With ``slop`` each word of a window may stand that far from its place.
    Items without words are never found.  The items are looked for in blocks of
    bounded size, so there may be any number of them.
    """
    rows = items.select(F.col(item).alias("item"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // ITEM_BYTES) + 1
    kinds = spark.read.parquet(folder).schema["keys"].dataType.elementType, rows.schema["item"].dataType
    schema = "segment string, doc int, key {}, item {}, start long, stop long".format(*(k.simpleString() for k in kinds))
    found = None
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = windows_of([(r["item"], r["text"]) for r in part], width)
        hits = spark.read.parquet(folder).mapInArrow(_searcher(phrases, slop, arrow_schema(schema)), schema)
        found = hits if found is None else found.unionAll(hits)
    return found


def _searcher(phrases: Phrases, slop: int, schema: pa.Schema):
    vocabulary = {w for window in phrases.windows for w in window}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch[name][at] for name in batch.schema.names}
                ends = np.frombuffer(row["ends"].as_py(), "<i4")
                positions = np.frombuffer(row["positions"].as_buffer(), "<i4")
                sizes = np.array(row["n_words"].as_py(), np.int64)
                borders = np.append(0, np.cumsum(sizes))
                lists = {
                    term: positions[ends[i - 1] if i else 0 : ends[i]].astype(np.int64)
                    for i, term in enumerate(row["terms"].as_py().split(b" "))
                    if term in vocabulary
                }
                spans = defaultdict(list)  # (document, item) -> starts and widths
                for window, of_items in phrases.windows.items():
                    starts = occurrences(window, lists, slop)
                    docs = np.searchsorted(borders, np.maximum(starts, 0), "right") - 1
                    inside = (starts >= 0) & (starts + len(window) <= borders[np.minimum(docs + 1, len(sizes))])
                    for doc, start in zip(docs[inside].tolist(), (starts - borders[docs])[inside].tolist()):
                        for i in of_items:
                            spans[doc, i].append((start, len(window)))
                out = defaultdict(list)
                for (doc, i), of in spans.items():
                    for start, stop in _runs(*np.array(of, np.int64).T):
                        values = (row["segment"].as_py(), doc, row["keys"][doc].as_py(), phrases.items[i], start, stop)
                        for name, value in zip(("segment", "doc", "key", "item", "start", "stop"), values):
                            out[name].append(value)
                if out:
                    yield pa.RecordBatch.from_pydict(dict(out), schema=schema)

    return search


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a schema given as text."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))
