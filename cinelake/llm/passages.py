"""Long passages that documents share: equal runs of words anywhere in them, and nearly repeated lines.

Equal runs are found in two steps.  Of every text, the half-length runs whose
hash is the least around them are noted; any two texts with a long run in
common have noted the same half of it.  Only around halves that several
documents have are all long runs then compared, by a 64-bit hash.  No step
compares documents in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.phrases import WORD_BYTES, words
from cinelake.llm.similar import MIX, colliding, identity, similar_texts, word_hashes
from cinelake.storage import discard, released_shuffles, run_dir, small_batches

LEAST_WORDS = 50
BANDS, ROWS = 12, 2  # a pair at the threshold misses all bands with a probability of (1 - 0.8**2)**12, or 5 in a million


def paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``key``, ``text_hash``, ``paragraph``, ``start``, ``stop`` and ``text`` of every line with at least ``least_words`` words.

    Lines are counted from 0, the short ones too; positions count characters.
    ``text_hash`` is that of the whole text.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, numbers, starts, lines = [], [], [], []
            for i, text in enumerate(batch["text"]):
                at = 0
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    if len(line) >= 2 * least_words - 1 and len(words(line)) >= least_words:
                        of.append(i)
                        numbers.append(number)
                        starts.append(at)
                        lines.append(line)
                    at += len(line) + 1
            stops = [at + len(line) for at, line in zip(starts, lines)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c].take(pa.array(of, pa.int64())) for c in ("key", "text_hash")), pa.array(numbers, pa.int32()),
                    pa.array(starts, pa.int64()), pa.array(stops, pa.int64()), pa.array(lines, pa.string()),
                ],
                names=["key", "text_hash", "paragraph", "start", "stop", "text"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, text_hash long, paragraph int, start long, stop long, text string")


def similar_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Every line of ``least_words`` words that another document has too, or with a similarity of 0.8 or more of its shingles.

    Returns the columns of :func:`shared_passages`; the line to keep is the
    first by key, then by its number.
    """
    found = paragraphs(docs, key, text, least_words)
    groups = similar_texts(found.select("text"), BANDS, ROWS, colliding).where("copies > 1 or links > 0").select("text_id", "group_id")
    members = found.where("key is not null").withColumn("text_id", identity(F.col("text"))).drop("text")
    members = members.join(groups, "text_id")
    # One row for each document of a passage first, so that a passage that is everywhere is counted in parts.
    of_docs = members.groupBy("group_id", "key").agg(F.min("paragraph").alias("paragraph"))
    passages = of_docs.groupBy("group_id").agg(
        F.count("*").alias("n_documents"), F.min(F.struct("key", "paragraph")).alias("kept")
    )
    kept = (F.col("key") == F.col("kept.key")) & (F.col("paragraph") == F.col("kept.paragraph"))
    return members.join(passages.where("n_documents > 1"), "group_id").select(
        "key", "paragraph", "start", "stop", F.hex("group_id").alias("passage_id"), "n_documents", kept.alias("first"), "text_hash"
    )


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, put together from runs of 1, 2, 4 and so on."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    joined, size, part, step = np.zeros(len(hashes) + 1, np.uint64), 0, hashes, 1
    while step <= width:
        if width & step:
            n = len(hashes) - size - step + 1
            joined = (joined[:n] ^ (joined[:n] >> np.uint64(29))) * MIX + part[size : size + n]
            size += step
        part = (part[:-step] ^ (part[:-step] >> np.uint64(29))) * MIX + part[step:]
        step *= 2
    return joined


def _sliding(of: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = of(values[:-step], values[step:])
        size += step
    return values


def anchors(halves: np.ndarray, width: int) -> np.ndarray:
    """The distinct values that are the least of some ``width`` consecutive ones."""
    if len(halves) < width:
        return halves[:0]
    edge = np.zeros(width - 1, np.uint64)
    least = np.concatenate([edge, _sliding(np.minimum, halves, width), edge])
    return np.unique(halves[_sliding(np.maximum, least, width) == halves])


def word_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where every word starts and stops, in characters, and the number of its line."""
    raw = text.encode()
    inside = np.frombuffer(raw.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    values = np.frombuffer(raw, np.uint8)
    characters = np.cumsum((values & 0xC0) != 0x80)
    return characters[starts] - 1, characters[stops - 1], np.cumsum(values == 10)[starts]


def shared_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Every run of ``least_words`` words or more that another document has too, wherever lines break.

    Returns the columns of :func:`shared_passages`.  What runs have in common
    belongs to the document with the smallest key; where that changes, a new
    row starts, which overlaps the one before.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "runs")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    kind = rows.schema["key"].dataType.simpleString()
    half = (least_words + 1) // 2

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(run_hashes(h, half), least_words - half + 1).view(np.int64) for h in word_hashes(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["text_hash"], pa.array(found, pa.list_(pa.int64()))], names=["key", "text_hash", "anchors"]
            )

    noted = rows.mapInArrow(note, f"key {kind}, text_hash long, anchors array<long>").where("size(anchors) > 0")
    noted.groupBy("text_hash").agg(
        F.min("key").alias("low"), F.max("key").alias("high"), F.first("anchors").alias("anchors")
    ).write.parquet(f"{folder}/anchors")
    noted = spark.read.parquet(f"{folder}/anchors").withColumn("anchor", F.explode("anchors")).drop("anchors")
    common = noted.groupBy("anchor").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least != most")
    wanted = noted.join(common.select("anchor"), "anchor").groupBy("text_hash", "low", "high")
    wanted = wanted.agg(F.collect_set("anchor").alias("anchors"))
    # Numbers in the order of the smallest keys take less room than the keys where there is a row for every run.
    in_order = wanted.repartitionByRange("low", "text_hash").sortWithinPartitions("low", "text_hash")
    in_order.withColumn("text_no", F.monotonically_increasing_id()).write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    # Equal texts are read once, from the document with the smallest key.  Most texts are not wanted and stay where they are.
    one = rows.withColumnRenamed("key", "low").join(wanted.select("text_hash", "low"), ["text_hash", "low"], "left_semi")
    one.dropDuplicates(["text_hash"]).join(wanted, ["text_hash", "low"]).select(
        "text_no", "text", "anchors", F.xxhash64("low").alias("a"), F.xxhash64("high").alias("b")
    ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, hashes in enumerate(word_hashes(batch["text"])):
                near = np.isin(run_hashes(hashes, half), np.array(batch["anchors"][i].as_py(), np.int64).view(np.uint64))
                # A run is compared if one of the halves in it is common.
                at = np.flatnonzero(_sliding(np.maximum, near, least_words - half + 1))
                same = (batch[c].take(pa.array(np.full(len(at), i))) for c in ("text_no", "a", "b"))
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(at.astype(np.int32)), pa.array(run_hashes(hashes, least_words)[at].view(np.int64))],
                    names=["text_no", "a", "b", "place", "run_hash"],
                )

    texts.mapInArrow(compare, "text_no long, a long, b long, place int, run_hash long").write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    # Two documents have a run if the hashes of their keys differ.
    shared = compared.groupBy("run_hash").agg(
        F.min("text_no").alias("owner"), F.min(F.least("a", "b")).alias("a"), F.max(F.greatest("a", "b")).alias("b")
    ).where("a != b").select("run_hash", "owner")
    compared.select("text_no", "place", "run_hash").join(shared, "run_hash").write.parquet(f"{folder}/shared")
    discard(spark, f"{folder}/compared")
    found = spark.read.parquet(f"{folder}/shared")

    # Runs of consecutive places with one owner are a span; only its ends are kept.
    places = Window.partitionBy("text_no", "owner").orderBy("place")
    opens = F.coalesce(F.col("place") - F.lag("place").over(places) > 1, F.lit(True))
    closes = F.coalesce(F.lead("place").over(places) - F.col("place") > 1, F.lit(True))
    ends = found.withColumns({"opens": opens, "closes": closes}).where("opens or closes")
    ends = ends.withColumn("nth", F.sum(F.col("opens").cast("int")).over(places))
    span = F.unhex(F.md5(F.concat_ws(":", "text_no", "owner", "nth"))).alias("run")
    ends.groupBy("text_no", "owner", "nth").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.collect_set("run_hash").alias("run_hashes")
    ).select("*", span).write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")
    # A span belongs together with those of its owner that have the same run at an end.
    held = spans.select(F.col("run").alias("a"), F.explode("run_hashes").alias("run_hash"))
    places = found.where("text_no = owner").join(held.select("run_hash").distinct(), "run_hash").alias("p")
    own = spans.where("text_no = owner").select("text_no", "first", "last", F.col("run").alias("b"))
    owned = places.join(own, "text_no").where("place between first and last").select("run_hash", "b")
    groups = connected_components(held.join(owned, "run_hash").select("a", "b").distinct())

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, of in enumerate(batch["spans"].to_pylist()):
                starts, stops, lines = word_places(batch["text"][i].as_py())
                first = np.array([s["first"] for s in of])
                last = np.array([s["last"] for s in of]) + least_words - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s["run"] for s in of], pa.binary()), pa.array(lines[first].astype(np.int32)), pa.array(starts[first]), pa.array(stops[last])],
                    names=["run", "paragraph", "start", "stop"],
                )

    listed = spans.groupBy("text_no").agg(F.collect_list(F.struct("first", "last", "run")).alias("spans"))
    located = texts.select("text_no", "text").join(listed, "text_no").mapInArrow(
        locate, "run binary, paragraph int, start long, stop long"
    )
    of_text = wanted.select("text_no", "text_hash", "low")
    rest = spans.select("text_no", "owner", "run").join(located, "run").join(groups.withColumnRenamed("node", "run"), "run").join(of_text, "text_no")
    members = rows.select("key", "text_hash").join(rest, "text_hash")
    counts = members.groupBy("component", "key").agg(F.lit(1)).groupBy("component").agg(F.count("*").alias("n_documents"))
    return members.join(counts, "component").select(
        "key", "paragraph", "start", "stop", F.hex("component").alias("passage_id"), "n_documents",
        ((F.col("text_no") == F.col("owner")) & (F.col("key") == F.col("low"))).alias("first"), "text_hash",
    )


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Every passage of ``least_words`` words or more that documents share.

    These are equal runs of words anywhere in the texts, and whole lines with a
    similarity of 0.8 or more of their shingles.  Returns ``key``,
    ``paragraph`` (the line in which it starts), ``start`` and ``stop`` in
    characters, ``passage_id`` (the same for all that are connected),
    ``n_documents`` that share it, ``first``: whether this is the one to keep,
    and ``text_hash`` of the whole text.  Rows of a document can overlap; a run
    is left out if all its copies lie in similar lines that are listed as one
    passage.  Documents without a key and passages within one document are left
    out.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "passages")
    with released_shuffles(spark), small_batches(spark):
        similar_lines(docs, key, text, least_words).write.parquet(f"{folder}/lines")
        shared_runs(docs, key, text, least_words).write.parquet(f"{folder}/runs")
    lines, runs = (spark.read.parquet(f"{folder}/{name}") for name in ("lines", "runs"))
    around = lines.select("key", "text_hash", "paragraph", F.col("stop").alias("end"), F.col("passage_id").alias("line"))
    line = F.when(F.col("stop") <= F.col("end"), F.col("line"))
    listed = runs.join(around, ["key", "text_hash", "paragraph"], "left").groupBy("passage_id").agg(
        F.count("*").alias("n"), F.count(line).alias("inside"), F.min(line).alias("least"), F.max(line).alias("most")
    )
    return lines.unionByName(runs.join(listed.where("n = inside and least = most"), "passage_id", "left_anti"))


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the spans and the signs that follow them; a line that is removed whole takes its break along."""
    kept, at = [], 0
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        while stop < len(text) and not text[stop].isspace() and not text[stop].isalnum():
            stop += 1
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(stop, merged[-1][1])
        else:
            merged.append([start, stop])
    for start, stop in merged:
        if (start == 0 or text[start - 1] == "\n") and text[stop : stop + 1] in ("", "\n"):
            start, stop = (start, stop + 1) if stop < len(text) else (max(at, start - 1), stop)
        kept.append(text[at:start])
        at = stop
    return "".join(kept) + text[at:]


def without_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the repeated passages that :func:`shared_passages` does not mark as ``first``."""
    removed = passages.where("not first").groupBy(F.col("key").alias(key), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("start", "stop")).alias("_removed")
    )
    rest = F.udf(lambda text, spans: _without(text, spans) if spans else text, "string")
    cut = docs.withColumn("_hash", F.xxhash64(text)).join(removed, [key, "_hash"], "left")
    return cut.withColumn(text, rest(text, "_removed")).select(docs.columns)
