"""Packing of tokenized documents into training sequences of a fixed length.

Best-fit packing puts each piece into the fullest sequence that still has room
for it, longest pieces first.  Pieces of one length are alike, so the plan is
made over the counts of lengths, of which there are at most as many as a
sequence has tokens, whatever the size of the corpus.  The plan hands out runs
of places; each piece then takes the place of its rank within its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.encoding import encoder
from cinelake.storage import run_dir

SALTS = 64  # groups that share the ranking of one length


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs of places ``(length, rank, n, sequence, offset)`` for ``counts`` pieces of each length.

    The ``n`` pieces of that length from ``rank`` on lie at ``offset`` in the
    ``n`` sequences from ``sequence`` on.
    """
    places: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, number)
    sizes: list[int] = []  # the keys of room, ascending
    used = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, number = room[free].pop()
                if not room[free]:
                    del room[free], sizes[at]
            else:
                free, first, number = capacity, used, -(-left // (capacity // length))
                used += number
            each = free // length
            full = min(number, left // each)
            runs = [(first, full, each)] if full else []
            if full < number:
                some = min(left - full * each, each)
                runs.append((first + full, 1, some))
                runs.append((first + full + 1, number - full - 1, 0))
            for start, n, layers in runs:
                for layer in range(layers if n else 0):
                    places.append((length, rank, n, start, capacity - free + layer * length))
                    rank += n
                    left -= n
                if n and (rest := free - layers * length):
                    if rest not in room:
                        bisect.insort(sizes, rest)
                    room.setdefault(rest, []).append((start, n))
    return places


def cut_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text",
    end_id: int = 0, with_ids: bool = False,
) -> DataFrame:
    """The pieces of every whole text's ids and ``end_id``: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Only documents longer than ``capacity`` are cut, into pieces of that length
    after a first one that may be shorter.  A null or empty text is a piece of
    one token.  ``with_ids`` adds ``ids``, little-endian unsigned 32-bit integers.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            of, pieces, starts, lengths, sums, values = [], [], [], [], [], []
            for i, found in enumerate(encode.encode(batch["text"])):
                ids = found.tobytes() + end
                total = len(ids) // 4
                first = total % capacity or capacity
                for piece, stop in enumerate(range(first, total + 1, capacity)):
                    start = stop - capacity if piece else 0
                    part = ids[4 * start : 4 * stop]
                    of.append(i)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        values.append(part)
            columns = [batch["key"].take(pa.array(of, pa.int64())), pa.array(pieces, pa.int32())]
            columns += [pa.array(c, pa.int64()) for c in (starts, lengths, sums)]
            names = ["key", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(values, pa.binary())] * with_ids, names=names + ["ids"] * with_ids
            )

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return rows.mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    ``pieces`` is evaluated once and kept in the session's shared folder.  Equal
    lengths are ranked in salted groups, so that a very common one is no hot spot.
    """
    spark = pieces.sparkSession
    folder = run_dir(spark, "pieces")
    order = [F.col(c) for c in ("key", "piece", "ids_crc32")]
    pieces.withColumn("salt", F.pmod(F.xxhash64(*order), F.lit(SALTS))).write.parquet(folder)
    kept = spark.read.parquet(folder)
    sizes = kept.groupBy("length", "salt").agg(F.count("*").alias("n")).persist()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        best_fit(counts, capacity) or [(0, 0, 0, 0, 0)],
        "place_length long, first long, places long, sequence long, offset long",
    )
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = (
        kept.withColumn("nth", F.row_number().over(Window.partitionBy("length", "salt").orderBy(*order)) - 1)
        .join(F.broadcast(base), ["length", "salt"])  # at most capacity * SALTS rows
        .withColumn("rank", F.col("nth") + F.col("base"))
    )
    taken = (F.col("length") == F.col("place_length")) & (F.col("rank") >= F.col("first"))
    taken &= F.col("rank") < F.col("first") + F.col("places")
    return ranked.join(F.broadcast(places), taken).select(  # its size depends on capacity alone
        *pieces.columns, (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )
