"""Token ids of a corpus as flat binary files that training code can memory-map.

A folder holds, for each part ``NNNNN``:

* ``ids-NNNNN.bin``     - the ids of its documents, one after another, as
                          little-endian unsigned integers of 16 bits, or of 32
                          where the vocabulary needs them
* ``offsets-NNNNN.bin`` - where each document starts in that file, and its end,
                          as little-endian unsigned 64-bit integers
* ``keys-NNNNN.parquet`` - the documents' keys in the same order

and the table ``parts``: each part's width, documents, ids and ``base``, the
number of ids in all parts before it.  Documents are in ascending key order
over all parts; repeated keys are ordered by a hash of the text and null keys
come first.  A null or empty text is a document with the end id alone.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.encoding import encoder

READ_IDS = 1_000_000


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    # Spark's names for S3 are not Arrow's.
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/*", "/", path)))


def _open(store: pafs.FileSystem, path: str):
    """The file for random access, memory-mapped where the folder is mounted."""
    return pa.memory_map(path) if isinstance(store, pafs.LocalFileSystem) else store.open_input_file(path)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Encode every whole text, close it with ``end_id`` and write the files to the new ``folder``.

    ``folder`` must be storage that all executors share.  A task writes under
    names of its own and renames at its end, so a repeated task does no harm.
    """
    order = [F.col("key"), F.xxhash64("text")]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = pa.schema([("key", _arrow_type(rows.schema["key"].dataType))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        width = "<u2" if max(encode.vocabulary - 1, end_id) < 1 << 16 else "<u4"
        store, root = _store(folder)
        store.create_dir(root)
        names = {n: f"{root}/{n}-{part:05d}" for n in ("ids", "offsets", "keys")}
        mine = f".{uuid.uuid4().hex}"
        end, docs_seen, at = np.array([end_id], dtype=width).tobytes(), 0, 0
        with (
            store.open_output_stream(names["ids"] + mine) as ids,
            store.open_output_stream(names["offsets"] + mine) as offsets,
            store.open_output_stream(names["keys"] + mine) as keys_file,
            pq.ParquetWriter(keys_file, key_type) as keys,
        ):
            offsets.write(np.array([0], dtype="<u8").tobytes())
            for batch in batches:
                ends = []
                for found in encode.encode(batch["text"]):
                    ids.write(found.astype(width).tobytes() + end)
                    at += len(found) + 1
                    ends.append(at)
                offsets.write(np.array(ends, dtype="<u8").tobytes())
                keys.write_table(pa.Table.from_arrays([batch["key"]], schema=key_type))
                docs_seen += len(batch)
        for name, suffix in (("ids", ".bin"), ("offsets", ".bin"), ("keys", ".parquet")):
            store.move(names[name] + mine, names[name] + suffix)
        yield pa.RecordBatch.from_pydict({"part": [part], "width": [int(width[-1])], "docs": [docs_seen], "ids": [at]})

    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "part long, width long, docs long, ids long"
    )
    parts.write.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = docs.sparkSession.read.parquet(f"{folder}/written")
    parts.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/parts")


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def read_token_files(spark: SparkSession, folder: str, key_type: str = "long") -> DataFrame:
    """The documents of a folder: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    parts = spark.read.parquet(f"{folder}/parts").where("docs > 0")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            name, width = f"{part['part']:05d}", part["width"]
            with _open(store, f"{root}/offsets-{name}.bin") as f:
                offsets = np.frombuffer(f.read_buffer(), dtype="<u8").astype(np.int64)
            with _open(store, f"{root}/keys-{name}.parquet") as f:
                keys = pq.read_table(f)["key"].combine_chunks()
            with _open(store, f"{root}/ids-{name}.bin") as f:
                at = 0
                while at < part["docs"]:
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_IDS, side="right")) - 1)
                    f.seek(int(offsets[at]) * width)
                    ids = np.frombuffer(f.read_buffer(int(offsets[to] - offsets[at]) * width), dtype=f"<u{width}")
                    ends = (offsets[at : to + 1] - offsets[at]) * 4
                    values = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), to - at, [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))]
                    )
                    yield pa.RecordBatch.from_arrays(
                        [
                            keys.slice(at, to - at),
                            pa.array(offsets[at:to] + part["base"]),
                            pa.array(np.diff(offsets[at : to + 1])),
                            values.cast(pa.binary()),
                        ],
                        names=["key", "start", "n_tokens", "ids"],
                    )
                    at = to

    n = max(1, parts.count())
    return parts.repartition(n).mapInArrow(read, f"key {key_type}, start long, n_tokens long, ids binary")
