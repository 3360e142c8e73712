"""SHA-256 digests of values that lie in many rows, read in order.

SHA-256 has to see its bytes one after another, so the values of one key pass
through one task.  They pass as a stream: no more than a batch is in memory,
however many rows a key has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_digests(
    rows: DataFrame, key: str, order: list[str], values: dict[str, Column], between: str = ""
) -> DataFrame:
    """``key`` and, for each of ``values``, the lowercase hex digest of its strings joined by ``between``.

    Strings follow each other by ``order``, nulls first.  Null strings are left
    out; a key without any other has the digest of the empty string.
    """
    names = list(values)
    kept = rows.select(F.col(key).alias("key"), *order, *(v.alias(f"value_{n}") for n, v in values.items()))
    dealt = kept.repartition("key").sortWithinPartitions("key", *order).drop(*order)
    joint = between.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums, seen = None, None, set()
        for batch in batches:
            done = []
            keys = batch["key"].to_pylist()
            columns = [batch[f"value_{n}"] for n in names]
            for i, at in enumerate(keys):
                if sums is None or at != now:
                    if sums is not None:
                        done.append((now, [s.hexdigest() for s in sums]))
                    now, sums, seen = at, [hashlib.sha256() for _ in names], set()
                for j, column in enumerate(columns):
                    if column[i].is_valid:
                        if j in seen:
                            sums[j].update(joint)
                        seen.add(j)
                        sums[j].update(column[i].as_buffer())
            yield batch_of(done, batch["key"].type)
        if sums is not None:
            yield batch_of([(now, [s.hexdigest() for s in sums])], pa.array([now]).type if now is not None else pa.null())

    key_type = kept.schema["key"].dataType.simpleString()
    schema = ", ".join([f"key {key_type}", *(f"{n} string" for n in names)])

    def batch_of(done: list, kind: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([k for k, _ in done], kind)]
        columns += [pa.array([s[j] for _, s in done], pa.string()) for j in range(len(names))]
        return pa.RecordBatch.from_arrays(columns, names=["key", *names])

    return dealt.mapInArrow(digest, schema)
