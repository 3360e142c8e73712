"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one miscounts, because tokens may cross the border
between two of them.  Here a document is encoded once; every token knows the
characters it covers, and these spans are joined to the spans of the sections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.encoding import encoder

RULES = ("first", "last", "most")


def assign(starts: np.ndarray, borders: np.ndarray, length: int, rule: str) -> np.ndarray:
    """The number of tokens of each section.

    ``borders`` holds the first character of every section, ascending from 0.
    A token lies from its start to the next token's start.  One that crosses a
    border counts for the section of its ``first`` character, of its ``last``
    one, or of ``most`` of its characters (the earlier section where equal).
    """
    starts = starts.astype(np.int64)
    last = np.maximum(np.append(starts[1:], length)[: len(starts)] - 1, starts)
    if rule == "first":
        at = starts
    elif rule == "last":
        at = last
    else:
        at = (starts + last) // 2
        crossing = np.searchsorted(borders, starts, "right") + 1 < np.searchsorted(borders, last, "right")
        for i in np.flatnonzero(crossing):  # over more than two sections, which only long runs of line breaks do
            inside = borders[(borders > starts[i]) & (borders <= last[i])]
            cuts = np.concatenate([[starts[i]], inside, [last[i] + 1]])
            at[i] = cuts[np.argmax(np.diff(cuts))]
    return np.bincount(np.searchsorted(borders, at, "right") - 1, minlength=len(borders))


def section_tokens(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", rule: str = "first"
) -> DataFrame:
    """One row for each line of each text: ``key``, ``section``, ``start``, ``stop`` and ``n_tokens``.

    A section is a line with the break that ends it; positions count characters.
    The counts of a document add up to its tokens.  A null or empty text has
    one empty section without tokens.  Other columns are left out.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            texts, of, sections, begin, stop, counts = batch["text"], [], [], [], [], []
            for i, starts in enumerate(encode.encode(texts, starts=True)):
                value = texts[i].as_py() or ""
                sizes = np.array([len(line) + 1 for line in value.split("\n")], dtype=np.int64)
                if len(sizes) > 1 and sizes[-1] == 1:
                    sizes = sizes[:-1]  # a final break ends the last line
                ends = np.minimum(np.cumsum(sizes), len(value))
                borders = np.append(0, ends[:-1])
                of.append(np.full(len(ends), i))
                sections.append(np.arange(len(ends)))
                begin.append(borders)
                stop.append(ends)
                counts.append(assign(starts, borders, len(value), rule))
            if of:
                columns = [np.concatenate(c).astype(np.int64) for c in (sections, begin, stop, counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(np.concatenate(of))), *map(pa.array, columns)],
                    names=["key", "section", "start", "stop", "n_tokens"],
                )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, section long, start long, stop long, n_tokens long")
