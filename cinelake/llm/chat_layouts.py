"""Turns of conversations from records that lay them out in many ways.

Chat data sets come as JSON records of different shape: lists of messages under
several names, a prompt with its completion, an instruction with an optional
input and its output, or one turn a record.  The paths of a record's fields,
hashed, are its fingerprint, and the fingerprint selects the mapping that reads
the record.  A new layout is one more entry in ``LAYOUTS``.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Speakers as some data sets name them.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "chatbot": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a record holds its turns.

    ``turns`` lists a role, or the path of the field that names it, with the
    paths of the texts, which a blank line joins.  Paths start with a dot, and
    ``[]`` stands for every element of a list.  A record may lack the
    ``optional`` paths.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        """All fields that the layout reads."""
        return {p for role, texts in self.turns for p in (role, *texts) if p.startswith(".")}


def listed(name: str, role: str, text: str) -> Layout:
    """A layout with one list of messages."""
    return Layout(f"{name} of {role} and {text}", ((f".{name}[].{role}", (f".{name}[].{text}",)),))


LAYOUTS = (
    listed("messages", "role", "content"),
    listed("conversations", "from", "value"),
    listed("conversation", "role", "content"),
    Layout("turn", ((".role", (".text",)),)),
    Layout("message", ((".role", (".content",)),)),
    Layout("prompt and completion", (("system", (".system",)), ("user", (".prompt",)), ("assistant", (".completion",))), (".system", ".prompt", ".completion")),
    Layout("prompt and response", (("system", (".system",)), ("user", (".prompt",)), ("assistant", (".response",))), (".system",)),
    Layout("question and answer", (("user", (".question",)), ("assistant", (".answer",)))),
    Layout("instruction", (("system", (".system",)), ("user", (".instruction", ".input")), ("assistant", (".output",))), (".system", ".input")),
)
KNOWN_PATHS = frozenset(p for layout in LAYOUTS for p in layout.paths())


def field_paths(value: object, at: str = "") -> Iterator[str]:
    """The path of every field below ``value`` that holds neither fields nor elements."""
    if isinstance(value, dict):
        for name, below in value.items():
            yield from field_paths(below, f"{at}.{name}")
    elif isinstance(value, list):
        for below in value:
            yield from field_paths(below, f"{at}[]")
    else:
        yield at


def fingerprint(paths: Iterable[str]) -> str:
    """The hash of a set of paths, without those that no layout reads."""
    return hashlib.blake2b("\n".join(sorted(KNOWN_PATHS.intersection(paths))).encode(), digest_size=8).hexdigest()


def by_fingerprint(layouts: Iterable[Layout]) -> dict[str, Layout]:
    """The layout for each fingerprint; the first one where several would do."""
    found: dict[str, Layout] = {}
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for without in combinations(layout.optional, n):
                if paths := layout.paths().difference(without):
                    found.setdefault(fingerprint(paths), layout)
    return found


def values_at(value: object, path: str) -> list:
    """What lies at a path, one value for every element of the lists on it; null where a field is missing."""
    found = [value]
    for name in path.split(".")[1:]:
        found = [v.get(name.removesuffix("[]")) if isinstance(v, dict) else None for v in found]
        if name.endswith("[]"):
            found = [x for v in found if isinstance(v, list) for x in v]
    return found


def as_text(value: object) -> str | None:
    """A field's value as text; numbers and the like keep their JSON form."""
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def read_turns(record: object, layout: Layout) -> Iterator[tuple[str | None, str | None]]:
    """The role and text of each turn of a record."""
    for role, texts in layout.turns:
        columns = [values_at(record, t) for t in texts]
        if not role.startswith("."):
            parts = [as_text(p) for c in columns for p in c if p is not None]
            if parts:
                yield role, "\n\n".join(p for p in parts if p or len(parts) == 1)
            continue
        for who, text in zip(values_at(record, role), columns[0]):
            yield ROLES.get(who, as_text(who)) if isinstance(who, str) else as_text(who), as_text(text)


def canonical_turns(records: DataFrame, key: str, record: str, order: list[str]) -> DataFrame:
    """The turns that JSON ``records`` hold: ``key``, ``order``, ``nth`` (from 0), ``role``, ``text`` and ``layout``.

    Several records may share a key; their turns follow each other by the
    columns ``order``.  A record of no known layout, null and broken ones
    included, gives one row with a null ``layout`` and role, and its whole text,
    so that nothing is lost unseen.  Repeated records count each.
    """
    kept = records.select(F.col(key).alias("key"), *order, F.col(record).alias("record"))
    known = by_fingerprint(LAYOUTS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, rows = [], []
            for i, value in enumerate(batch["record"]):
                text = value.as_py()
                try:
                    parsed = json.loads(text or "")
                except ValueError:
                    parsed = None
                layout = known.get(fingerprint(field_paths(parsed)))
                turns = [(r, t, layout.name) for r, t in read_turns(parsed, layout)] if layout else [(None, text, None)]
                of.extend([i] * len(turns))
                rows.extend((n, *t) for n, t in enumerate(turns))
            nth, roles, texts, names = zip(*rows) if rows else ((),) * 4
            at = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(at) for c in ("key", *order)), pa.array(nth, pa.int32()), *(pa.array(c, pa.string()) for c in (roles, texts, names))],
                names=["key", *order, "nth", "role", "text", "layout"],
            )

    first = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "record")
    return kept.mapInArrow(read, f"{first}, nth int, role string, text string, layout string")
