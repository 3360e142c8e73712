"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh.

Every pattern is written so that its cost follows the length of the text, also
for texts of megabytes without a space.  Positions count characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
LEAST_SCORE = 0.5
NEAR = 40  # characters before a proposal in which a context word counts

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Narrower forms, for numbers that stand next to others and would run together with them: pattern, score alone.
NARROW = {
    "card": (re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"), 0.7),
    "phone": (
        re.compile(r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"),
        0.3,
    ),
    "iban": (re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"), 0.8),
    "ssn": (re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), 0.3),
}
CONTEXT = {
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|mobile|call|fax|tel\b|tel[:.é]|\+", re.I),
    "iban": re.compile(r"iban|account|konto|compte|cuenta", re.I),
    "ssn": re.compile(r"ssn|social security", re.I),
}


class Span(NamedTuple):
    """``base`` marks what the plain patterns and checks find; ``score`` is 0 to 1."""

    kind: str
    start: int
    stop: int
    score: float
    base: bool


def luhn(digits: str) -> bool:
    """Whether the check digit of a payment card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def mod97(code: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _base_spans(text: str) -> Iterator[Span]:
    end = 0
    for m in AT_DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            end = m.end()
            yield Span("email", start, end, 1.0, True)
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) < 4 and int(p) < 256 for p in parts):
            yield Span("ip", m.start(), m.end(), 1.0, True)
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield Span("card", m.start(), m.end(), 1.0, True)
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(m[0])) <= 15:
            yield Span("phone", m.start(), m.end(), 1.0, True)


def _confirmed(kind: str, value: str) -> bool:
    if kind == "card":
        return luhn(_digits(value))
    if kind == "phone":
        return 10 <= len(_digits(value)) <= 15
    return kind != "iban" or mod97(value)


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text by start, then kind.

    A narrower form counts where no span of its kind overlaps it, its check
    holds and its score, raised by a context word before it, is high enough.
    """
    if not text:
        return []
    found = list(_base_spans(text))
    if any(d in text for d in "0123456789"):
        for kind, (pattern, alone) in NARROW.items():
            taken = [s for s in found if s.kind == kind]
            at = 0
            for m in pattern.finditer(text):
                while at < len(taken) and taken[at].stop <= m.start():
                    at += 1
                if at < len(taken) and taken[at].start < m.end() or not _confirmed(kind, m[0]):
                    continue
                near = CONTEXT[kind].search(text, max(0, m.start() - NEAR), m.start() + 1)
                score = min(1.0, alone + 0.3 * bool(near))
                if score >= LEAST_SCORE:
                    found.append(Span(kind, m.start(), m.end(), score, False))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (kind, start, stop, score, base) of every whole text; empty for null texts."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64()), ("base", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(spans, pa.list_(kind))], names=["key", "spans"])

    of = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        find, f"key {of}, spans array<struct<kind:string,start:long,stop:long,score:double,base:boolean>>"
    )


def redact_text(text: str | None) -> str | None:
    """The text with every span replaced by its kind, as ``<EMAIL>``; overlapping spans become one."""
    out, at = [], 0
    for span in find_spans(text):
        if span.start >= at:
            out += [text[at : span.start], f"<{span.kind.upper()}>"]
        at = max(at, span.stop)
    return "".join([*out, text[at:]]) if out else text


def redacted(text: Column) -> Column:
    """A column of texts without their personal data; null stays null."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(redact_text)

    return replace(text)
