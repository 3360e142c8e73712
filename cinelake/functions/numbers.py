"""Numeric typing, rounding, hex and arithmetic as native column expressions.

Bad input gives null rather than an error: casts are ``try_cast`` and
divisions ``try_divide``/``try_mod``, so one malformed value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MASK32 = 0xFFFFFFFF


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_int(col: str | Column) -> Column:
    """Text to a 32-bit integer (surrounding spaces and a sign allowed), else null."""
    return _c(col).try_cast("int")


def to_real(col: str | Column) -> Column:
    """Text to a double when it is a decimal number, else null."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def implied_decimal(col: str | Column, fmt: str | Column) -> Column:
    """Text with an implied decimal point, as a COBOL-style picture gives it: exact, as decimal(38,12).

    Each ``9`` after the first ``V`` in ``fmt`` is one decimal place: ``4567``
    with ``99V99`` is 45.67.  A point or exponent in the text counts too.  Null
    where the text is no number or its value does not fit.
    """
    text, fmt = _c(col), F.lit(fmt) if isinstance(fmt, str) else fmt
    part = lambda i: F.regexp_extract(text, r"\A([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z", i)
    after = F.when(F.contains(fmt, F.lit("V")), F.regexp_replace(fmt, r"\A[^V]*V", "")).otherwise(F.when(fmt.isNotNull(), ""))
    places = F.length(F.regexp_replace(after, "[^9]", ""))
    digits = F.regexp_replace(F.concat(part(2), part(3)), r"\A0+", "")
    kept = F.regexp_replace(digits, r"0+\z", "")
    exponent = F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("decimal(38,0)"))
    # The value is ``kept`` times ten to this power.
    power = exponent - F.length(part(3)) - places + F.length(digits) - F.length(kept)
    zeros = F.least(F.greatest(power + 12, F.lit(0)), F.lit(38)).cast("int")
    value = F.concat(F.repeat(F.lit("0"), F.lit(13)), kept, F.repeat(F.lit("0"), zeros))
    plain = F.concat(part(1), F.substr(value, F.lit(1), F.length(value) - 12), F.lit("."), F.right(value, F.lit(12)))
    return (
        F.when(~text.rlike(NUMBER) | places.isNull(), None)
        .when(kept == "", F.lit(0))
        .when((power >= -12) & (F.length(kept) + power <= 26), plain.try_cast("decimal(38,12)"))
        .cast("decimal(38,12)")
    )


def hex32(col: str | Column) -> Column:
    """Lower-case 32-bit two's-complement hex of an integer (-1 gives ffffffff)."""
    return F.lower(F.hex(_c(col).cast("long").bitwiseAND(F.lit(MASK32))))


def from_hex(col: str | Column) -> Column:
    """Signed hex text to a long; null when the text is not hex."""
    c = _c(col)
    return F.when(c.rlike(r"\A-?[0-9A-Fa-f]+\z"), F.conv(c, 16, -10).try_cast("long"))


def hex_int(col: str | Column) -> Column:
    """Hex text with an optional sign to a 32-bit integer; null when it is not hex or out of range."""
    digits = F.regexp_extract(_c(col), r"\A[+-]?0*([0-9A-Fa-f]{1,8})\z", 1)
    size = F.conv(F.when(digits != "", digits), 16, 10).cast("long")
    return F.when(_c(col).startswith("-"), -size).otherwise(size).try_cast("int")


def digit_char(col: str | Column) -> Column:
    """The digit character of 0-9; null otherwise."""
    c = _c(col)
    return F.when(c.between(0, 9), c.cast("string"))


def round_half_up(col: str | Column, places: int = 0) -> Column:
    """Round with halves going up (-2.5 gives -2), at ``places`` decimals."""
    scale = 10.0**places
    return F.floor(_c(col) * scale + 0.5) / scale if places else F.floor(_c(col) + 0.5)


def truncated_div(a: str | Column, b: str | Column) -> Column:
    """Quotient truncated toward zero; null for a zero divisor."""
    q = F.try_divide(_c(a).cast("double"), _c(b).cast("double"))
    return F.when(q.isNotNull(), F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q))).cast("long")


def remainder(a: str | Column, b: str | Column) -> Column:
    """Remainder with the dividend's sign; null for a zero divisor."""
    return F.try_mod(_c(a), _c(b))


def text_arith(op: str, a: str | Column, b: str | Column) -> Column:
    """Arithmetic on numeric text: ``add``, ``sub``, ``mul`` give doubles, ``cmp`` -1/0/1."""
    x, y = to_real(a), to_real(b)
    if op == "add":
        return x + y
    if op == "sub":
        return x - y
    if op == "mul":
        return x * y
    if op == "cmp":
        return F.signum(x - y).cast("int")
    raise ValueError(f"unknown operation {op!r}")


UNARY = {
    "abs": F.abs, "neg": F.negative, "sqrt": F.sqrt, "exp": F.exp,
    "ln": lambda c: F.when(c > 0, F.ln(c)),
    "sin": F.sin, "cos": F.cos, "tan": F.tan, "asin": F.asin, "acos": F.acos, "atan": F.atan,
    "sinh": F.sinh, "cosh": F.cosh, "tanh": F.tanh,
}

BITWISE = {
    "and": lambda a, b: a.bitwiseAND(b),
    "or": lambda a, b: a.bitwiseOR(b),
    "xor": lambda a, b: a.bitwiseXOR(b),
}
