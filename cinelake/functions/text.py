"""Text cleaning, reshaping, escaping and checking as native column expressions.

Characters are Unicode code points throughout (Spark's ``length`` and
``substring`` count code points).  Regular expressions are Java's; ``\\A`` and
``\\z`` anchor at the true ends of the text, since ``^``/``$`` would also match
around a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- cleaning


def trim_control(col: str | Column) -> Column:
    """Remove every character from U+0000 to U+0020 at both ends (tabs included)."""
    return F.regexp_replace(_c(col), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def trim_control_end(col: str | Column) -> Column:
    """Remove characters U+0000 to U+0020 at the end only."""
    return F.regexp_replace(_c(col), r"[\x00-\x20]+\z", "")


def trim_control_start(col: str | Column) -> Column:
    """Remove characters U+0000 to U+0020 at the start only."""
    return F.regexp_replace(_c(col), r"\A[\x00-\x20]+", "")


def trim_pad(col: str | Column, pad: str, align: int) -> Column:
    """Strip ``pad`` characters: from the left if align > 0, both ends if 0, else the right."""
    c = _c(col)
    p = F.lit(pad)
    if align > 0:
        return F.ltrim(c, p)
    if align == 0:
        return F.btrim(c, p)
    return F.rtrim(c, p)


def regex_replace_all(col: str | Column, pattern: str | None, replacement: str | None) -> Column:
    """Replace every match of ``pattern``; a missing pattern or replacement leaves the text."""
    if pattern is None or replacement is None:
        return _c(col)
    return F.regexp_replace(_c(col), pattern, replacement)


# Latin-1 letters folded to ASCII: each character of FOLD_FROM maps to the
# character at the same position of FOLD_TO (À-Å to A, Ç to C, È-Ë to E,
# Ì-Ï to I, Ð to D, Ñ to N, Ò-Ö to O, × to *, Ø to digit 0, Ù-Ü to U, Ý to Y,
# Þ to _, ß to B, and the lower-case letters likewise, ÷ to /, ÿ to y).
# Æ and æ become two letters and are replaced before the translation.
FOLD_FROM = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖ×ØÙÚÛÜÝÞßàáâãäåçèéêëìíîïðñòóôõö÷øùúûüýþÿ"
FOLD_TO = "AAAAAACEEEEIIIIDNOOOOO*0UUUUY_Baaaaaaceeeeiiiidnooooo/0uuuuy_y"
FOLD_PAIRS = {"Æ": "AE", "æ": "ae"}


def fold_accents(col: str | Column) -> Column:
    """Fold the Latin-1 accented letters (U+00C0-U+00FF) to plain ASCII."""
    c = _c(col)
    for src, dst in FOLD_PAIRS.items():
        c = F.replace(c, F.lit(src), F.lit(dst))
    return F.translate(c, FOLD_FROM, FOLD_TO)


# --------------------------------------------------------------- reshaping


def left_chars(col: str | Column, n: int) -> Column:
    """The first ``n`` characters (all of them if shorter)."""
    if n < 0:
        raise ValueError("n must not be negative")
    return F.substring(_c(col), 1, n)


def right_chars(col: str | Column, n: int) -> Column:
    """The last ``n`` characters (all of them if shorter)."""
    if n < 0:
        raise ValueError("n must not be negative")
    c = _c(col)
    if n == 0:
        return F.when(c.isNotNull(), F.lit(""))
    return F.when(F.length(c) <= n, c).otherwise(F.substring(c, -n, n))


def pad_left(col: str | Column, width: int, fill: str = " ") -> Column:
    """Left-pad to ``width`` characters; longer text is left unchanged."""
    c = _c(col)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, fill))


def repeat_text(text: str, n: str | Column) -> Column:
    """``text`` repeated ``n`` times; empty when n <= 0."""
    return F.repeat(F.lit(text), F.greatest(_c(n), F.lit(0)))


def join_with_null_text(sep: str, *cols: str | Column) -> Column:
    """Join values with ``sep``; a null value is written as the text ``null``."""
    return F.concat_ws(sep, *[F.coalesce(_c(c).cast("string"), F.lit("null")) for c in cols])


# ---------------------------------------------------------------- escaping


def quote(col: str | Column, mark: str = '"') -> Column:
    """Wrap in quote marks without escaping inner quotes."""
    return F.concat(F.lit(mark), _c(col), F.lit(mark))


def xml_escape(col: str | Column) -> Column:
    """Replace the five XML special characters (ampersand first) by entities.

    A value that is a whole CDATA block is left unchanged.
    """
    c = _c(col)
    escaped = c
    for ch, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("'", "&apos;"), ('"', "&quot;")):
        escaped = F.replace(escaped, F.lit(ch), F.lit(entity))
    is_cdata = c.startswith("<![CDATA[") & c.endswith("]]>")
    return F.when(is_cdata, c).otherwise(escaped)


# White space as Java's Character.isWhitespace defines it: the ASCII controls
# tab to carriage return and U+001C to U+001F, and the Unicode space, line and
# paragraph separators except the no-break spaces U+00A0, U+2007 and U+202F.
JAVA_WHITESPACE = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}"
)


def escape_chars(col: str | Column, esc: str = "\\") -> Column:
    """Prefix ``esc`` to every character that is not a letter, digit, ``_`` or white space."""
    java_esc = esc.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_c(col), rf"[^\p{{L}}\p{{Nd}}_{JAVA_WHITESPACE}]", java_esc + "$0")


# ---------------------------------------------------------------- checking


def code_points(col: str | Column) -> Column:
    """The characters of the text as an array of code points."""
    return F.split(_c(col), "")


def is_all_letters(col: str | Column) -> Column:
    """True when every character is a Unicode letter; empty is true, null false."""
    return F.coalesce(_c(col).rlike(r"\A\p{L}*\z"), F.lit(False))


def digits_only_flag(col: str | Column) -> Column:
    """1 when the text is one or more ASCII digits only, else 0 (null gives 0)."""
    return F.when(F.coalesce(_c(col).rlike(r"\A[0-9]+\z"), F.lit(False)), 1).otherwise(0)


def length_or_minus_one(col: str | Column) -> Column:
    """Length in code points, -1 for null."""
    return F.coalesce(F.length(_c(col)), F.lit(-1))


def index_of(col: str | Column, sub: str) -> Column:
    """0-based position of the first ``sub``, -1 when absent or null."""
    return F.coalesce(F.instr(_c(col), sub) - 1, F.lit(-1))


def count_occurrences(col: str | Column, sub: str, overlapping: bool = True) -> Column:
    """Occurrences of ``sub`` (overlapping ones included by default); 0 for null."""
    if not sub:
        raise ValueError("the searched text must not be empty")
    quoted = "\\Q" + sub.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    pattern = f"(?={quoted})" if overlapping else quoted
    return F.coalesce(F.regexp_count(_c(col), F.lit(pattern)), F.lit(0)).cast("int")


def chars_sorted(col: str | Column) -> Column:
    """True when the characters are in non-decreasing code-point order; null false."""
    chars = code_points(col)
    return F.coalesce(chars == F.array_sort(chars), F.lit(False))
