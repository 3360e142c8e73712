"""Table-level preparation jobs: clean, reshape, escape, check, type and date columns.

Each job takes a DataFrame and a declarative spec and returns the DataFrame
with columns replaced or added, built only from native column expressions (one
projection, no shuffle).  Specs are plain tuples so they can be stored as
configuration:

    clean_text(df, {"occupation": ["trim", "lower"], "title": ["fold_accents"]})
    check_text(df, {"zip_ok": ("digits", "zip_code")})
    convert_numbers(df, {"amount": ("implied_decimal", "raw", "99V99")})
    shift_dates(df, "release_at", "MM", add=1)
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import dates as D
from cinelake.functions import numbers as N
from cinelake.functions import text as T


def _with(df: DataFrame, cols: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(cols))


# ------------------------------------------------------------------------ text


def _clean_step(c: Column, step) -> Column:
    name = step if isinstance(step, str) else step[0]
    if name == "trim":
        return T.trim_control(c)
    if name == "trim_end":
        return T.trim_control_end(c)
    if name == "trim_start":
        return T.trim_control_start(c)
    if name == "upper":
        return F.upper(c)
    if name == "lower":
        return F.lower(c)
    if name == "fold_accents":
        return T.fold_accents(c)
    if name == "escape_xml":
        return T.xml_escape(c)
    if name == "pad":
        _, pad, align = step
        return T.trim_pad(c, pad, align)
    if name == "replace":
        _, pattern, repl = step
        return T.regex_replace_all(c, pattern, repl)
    raise ValueError(f"unknown cleaning step {step!r}")


def clean_text(df: DataFrame, rules: Mapping[str, Sequence]) -> DataFrame:
    """Apply cleaning steps in order to each named column (trim, case, replace, fold, XML escapes)."""
    out = {}
    for col, steps in rules.items():
        c = F.col(col)
        for step in steps:
            c = _clean_step(c, step)
        out[col] = c
    return _with(df, out)


def reshape_text(df: DataFrame, rules: Mapping[str, tuple]) -> DataFrame:
    """Derive columns: ``("left"|"right", col, n)``, ``("pad", col, width)``,
    ``("repeat", text, n_col)``, ``("join", sep, [cols])`` (nulls written ``null``)."""
    out = {}
    for name, spec in rules.items():
        kind = spec[0]
        if kind == "left":
            out[name] = T.left_chars(spec[1], spec[2])
        elif kind == "right":
            out[name] = T.right_chars(spec[1], spec[2])
        elif kind == "pad":
            out[name] = T.pad_left(F.col(spec[1]).cast("string"), spec[2])
        elif kind == "repeat":
            out[name] = T.repeat_text(spec[1], spec[2])
        elif kind == "join":
            out[name] = T.join_with_null_text(spec[1], *spec[2])
        else:
            raise ValueError(f"unknown reshape {spec!r}")
    return _with(df, out)


def escape_text(df: DataFrame, cols: Sequence[str], style: str, suffix: str = "") -> DataFrame:
    """Escape columns for export: ``xml``, ``double_quote``, ``single_quote`` or ``escape``."""
    fn = {
        "xml": T.xml_escape,
        "double_quote": lambda c: T.quote(c, '"'),
        "single_quote": lambda c: T.quote(c, "'"),
        "escape": T.escape_chars,
    }[style]
    return _with(df, {c + suffix: fn(F.col(c)) for c in cols})


def check_text(df: DataFrame, checks: Mapping[str, tuple]) -> DataFrame:
    """Quality columns: ``is_null``, ``letters``, ``digits``, ``sorted``, ``length``,
    ``("index", col, sub)`` and ``("count", col, sub)``."""
    fns = {
        "is_null": lambda c: F.col(c).isNull(),
        "letters": T.is_all_letters,
        "digits": T.digits_only_flag,
        "sorted": T.chars_sorted,
        "length": T.length_or_minus_one,
    }
    out = {}
    for name, spec in checks.items():
        kind = spec[0]
        if kind in fns:
            out[name] = fns[kind](spec[1])
        elif kind == "index":
            out[name] = T.index_of(spec[1], spec[2])
        elif kind == "count":
            out[name] = T.count_occurrences(spec[1], spec[2])
        else:
            raise ValueError(f"unknown check {spec!r}")
    return _with(df, out)


# --------------------------------------------------------------------- numbers


def convert_numbers(df: DataFrame, specs: Mapping[str, tuple]) -> DataFrame:
    """Type and format numeric columns: ``int``, ``real``, ``("implied_decimal", col, fmt)``,
    ``hex``, ``from_hex``, ``digit_char``, ``("round", col, places)``,
    ``("round_text", col, places)``."""
    out = {}
    for name, spec in specs.items():
        kind, col = spec[0], spec[1]
        if kind == "int":
            out[name] = N.to_int(col)
        elif kind == "real":
            out[name] = N.to_real(col)
        elif kind == "implied_decimal":
            out[name] = N.implied_decimal(col, spec[2])
        elif kind == "hex":
            out[name] = N.hex32(col)
        elif kind == "from_hex":
            out[name] = N.from_hex(col)
        elif kind == "digit_char":
            out[name] = N.digit_char(col)
        elif kind == "round":
            out[name] = N.round_half_up(col, spec[2] if len(spec) > 2 else 0)
        elif kind == "round_text":
            places = spec[2] if len(spec) > 2 else 14
            out[name] = N.round_half_up(col, places).cast("string")
        else:
            raise ValueError(f"unknown conversion {spec!r}")
    return _with(df, out)


def derive_measures(df: DataFrame, specs: Mapping[str, tuple]) -> DataFrame:
    """Arithmetic measures: unary functions (``abs``, ``ln``, ``sin`` ...),
    ``("div"|"mod", a, b)`` and text arithmetic ``("add"|"sub"|"mul"|"cmp", a, b)``."""
    out = {}
    for name, spec in specs.items():
        kind = spec[0]
        if kind in N.UNARY:
            out[name] = N.UNARY[kind](F.col(spec[1]).cast("double"))
        elif kind == "div":
            out[name] = N.truncated_div(spec[1], spec[2])
        elif kind == "mod":
            out[name] = N.remainder(spec[1], spec[2])
        elif kind in ("add", "sub", "mul", "cmp"):
            out[name] = N.text_arith(kind, spec[1], spec[2])
        else:
            raise ValueError(f"unknown measure {spec!r}")
    return _with(df, out)


def combine_flags(df: DataFrame, specs: Mapping[str, tuple]) -> DataFrame:
    """32-bit bit-mask columns: ``("and"|"or"|"xor", a, b)`` and ``("not", a)``."""
    out = {}
    for name, spec in specs.items():
        a = F.col(spec[1]).cast("int")
        if spec[0] == "not":
            out[name] = F.bitwise_not(a)
        else:
            out[name] = N.BITWISE[spec[0]](a, F.col(spec[2]).cast("int"))
    return _with(df, out)


# ----------------------------------------------------------------------- dates


def parse_dates(
    df: DataFrame, col: str, pattern: str = "yyyy-MM-dd HH:mm:ss", tz: str = "UTC",
    locale: str | None = None, out: str | None = None,
) -> DataFrame:
    """Type a date text column strictly in zone ``tz``; adds ``<out>`` and ``<out>_valid``.

    With a ``locale`` month and day names may be localised (default en-US).
    """
    out = out or f"{col}_at"
    text = F.col(col)
    # The CSV reader parses one field with the pattern, locale and zone given
    # explicitly (so the session zone plays no part) and yields null, not an
    # error, for text that does not match.
    at = F.from_csv(
        text, "t timestamp",
        {"timestampFormat": pattern, "locale": locale or "en-US", "timeZone": tz,
         "sep": "\u0001", "mode": "PERMISSIVE", "quote": "\u0000"},
    )["t"]
    return _with(df, {out: at, f"{out}_valid": at.isNotNull()})


def format_dates(
    df: DataFrame, col: str, pattern: str, tz: str = "UTC", locale: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Render an instant column as text on the wall clock of ``tz`` (optionally localised)."""
    out = out or f"{col}_text"
    wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), D.utc_wall_clock_of_instant(col))
    if locale:
        # The CSV writer formats one field with the pattern, locale and zone
        # given explicitly, so month and day names come out localised.
        text = F.to_csv(
            F.struct(F.col(col).alias("t")),
            {"timestampFormat": pattern, "locale": locale, "timeZone": tz, "sep": "\u0001", "quote": "\u0000"},
        )
    else:
        text = F.date_format(wall, pattern)
    return _with(df, {out: text})


def stamp_load_time(df: DataFrame, out: str = "loaded_at") -> DataFrame:
    """Add the query's start instant (one value for every row)."""
    return _with(df, {out: F.current_timestamp()})


CALENDAR_PARTS = (
    "year", "month0", "hour12", "minute", "second", "day_of_week", "day_of_month",
    "day_of_year", "week_of_month", "day_of_week_in_month", "week_of_year",
    "month_first", "month_last",
)


def calendar_columns(df: DataFrame, col: str, parts: Sequence[str] = CALENDAR_PARTS, prefix: str = "") -> DataFrame:
    """Calendar parts of an instant column on the UTC calendar (month 0-based, hour 0-11,
    Sunday = 1, ISO weeks), and the month's first and last day keeping the time of day."""
    micros = F.unix_micros(F.col(col))
    secs = F.floor(micros / 1_000_000)
    d = D.utc_date_of_seconds(secs)
    sod = D.second_of_day(secs)
    frac = F.pmod(micros, F.lit(1_000_000))
    dow = F.dayofweek(d)
    day = F.dayofmonth(d)
    exprs = {
        "year": F.year(d),
        "month0": F.month(d) - 1,
        "hour12": (F.floor(sod / 3600) % 12).cast("int"),
        "minute": (F.floor(sod / 60) % 60).cast("int"),
        "second": (sod % 60).cast("int"),
        "day_of_week": dow,
        "day_of_month": day,
        "day_of_year": F.dayofyear(d),
        # Weeks start on Sunday and the first (possibly partial) week is week 1.
        "week_of_month": F.floor((day - dow + 9) / 7).cast("int"),
        "day_of_week_in_month": F.floor((day + 6) / 7).cast("int"),
        "week_of_year": F.weekofyear(d),
        "month_first": F.timestamp_micros(F.unix_micros(D.instant_of_date(F.trunc(d, "month"), sod)) + frac),
        "month_last": F.timestamp_micros(F.unix_micros(D.instant_of_date(F.last_day(d), sod)) + frac),
    }
    return _with(df, {prefix + p: exprs[p] for p in parts})


def shift_dates(
    df: DataFrame, col: str, unit: str, add: int | None = None, set: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Move an instant by ``add`` units (month ends clamp), or set one field.

    Units are ``yyyy MM dd HH mm ss SSS``.  Both work on the UTC calendar; an
    impossible day after setting the month or year rolls forward.
    """
    out = out or col
    c = F.col(col)
    if add is None and set is None:
        raise ValueError("give add or set")
    micros = F.unix_micros(c)
    secs = F.floor(micros / 1_000_000)
    d = D.utc_date_of_seconds(secs)
    sod = D.second_of_day(secs)
    frac = F.pmod(micros, F.lit(1_000_000))
    if add is not None:
        if unit in _UNIT_MICROS:  # a UTC day always has 24 hours
            return _with(df, {out: F.timestamp_micros(micros + F.lit(add * _UNIT_MICROS[unit]))})
        nd = F.add_months(d, add * {"yyyy": 12, "MM": 1}[unit])
    elif unit == "yyyy":
        nd = F.date_add(F.make_date(F.lit(set), F.month(d), F.lit(1)), F.dayofmonth(d) - 1)
    elif unit == "MM":
        nd = D.set_month_rolling(d, set)
    elif unit == "dd":
        nd = F.date_add(F.trunc(d, "month"), F.lit(set - 1))
    elif unit == "HH":
        return _with(df, {out: F.timestamp_micros(F.unix_micros(D.instant_of_date(d, F.lit(set * 3600) + sod % 3600)) + frac)})
    elif unit == "mm":
        return _with(df, {out: F.timestamp_micros(F.unix_micros(D.instant_of_date(d, F.floor(sod / 3600) * 3600 + set * 60 + sod % 60)) + frac)})
    else:
        raise ValueError(f"cannot set unit {unit!r}")
    return _with(df, {out: F.timestamp_micros(F.unix_micros(D.instant_of_date(nd, sod)) + frac)})


_UNIT_MICROS = {"dd": 86_400_000_000, "HH": 3_600_000_000, "mm": 60_000_000, "ss": 1_000_000, "SSS": 1000}


def date_gaps(df: DataFrame, a: str, b: str, unit: str = "dd", mode: str = "elapsed", out: str | None = None) -> DataFrame:
    """Compare two instant columns.

    ``mode="compare"`` gives -1, 0 or 1 (null counts as earliest);
    ``"elapsed"`` gives a - b in whole units, truncated toward zero;
    ``"calendar"`` subtracts calendar fields for ``yyyy``/``MM``;
    ``"completed"`` gives signed completed months or years (31 Jan to 28 Feb is 1 month).
    """
    out = out or f"{a}_minus_{b}"
    x, y = F.col(a), F.col(b)
    if mode == "compare":
        expr = (
            F.when(x.isNull() & y.isNull(), 0).when(x.isNull(), -1).when(y.isNull(), 1)
            .when(x < y, -1).when(x == y, 0).otherwise(1)
        )
        return _with(df, {out: expr.cast("int")})
    dx = D.utc_date_of_seconds(F.floor(F.unix_micros(x) / 1_000_000))
    dy = D.utc_date_of_seconds(F.floor(F.unix_micros(y) / 1_000_000))
    months = (F.year(dx) - F.year(dy)) * 12 + (F.month(dx) - F.month(dy))
    if mode == "elapsed":
        diff = F.unix_micros(x) - F.unix_micros(y)
        return _with(df, {out: (diff / F.lit(_UNIT_MICROS[unit])).cast("long")})
    if mode == "calendar":
        expr = (F.year(dx) - F.year(dy)) if unit == "yyyy" else months
        return _with(df, {out: expr.cast("long")})
    if mode == "completed":
        # Move the earlier instant forward by the month difference (clamped at
        # month end); one month fewer has completed if that passes the later one.
        lo_is_y = F.unix_micros(y) <= F.unix_micros(x)
        lo = F.when(lo_is_y, y).otherwise(x)
        hi = F.when(lo_is_y, x).otherwise(y)
        m = F.abs(months)
        lo_micros = F.unix_micros(lo)
        lo_d = D.utc_date_of_seconds(F.floor(lo_micros / 1_000_000))
        lo_tod = F.pmod(lo_micros, F.lit(86_400_000_000))
        moved = F.unix_micros(D.instant_of_date(F.add_months(lo_d, m))) + lo_tod
        done = m - F.when(moved > F.unix_micros(hi), 1).otherwise(0)
        signed = F.when(lo_is_y, done).otherwise(-done)
        expr = signed
        if unit == "yyyy":
            expr = F.when(signed >= 0, F.floor(signed / 12)).otherwise(-F.floor(-signed / 12))
        return _with(df, {out: expr.cast("long")})
    raise ValueError(f"unknown mode {mode!r}")
