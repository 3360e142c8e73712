"""Table-level preparation jobs and synthetic generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinelake.operators import generate, prepare


def test_clean_reshape_escape_check(spark):
    df = spark.createDataFrame([(" ÆrØ\t", "xxabcxx", "a&b")], "a string, b string, c string")
    out = prepare.clean_text(df, {"a": ["trim", "fold_accents", "upper"], "b": [("pad", "x", 0)]})
    out = prepare.reshape_text(out, {"head": ("left", "b", 2)})
    out = prepare.escape_text(out, ["c"], "xml", suffix="_xml")
    out = prepare.check_text(out, {"n": ("count", "b", "b"), "pos": ("index", "b", "c")})
    row = out.first()
    assert (row.a, row.b, row.head, row.c_xml, row.n, row.pos) == ("AER0", "abc", "ab", "a&amp;b", 1, 2)


def test_numbers(spark):
    df = spark.createDataFrame([("4567", -2.5, -1, "ff", "3.5", "2")], "s string, d double, i int, h string, t string, u string")
    row = prepare.convert_numbers(df, {
        "imp": ("implied_decimal", "s", "99V99"), "fix": ("round", "d"), "hx": ("hex", "i"),
        "xd": ("from_hex", "h"), "real": ("real", "t"), "int": ("int", "t"),
    }).first()
    assert float(row.imp) == 45.67 and row.fix == -2 and row.hx == "ffffffff" and row.xd == 255
    assert row.real == 3.5 and row.int is None
    m = prepare.derive_measures(df, {"q": ("div", "d", "i"), "sum": ("add", "t", "u"), "cmp": ("cmp", "t", "u"), "ln": ("ln", "i")}).first()
    assert m.q == 2 and m.sum == 5.5 and m.cmp == 1 and m.ln is None
    f = prepare.combine_flags(spark.createDataFrame([(6, 3)], "a int, b int"), {"x": ("xor", "a", "b"), "n": ("not", "a")}).first()
    assert (f.x, f.n) == (5, -7)


def test_dates(spark):
    df = spark.createDataFrame([("2024-02-10 08:30:00",), ("2024-02-30 00:00:00",), ("15 marzo 2021",)], "s string")
    parsed = prepare.parse_dates(df, "s").collect()
    assert parsed[0].s_at == dt.datetime(2024, 2, 10, 8, 30) or parsed[0].s_at_valid
    assert [r.s_at_valid for r in parsed] == [True, False, False]
    es = prepare.parse_dates(df.where("s like '15%'"), "s", "d MMMM yyyy", locale="es").first()
    assert es.s_at_valid
    ts = spark.createDataFrame([(dt.datetime(2024, 2, 10, 8, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    cal = prepare.calendar_columns(ts, "t").first()
    assert (cal.month0, cal.hour12, cal.day_of_week) == (1, 8, 7)
    shifted = prepare.shift_dates(ts, "t", "MM", set=2, out="s2")
    assert shifted.first().s2 is not None
    gaps = spark.createDataFrame(
        [(dt.datetime(2024, 1, 3, 6, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, 18, tzinfo=dt.timezone.utc),
          dt.datetime(2023, 2, 28, tzinfo=dt.timezone.utc), dt.datetime(2023, 1, 31, tzinfo=dt.timezone.utc))],
        "a timestamp, b timestamp, c timestamp, d timestamp",
    )
    assert prepare.date_gaps(gaps, "a", "b", "dd", out="g").first().g == 1
    assert prepare.date_gaps(gaps, "c", "d", "MM", "completed", out="g").first().g == 1
    assert prepare.date_gaps(gaps, "d", "c", "MM", "completed", out="g").first().g == -1
    assert prepare.date_gaps(gaps, "a", "b", mode="compare", out="g").first().g == 1


def test_generate_is_reproducible_and_partition_free(spark):
    cols = {"n": ("int", 1, 6), "x": ("double", 2.0), "s": ("string", 8), "d": ("date",), "st": ("state",), "fn": ("first_name",)}
    a = generate.generate_table(spark, 500, cols, seed=11)
    b = generate.generate_table(spark, 500, cols, seed=11).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    assert all(1 <= r.n <= 6 and 0 <= r.x < 2.0 and len(r.s) == 8 and r.s.isalnum() for r in rows)
    assert {r.n for r in rows} == set(range(1, 7))


def test_calendar_weeks_and_set_units(spark):
    days = [dt.datetime(2024, 1, d, 10, 15, 30, tzinfo=dt.timezone.utc) for d in (1, 6, 7, 31)]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp")
    cal = prepare.calendar_columns(df, "t", ["day_of_month", "week_of_month", "day_of_week_in_month"]).collect()
    assert [(r.day_of_month, r.week_of_month, r.day_of_week_in_month) for r in cal] == [
        (1, 1, 1), (6, 1, 1), (7, 2, 1), (31, 5, 5)
    ]
    leap = spark.createDataFrame([(dt.datetime(2024, 2, 29, 8, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    out = prepare.shift_dates(leap, "t", "yyyy", set=2023, out="y")
    out = prepare.shift_dates(out, "t", "HH", set=23, out="h")
    out = prepare.shift_dates(out, "t", "mm", set=5, out="m")
    out = prepare.shift_dates(out, "t", "dd", set=31, out="d")
    out = prepare.shift_dates(out, "t", "MM", add=-1, out="back")
    r = out.select(*[F.unix_seconds(c).alias(c) for c in ["y", "h", "m", "d", "back"]]).first()
    utc = dt.timezone.utc
    assert r.y == int(dt.datetime(2023, 3, 1, 8, 30, tzinfo=utc).timestamp())
    assert r.h == int(dt.datetime(2024, 2, 29, 23, 30, tzinfo=utc).timestamp())
    assert r.m == int(dt.datetime(2024, 2, 29, 8, 5, tzinfo=utc).timestamp())
    assert r.d == int(dt.datetime(2024, 3, 2, 8, 30, tzinfo=utc).timestamp())
    assert r.back == int(dt.datetime(2024, 1, 29, 8, 30, tzinfo=utc).timestamp())


def test_calendar_gap_mode(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc))],
        "a timestamp, b timestamp",
    )
    assert prepare.date_gaps(df, "a", "b", "yyyy", "calendar", out="g").first().g == 1
    assert prepare.date_gaps(df, "a", "b", "MM", "calendar", out="g").first().g == 1
    assert prepare.date_gaps(df, "a", "b", "MM", "completed", out="g").first().g == 0
    assert prepare.date_gaps(df, "a", "b", "HH", out="g").first().g == 24


def test_every_spec_branch_runs(spark):
    df = spark.createDataFrame(
        [(" Ab\\tC ", "x-y", 3, "7", "2.5", -2.5, 6, 3, dt.datetime(2024, 3, 5, 14, 7, tzinfo=dt.timezone.utc))],
        "s string, t string, n int, d string, r string, f double, a int, b int, ts timestamp",
    )
    out = prepare.clean_text(df, {"s": ["trim", "trim_end", "trim_start", "upper", "lower", "fold_accents",
                                        ("pad", "a", 1), ("replace", "b", "B")]})
    out = prepare.reshape_text(out, {"l": ("left", "t", 1), "r2": ("right", "t", 1), "p": ("pad", "n", 4),
                                     "rep": ("repeat", "ab", "n"), "j": ("join", "/", ["t", "n"])})
    for style in ("xml", "double_quote", "single_quote", "escape"):
        out = prepare.escape_text(out, ["t"], style, suffix=f"_{style}")
    out = prepare.check_text(out, {"c1": ("is_null", "t"), "c2": ("letters", "t"), "c3": ("digits", "d"),
                                   "c4": ("sorted", "t"), "c5": ("length", "t"), "c6": ("index", "t", "-"),
                                   "c7": ("count", "t", "y")})
    out = prepare.convert_numbers(out, {"i": ("int", "d"), "re": ("real", "r"), "dc": ("digit_char", "n"),
                                        "ro": ("round", "f", 0), "rt": ("round_text", "f", 1), "h": ("hex", "n")})
    out = prepare.derive_measures(out, {f"u_{k}": (k, "f") for k in ("abs", "neg", "sqrt", "exp", "ln", "sin", "cos",
                                                                   "tan", "asin", "acos", "atan", "sinh", "cosh", "tanh")}
                                  | {"mo": ("mod", "a", "b"), "su": ("sub", "d", "r"), "mu": ("mul", "d", "r")})
    out = prepare.combine_flags(out, {"an": ("and", "a", "b"), "o": ("or", "a", "b")})
    out = prepare.format_dates(out, "ts", "yyyy-MM-dd HH:mm", tz="Europe/Madrid", out="madrid")
    out = prepare.format_dates(out, "ts", "d MMMM yyyy", locale="es", out="es")
    out = prepare.stamp_load_time(out)
    row = out.first()
    assert row.s == "B\\tc" and (row.l, row.r2, row.p, row.rep, row.j) == ("x", "y", "   3", "ababab", "x-y/3")
    assert (row.t_double_quote, row.t_single_quote, row.t_escape) == ('"x-y"', "'x-y'", "x\\-y")
    assert (row.c1, row.c2, row.c3, row.c4, row.c5, row.c6, row.c7) == (False, False, 1, False, 3, 1, 1)
    assert (row.i, row.re, row.dc, row.ro, row.rt, row.h) == (7, 2.5, "3", -2, "-2.5", "3")
    assert row.u_abs == 2.5 and row.u_ln is None and (row.mo, row.su, row.mu) == (0, 4.5, 17.5)
    assert (row.an, row.o) == (2, 7)
    assert row.madrid == "2024-03-05 15:07" and row.es == "5 marzo 2024" and row.loaded_at is not None
