"""Reproducible synthetic rows for tests and load rehearsals.

Every value is a function of (row id, seed, column name) through a 64-bit hash,
so the same seed gives the same table however Spark partitions the work
(``rand(seed)`` would depend on the partitioning).  Rows are generated by
``spark.range`` in parallel; nothing is built on the driver.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Invented given names, family names, street names and city names.
FIRST_NAMES = ["Alda", "Bruno", "Ciro", "Dalia", "Elio", "Fara", "Gael", "Hilda", "Ivo", "Juna", "Kira", "Lino"]
LAST_NAMES = ["Arden", "Belcor", "Corvain", "Dunmore", "Esterly", "Fallow", "Garron", "Hollis", "Ivers", "Jessop"]
STREETS = ["Alder Way", "Birch Lane", "Cedar Court", "Delta Road", "Elm Row", "Fern Street", "Grove Avenue"]
CITIES = ["Ashford", "Brookvale", "Clearwater", "Dunham", "Eastbrook", "Fairview", "Glenmore", "Hillcrest"]
# The fifty US states and their postal codes, in the same order.
US_STATES = [
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut", "Delaware",
    "Florida", "Georgia", "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky",
    "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan", "Minnesota", "Mississippi",
    "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire", "New Jersey", "New Mexico",
    "New York", "North Carolina", "North Dakota", "Ohio", "Oklahoma", "Oregon", "Pennsylvania",
    "Rhode Island", "South Carolina", "South Dakota", "Tennessee", "Texas", "Utah", "Vermont",
    "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
]
US_STATE_IDS = [
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS", "KY",
    "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND",
    "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
]
ALNUM = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
LISTS = {
    "first_name": FIRST_NAMES, "last_name": LAST_NAMES, "street": STREETS,
    "city": CITIES, "state": US_STATES, "state_id": US_STATE_IDS,
}
DEFAULT_DATE_RANGE = (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2099, 12, 31, tzinfo=dt.timezone.utc))


def _h(seed: int, column: str, *extra: Column) -> Column:
    return F.xxhash64(F.col("id"), F.lit(seed), F.lit(column), *extra)


def _pick(values: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def generate_table(spark: SparkSession, n: int, columns: Mapping[str, tuple], seed: int = 0) -> DataFrame:
    """``n`` synthetic rows with an ``id`` and the requested columns.

    Column specs: ``("int", lo, hi)`` both ends included, ``("double", x)`` in
    [0, x), ``("string", length)`` of ASCII letters and digits,
    ``("date", lo, hi)`` a uniform instant (default 1970-01-01 to 2099-12-31),
    and list picks ``first_name``, ``last_name``, ``street``, ``city``,
    ``state``, ``state_id`` (independent picks, so city and state need not agree).
    """
    out = {}
    for name, spec in columns.items():
        kind = spec[0]
        h = _h(seed, name)
        if kind == "int":
            lo, hi = spec[1], spec[2]
            out[name] = (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("long")
        elif kind == "double":
            out[name] = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53) * spec[1]
        elif kind == "string":
            chars = F.array(*[F.lit(c) for c in ALNUM])
            idx = F.sequence(F.lit(1), F.lit(spec[1]))
            out[name] = F.array_join(
                F.transform(idx, lambda i: F.element_at(chars, (F.pmod(_h(seed, name, i), F.lit(len(ALNUM))) + 1).cast("int"))),
                "",
            )
        elif kind == "date":
            lo, hi = (spec[1], spec[2]) if len(spec) > 2 else DEFAULT_DATE_RANGE
            lo_ms, hi_ms = int(lo.timestamp() * 1000), int(hi.timestamp() * 1000)
            out[name] = F.timestamp_millis(F.lit(lo_ms) + F.pmod(h, F.lit(hi_ms - lo_ms + 1)))
        elif kind in LISTS:
            out[name] = _pick(LISTS[kind], h)
        else:
            raise ValueError(f"unknown column kind {spec!r}")
    return spark.range(n).withColumns(out)
