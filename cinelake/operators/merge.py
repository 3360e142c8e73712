"""Merging a delivery of rows into a table: insert new keys, update matched keys.

The result is always a new DataFrame; writing it back goes through
:func:`cinelake.sources.tables.write_version`, which writes a new version
beside the old one instead of overwriting the files being read.

Key semantics follow SQL: a null key never matches, so source rows with a null
key are always inserted and target rows with a null key are never updated.
When several distinct source rows share a key that matches a target row, the
update is ambiguous and the job fails at execution time through
``raise_error``, before anything is written.

``on`` and ``columns`` list the names that both sides share, or map target
names to source names.  ``extra`` gives target columns a value of their own,
such as a load time.  Filters and extra values name columns as ``source.x``
or, where a target row exists, ``target.x``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Names = Iterable[str] | Mapping[str, str]


def _mapping(names: Names) -> dict[str, str]:
    """Target names with their source names."""
    return dict(names) if isinstance(names, Mapping) else {name: name for name in names}


def _keyed(rows: DataFrame, side: str, keys: Iterable[str]) -> tuple[DataFrame, list[str]]:
    """Whole rows as the struct ``side``, with their keys beside it, and the names of these."""
    named = {f"key_{i}": F.col(f"`{key}`") for i, key in enumerate(keys)}
    return rows.select(F.struct("*").alias(side), *(c.alias(n) for n, c in named.items())), list(named)


def _unmapped(target: DataFrame, keys: Iterable[str], extra: Mapping[str, Column]) -> list[str]:
    return [c for c in target.columns if c not in keys and c not in extra]


def _new_rows(
    target: DataFrame, source: DataFrame, on: Names, columns: Names | None,
    extra: Mapping[str, Column] | None, where: Column | None,
) -> DataFrame:
    """Source rows without a match, in the target's columns."""
    keys, extra = _mapping(on), extra or {}
    taken = keys | _mapping(_unmapped(target, keys, extra) if columns is None else columns)
    rows, names = _keyed(source, "source", keys.values())
    known = _keyed(target, "target", keys)[0].select(names).dropna().distinct()
    rows = rows.join(known, names, "left_anti")
    if where is not None:
        rows = rows.where(where)

    def value(name: str) -> Column:
        if name in extra:
            return extra[name]
        return F.col("source").getField(taken[name]) if name in taken else F.lit(None)

    return rows.select([value(f.name).cast(f.dataType).alias(f.name) for f in target.schema])


def merge_insert(
    target: DataFrame, source: DataFrame, on: Names, columns: Names | None = None,
    extra: Mapping[str, Column] | None = None, where: Column | None = None,
) -> DataFrame:
    """Target rows unchanged plus source rows whose key is null or absent from the target.

    ``where`` limits the rows that are inserted.  Target columns that are
    neither in ``columns`` (all, unless given) nor in ``extra`` are null in them.
    """
    return target.unionByName(_new_rows(target, source, on, columns, extra, where))


def merge_update(
    target: DataFrame, source: DataFrame, on: Names, columns: Names | None = None,
    extra: Mapping[str, Column] | None = None, where: Column | None = None,
) -> DataFrame:
    """Every target row, with ``columns`` (all, unless given) taken from the matching source row.

    A null source value overwrites.  ``where`` limits the rows that are
    updated.  Fails when several source rows match a target row, whether or not
    the filter accepts them, so the source should be free of exact duplicates.
    """
    keys, extra = _mapping(on), extra or {}
    taken = _mapping(_unmapped(target, keys, extra) if columns is None else columns)
    rows, names = _keyed(source, "source", keys.values())
    found = rows.dropna(subset=names).groupBy(names).agg(F.count("*").alias("matches"), F.first("source").alias("source"))
    joined = _keyed(target, "target", keys)[0].join(found, names, "left")
    chosen = F.col("matches").isNotNull() & (F.lit(True) if where is None else F.coalesce(where, F.lit(False)))
    several = F.raise_error(F.lit("several source rows match one target row"))

    def value(name: str) -> Column:
        old = F.col("target").getField(name)
        if name not in taken and name not in extra:
            return old
        new = extra[name] if name in extra else F.col("source").getField(taken[name])
        return F.when(F.col("matches") > 1, several).when(chosen, new).otherwise(old)

    return joined.select([value(f.name).cast(f.dataType).alias(f.name) for f in target.schema])


def merge_upsert(
    target: DataFrame, source: DataFrame, on: Names, columns: Names | None = None,
    update: bool = True, insert: bool = True,
    update_extra: Mapping[str, Column] | None = None, insert_extra: Mapping[str, Column] | None = None,
    update_where: Column | None = None, insert_where: Column | None = None,
) -> DataFrame:
    """Update matched target rows and insert unmatched source rows, against one snapshot.

    Each clause has its own filter and extra values.  Inserted rows are not
    matched against each other.  With neither clause the target is returned
    unchanged.
    """
    merged = merge_update(target, source, on, columns, update_extra, update_where) if update else target
    if not insert:
        return merged
    return merged.unionByName(_new_rows(target, source, on, columns, insert_extra, insert_where))
