"""The merge behind every monthly update: any key, any updatable columns.

Rows of the target that match a source row take its updatable columns, the
other source rows are inserted, and all other target rows stay.  Keys compare
with ``=``, so a NULL in a key never matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_DUPLICATE = ("last", "error")


class MergeConflict(ValueError):
    """Two source rows match one target row."""


def last_per_key(rows: DataFrame, key: list[str], values: list[str], order: str = "line_no") -> DataFrame:
    """One row per key with the values of its last row.

    A hash aggregate with map-side combine, so a key repeated on many lines
    is reduced in every task before the shuffle.
    """
    last = F.max_by(F.struct(*values), F.col(order)).alias("_last")
    return rows.groupBy(*key).agg(last).select(*key, "_last.*")


def merge_source(
    target: DataFrame, source: DataFrame, key: list[str], update: list[str], on_duplicate: str = "last", order: str = "line_no"
) -> DataFrame:
    """The source rows of a merge, after dealing with repeated keys.

    ``last`` keeps the last row of each key by ``order``; a source without that
    column must have unique keys.  ``error`` raises :class:`MergeConflict` if a
    repeated key matches a target row, before anything is changed.  Repeated keys
    that match none are then all inserted.
    """
    if on_duplicate not in ON_DUPLICATE:
        raise ValueError(f"on_duplicate must be one of {ON_DUPLICATE}, not {on_duplicate!r}")
    if on_duplicate == "last":
        return last_per_key(source, key, update, order) if order in source.columns else source.select(*key, *update)
    repeated = source.groupBy(*key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    conflict = repeated.join(target.select(*key), key, "left_semi").first()
    if conflict is not None:
        named = ", ".join(f"{name}={conflict[name]!r}" for name in key)
        raise MergeConflict(f"{conflict['_rows']} source rows match one row: {named}")
    return source.select(*key, *update)


def matched_rows(
    target: DataFrame, source: DataFrame, key: list[str], update: list[str], stamp: dict[str, Column] | None = None
) -> DataFrame:
    """All target rows, those with a source row updated from it.

    The columns of ``stamp`` are set only where an updatable value really
    changes, so that merging the same source again changes nothing.
    """
    renamed = source.select(*key, *[F.col(c).alias(f"_new_{c}") for c in update], F.lit(True).alias("_matched"))
    joined = target.join(renamed, key, "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in update])
    changed = F.col("_matched").isNotNull() & ~same
    new_values = {c: F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in update}
    new_values |= {c: F.when(changed, value).otherwise(F.col(c)) for c, value in (stamp or {}).items()}
    return joined.select(*[new_values[c].alias(c) if c in new_values else F.col(c) for c in target.columns])


def unmatched_rows(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """The source rows that no target row matches.

    The target is only searched for the source's keys, so a small source can be
    broadcast and the target isn't shuffled.
    """
    known = target.select(*key).join(source.select(*key), key, "left_semi").distinct()
    return source.join(known, key, "left_anti").select(*source.columns)


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: list[str],
    update: list[str],
    on_duplicate: str = "last",
    order: str = "line_no",
    on_insert: dict[str, Column] | None = None,
    on_change: dict[str, Column] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the whole new target.

    Columns beyond ``key`` and ``update`` are set from ``on_insert`` on new rows
    (NULL if not given) and from ``on_change`` on rows whose values change.
    """
    rows = merge_source(target, source, key, update, on_duplicate, order)
    added = unmatched_rows(target, rows, key).withColumns(on_insert or {})
    return matched_rows(target, rows, key, update, on_change).unionByName(added, allowMissingColumns=True)
