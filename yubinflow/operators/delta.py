"""Apply a month's add and del files to the master.

* :func:`upsert` is the merge: master rows whose key matches an add take its
  kana and keep their id; unmatched adds are inserted with new ids.
* :func:`delete_keys` removes every master row whose key is listed.
* :func:`apply_delta` runs both for one month, add first by default.

Keys compare as exact strings with ``=``, so NULL never matches.  All steps
are joins on the key: AQE broadcasts a delta measured to be small and
splits a skewed master partition when the join stays sort-merge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yubinflow.operators.ids import number_rows
from yubinflow.operators.merge import last_per_key, matched_rows, merge_source, unmatched_rows
from yubinflow.schemas import KANA, KEY, MASTER_COLUMNS, MASTER_DATA
from yubinflow.session import spread, task_count


def landed_to_master(landed: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Project landed lines to the seven master data columns (plus ``keep``)."""
    extra = [c for c in keep if c in landed.columns]
    return landed.select(
        *extra,
        F.col("zip_code7").alias("postal_code"),
        *[c for c in MASTER_DATA if c != "postal_code"],
    )


def landed_to_keys(landed: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Project landed del lines to the four key columns (plus ``keep``)."""
    extra = [c for c in keep if c in landed.columns]
    return landed.select(
        *extra, F.col("zip_code7").alias("postal_code"), "prefecture", "city", "town"
    )


def last_add_per_key(adds: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One add per key: the kana of its last line (highest ``line_no``)."""
    return last_per_key(adds, [*(group or []), *KEY], KANA)


def max_id(master: DataFrame) -> int:
    """Highest id in the master, 0 when it is empty."""
    value = master.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


@dataclass
class UpsertResult:
    master: DataFrame
    inserted: int
    high_water: int


def upsert(
    master: DataFrame,
    adds: DataFrame,
    key: list[str] = KEY,
    update: list[str] = KANA,
    on_duplicate: str = "last",
    run_id: int | None = None,
    high_water: int | None = None,
) -> UpsertResult:
    """Merge adds (``key`` and ``update`` columns) into a table with ids and run ids.

    Matched rows take the add's ``update`` columns and keep ``id``; their
    ``run_id`` becomes ``run_id`` only when a value really changes, so a re-run
    is a no-op (with no ``run_id`` they keep theirs and inserted rows get NULL).
    Unmatched adds get ids above ``high_water`` (default: the master's highest
    id) in ascending key order and ``run_id``.  Of adds that share a key the last
    by ``line_no`` counts, or with ``on_duplicate="error"`` the merge is refused,
    see :func:`~yubinflow.operators.merge.merge_source`.
    """
    rows = merge_source(master, adds, key, update, on_duplicate)
    stamp = F.lit(run_id).cast("long")
    updated = matched_rows(master, rows, key, update, {"run_id": stamp} if run_id is not None else None)
    start = max_id(master) if high_water is None else high_water
    numbered, n = number_rows(unmatched_rows(master, rows, key), key, start)
    result = updated.unionByName(numbered.withColumn("run_id", stamp)).select(*master.columns)
    return UpsertResult(result, n, start + n)


def delete_keys(master: DataFrame, dels: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Remove every master row whose key equals a del key.

    Other columns of the del rows, unknown keys and repeated keys have no effect.
    """
    kept = master.join(dels.select(*key).distinct(), key, "left_anti")
    return kept.select(*master.columns)


@dataclass
class DeltaResult:
    master: DataFrame
    inserted: int
    high_water: int


def apply_delta(
    master: DataFrame,
    adds: DataFrame,
    dels: DataFrame,
    order: str = "add_del",
    run_id: int | None = None,
    high_water: int | None = None,
) -> DeltaResult:
    """Apply one month: adds (landed, with line_no) and dels (landed keys).

    ``order="add_del"`` upserts first, so a key in both files ends deleted;
    ``order="del_add"`` deletes first, so such a key is inserted again.
    """
    if order not in ("add_del", "del_add"):
        raise ValueError(f"unknown order {order!r}")
    last = last_add_per_key(adds)
    start = max_id(master) if high_water is None else high_water
    if order == "add_del":
        merged = upsert(master, last, run_id=run_id, high_water=start)
        out = delete_keys(merged.master, dels)
        return DeltaResult(out, merged.inserted, merged.high_water)
    kept = delete_keys(master, dels)
    merged = upsert(kept, last, run_id=run_id, high_water=start)
    return DeltaResult(merged.master, merged.inserted, merged.high_water)


def reconcile(master: DataFrame, rows: DataFrame, run_id: int | None = None, high_water: int | None = None) -> UpsertResult:
    """Bring the master in line with a full list without renumbering it.

    The result has one row per key of ``rows`` (master data with ``line_no``) and
    the readings of its last line.  A key that the master has keeps the row of its
    lowest id, new keys get new ids, and all other rows go.  ``run_id`` is set
    on new rows and where the readings change.
    """
    wanted = last_add_per_key(rows)
    others = [c for c in MASTER_COLUMNS if c not in KEY]
    first = spread(master, *KEY).groupBy(*KEY).agg(F.min(F.struct("id", *[c for c in others if c != "id"])).alias("_first"))
    kept = first.select(*KEY, "_first.*").select(*MASTER_COLUMNS).join(wanted.select(*KEY), KEY, "left_semi").select(*MASTER_COLUMNS)
    start = max_id(master) if high_water is None else high_water
    return upsert(kept, wanted, run_id=run_id, high_water=start)


def full_load(landed: DataFrame, run_id: int | None = None, n_rows: int = 0) -> DataFrame:
    """A master from the full file alone: one row per line, no filtering.

    ids run 1..n in ascending key order, ties by ``line_no``.  With the number of
    lines in ``n_rows``, a large file is numbered in more tasks.
    """
    rows = landed_to_master(landed)
    numbered, _ = number_rows(rows, [*KEY, "line_no"], 0, partitions=task_count(rows.sparkSession, n_rows))
    return numbered.withColumn("run_id", F.lit(run_id).cast("long")).select(
        *MASTER_COLUMNS
    )
