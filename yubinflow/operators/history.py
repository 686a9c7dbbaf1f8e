"""The master through a series of months, without applying them one by one.

What a month does to a key depends only on that key: an add updates its rows or
inserts one, a del removes them.  So the lines of all months are first reduced to
one change per key and month.  A window over each key then tells where rows are
inserted, changed and removed, and the master is joined to the changed keys once,
however many months there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yubinflow.functions.periods import file_kind, file_yymm, previous_month
from yubinflow.operators.delta import landed_to_master, max_id
from yubinflow.operators.ids import number_rows
from yubinflow.schemas import KANA, KEY, MASTER_COLUMNS, MASTER_DATA


def _month_rows(landed: DataFrame) -> DataFrame:
    """Add and del lines as master data with their month and whether they delete."""
    rows = landed_to_master(landed, keep=("file_name", "line_no"))
    name = F.col("file_name")
    return rows.select(*MASTER_DATA, "line_no", file_yymm(name).alias("yymm"), (file_kind(name) == "del").alias("deleted"))


def combined_delta(landed: DataFrame) -> DataFrame:
    """All months' add and del lines as one change per key.

    The latest month that names a key decides: ``action`` is ``del`` if its del
    file has the key, else ``add`` with the readings of its last add line.  One
    aggregation, reduced in every task before the shuffle.
    """
    latest = F.max_by(F.struct("deleted", *KANA), F.struct("yymm", "deleted", "line_no")).alias("latest")
    gone = F.col("latest.deleted")
    readings = [F.when(~gone, F.col(f"latest.{c}")).alias(c) for c in KANA]
    changes = _month_rows(landed).groupBy(*KEY).agg(latest)
    return changes.select(F.when(gone, "del").otherwise("add").alias("action"), *KEY, *readings).select("action", *MASTER_DATA)


def month_changes(landed: DataFrame) -> DataFrame:
    """One row per key and month: whether it is ``added`` and ``deleted``, and the last add line's readings."""
    last_add = F.max_by(F.struct(*KANA), F.when(~F.col("deleted"), F.col("line_no"))).alias("last")
    added = F.bool_or(~F.col("deleted")).alias("added")
    changes = _month_rows(landed).groupBy(*KEY, "yymm").agg(added, F.bool_or("deleted").alias("deleted"), last_add)
    return changes.select(*KEY, "yymm", "added", "deleted", "last.*")


def master_versions(master: DataFrame, changes: DataFrame, start: str) -> DataFrame:
    """Every version of every master row from month end ``start`` on.

    ``changes`` are those of the following months, see :func:`month_changes`.
    Returns the master's columns with ``valid_from`` and ``valid_to``: the first
    and the last month end at which the row stood like this.  ``valid_to`` is NULL
    for rows that the last month leaves.  Rows that share a key have versions of
    their own.  A key that is added after it was deleted gets a new row.  New ids
    lie above the master's, by month and key; new rows have no ``run_id``.

    Only rows whose key is named by a change go through the windows, and no
    window holds more than one row's or one key's months.
    """
    changes = changes.checkpoint(eager=True)
    keys = changes.select(*KEY).distinct()
    untouched = master.join(keys, KEY, "left_anti").select(*MASTER_COLUMNS)
    touched = master.join(keys, KEY, "left_semi").select(*MASTER_COLUMNS).checkpoint(eager=True)

    known = touched.select(*KEY).distinct().withColumn("known", F.lit(True))
    by_month = Window.partitionBy(*KEY).orderBy("yymm")
    absent = F.coalesce(F.lag("deleted").over(by_month), F.col("known").isNull())
    marked = changes.join(known, KEY, "left").withColumn("born", F.col("added") & absent)
    # Every insertion starts another life of its key; the master's own rows have life 0.
    lives = marked.withColumn("life", F.sum(F.col("born").cast("long")).over(by_month)).checkpoint(eager=True)
    inserted, _ = number_rows(lives.where("born").select(*KEY, "yymm", "life"), ["yymm", *KEY], max_id(master))

    no_run = F.lit(None).cast("long").alias("run_id")
    owners = touched.select("id", *KEY, "run_id", F.lit(0).cast("long").alias("life")).unionByName(
        inserted.select("id", *KEY, no_run, "life")
    )
    later = owners.join(lives.select(*KEY, "life", "yymm", "deleted", *KANA), [*KEY, "life"]).drop("life")
    states = later.unionByName(touched.withColumns({"yymm": F.lit(start), "deleted": F.lit(False)}))
    by_row = Window.partitionBy("id", *KEY).orderBy("yymm")
    readings = F.struct(*KANA)
    turn = F.coalesce(F.col("deleted") | (readings != F.lag(readings).over(by_row)), F.lit(True))
    versions = (
        states.withColumn("turn", turn)
        .where("turn")
        .withColumn("valid_to", previous_month(F.lead("yymm").over(by_row)))
        .where("not deleted")
        .select(*MASTER_COLUMNS, F.col("yymm").alias("valid_from"), "valid_to")
    )
    return versions.unionByName(untouched.withColumns({"valid_from": F.lit(start), "valid_to": F.lit(None).cast("string")}))


def standing_rows(versions: DataFrame) -> DataFrame:
    """The master after the last month."""
    return versions.where("valid_to is null").select(*MASTER_COLUMNS)


def first_row_readings(versions: DataFrame, start: str) -> DataFrame:
    """For each key, the readings of its lowest-id row over time; no two at one month end.

    Rows that share a key are removed together, so of the rows that the history
    starts with, the lowest id stands for its key as long as any other.
    """
    old = versions.where(F.col("valid_from") == start).groupBy(*KEY).agg(F.min("id").alias("first_id"))
    top = versions.where(F.col("valid_from") == start).agg(F.max("id")).first()[0] or 0
    chosen = versions.join(old, KEY, "left").where((F.col("id") == F.col("first_id")) | (F.col("id") > top))
    return chosen.select(*KEY, *KANA, "valid_from", "valid_to")


def join_dated(records: DataFrame, versions: DataFrame, start: str, yymm: str = "yymm") -> DataFrame:
    """Give each record the readings that its address had at the end of its month.

    ``records`` have the key columns and a month; all of them are returned, with
    NULL readings where the address didn't stand then.  The months of a key are
    gathered into one row first, so a record meets one row however often its
    key occurs on either side.
    """
    version = F.struct("valid_from", "valid_to", *KANA)
    by_key = first_row_readings(versions, start).groupBy(*KEY).agg(F.collect_list(version).alias("over_time"))
    month = F.col(yymm)
    stood = F.filter("over_time", lambda v: (v["valid_from"] <= month) & (v["valid_to"].isNull() | (v["valid_to"] >= month)))
    joined = records.join(by_key, KEY, "left").withColumn("then", F.get(stood, F.lit(0)))
    return joined.select(*records.columns, *[F.col(f"then.{c}").alias(c) for c in KANA])
