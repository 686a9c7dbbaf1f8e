"""Reviews of what one month does to the master, before it is published.

* :func:`kana_changes` lists the rows whose readings an add file corrects.
* :func:`code_town_changes` lists postal codes whose set of addresses
  changes (a code split, merged or moved).
* :func:`prefecture_month_changes` counts inserted, updated and deleted rows
  per prefecture, so a month that rewrites far more of one prefecture than
  usual stands out.

Each is a join or a full outer join on the key followed by an aggregation
with map-side combine, so a prefecture or code holding a large share of the
rows is reduced in every task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yubinflow.schemas import KANA, KEY


def _same(left: str, right: str, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in columns])


def kana_changes(master: DataFrame, last_adds: DataFrame) -> DataFrame:
    """Master rows matched by an add (one per key) whose kana differ.

    Old and new readings are side by side; rows whose kana the add repeats
    unchanged are left out, as the merge leaves them untouched too.
    """
    new = last_adds.select(*KEY, *[F.col(c).alias(f"new_{c}") for c in KANA])
    old = master.select("id", *KEY, *[F.col(c).alias(f"old_{c}") for c in KANA])
    return (
        old.join(new, KEY, "inner")
        .filter(~_same("old_", "new_", KANA))
        .select(
            "id",
            *KEY,
            *[f"old_{c}" for c in KANA],
            *[f"new_{c}" for c in KANA],
        )
    )


def _address_set(master: DataFrame, flag: str) -> DataFrame:
    return master.select(*KEY).distinct().withColumn(flag, F.lit(True))


def code_town_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Postal codes whose addresses (prefecture, city, town) differ after a month.

    ``towns_before`` and ``towns_after`` count distinct addresses of the
    code; ``gained`` and ``lost`` those only after or only before.  Keys
    compare NULL-safe, so a NULL part matches itself.
    """
    b = _address_set(before, "_before").select(*[F.col(c).alias(f"b_{c}") for c in KEY], "_before")
    a = _address_set(after, "_after")
    on = reduce(lambda x, y: x & y, [F.col(f"b_{c}").eqNullSafe(F.col(c)) for c in KEY])
    joined = b.join(a, on, "full_outer").select(
        F.coalesce(F.col("b_postal_code"), F.col("postal_code")).alias("postal_code"),
        F.coalesce(F.col("_before"), F.lit(False)).alias("_before"),
        F.coalesce(F.col("_after"), F.lit(False)).alias("_after"),
    )
    return (
        joined.groupBy("postal_code")
        .agg(
            F.count_if("_before").alias("towns_before"),
            F.count_if("_after").alias("towns_after"),
            F.count_if(F.col("_after") & ~F.col("_before")).alias("gained"),
            F.count_if(F.col("_before") & ~F.col("_after")).alias("lost"),
        )
        .filter((F.col("gained") > 0) | (F.col("lost") > 0))
    )


def prefecture_month_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per prefecture: rows before and after, and rows inserted, updated, deleted.

    A row is the same row on both sides when its id and key are equal (the
    merge keeps both); it is updated when its kana differ.  Rows only after
    are inserted, rows only before deleted.
    """
    ident = ["id", *KEY]
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in [*ident, *KANA]], F.lit(True).alias("_before"))
    a = after.select(*ident, *KANA, F.lit(True).alias("_after"))
    on = _same("b_", "", ident)
    joined = b.join(a, on, "full_outer").select(
        F.coalesce(F.col("b_prefecture"), F.col("prefecture")).alias("prefecture"),
        F.coalesce(F.col("_before"), F.lit(False)).alias("_before"),
        F.coalesce(F.col("_after"), F.lit(False)).alias("_after"),
        (~_same("b_", "", KANA)).alias("_changed"),
    )
    both = F.col("_before") & F.col("_after")
    return joined.groupBy("prefecture").agg(
        F.count_if("_before").alias("rows_before"),
        F.count_if("_after").alias("rows_after"),
        F.count_if(F.col("_after") & ~F.col("_before")).alias("inserted"),
        F.count_if(both & F.col("_changed")).alias("updated"),
        F.count_if(F.col("_before") & ~F.col("_after")).alias("deleted"),
    )
