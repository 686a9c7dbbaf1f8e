"""Which address replaces a deleted one after municipalities merge or are renamed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yubinflow.schemas import KEY


def address_successors(changes: DataFrame, months: list[str]) -> DataFrame:
    """The final successor of every address that ``months`` delete.

    ``changes`` are one row per key and month, see
    :func:`~yubinflow.operators.history.month_changes`.  An address is succeeded by
    the only one that the same month adds, and doesn't delete, with its postal code
    and town.  If a later month deletes that one, its own successor there takes its
    place.  Returns ``yymm``, the key, ``new_prefecture`` and ``new_city``, which
    are NULL without a successor.

    Months are resolved from the last one back, so each needs a single join with
    those after it.
    """
    place = ["yymm", "postal_code", "town"]
    replacing = changes.where("added and not deleted").groupBy(*place).agg(
        F.count("*").alias("n"), F.first("prefecture").alias("new_prefecture"), F.first("city").alias("new_city")
    )
    direct = (
        changes.where(F.col("deleted") & F.col("yymm").isin(months))
        .join(replacing.where("n = 1").drop("n"), place, "left")
        .select("yymm", *KEY, "new_prefecture", "new_city")
        .checkpoint(eager=True)
    )
    resolved = direct.limit(0)
    for month in reversed(months):
        # What became of an address when it was next deleted.
        later = resolved.groupBy(*KEY).agg(F.min_by(F.struct("new_prefecture", "new_city"), "yymm").alias("next"))
        later = later.select("postal_code", F.col("prefecture").alias("new_prefecture"), F.col("city").alias("new_city"), "town", "next")
        own = direct.where(F.col("yymm") == month).join(later, ["postal_code", "new_prefecture", "new_city", "town"], "left")
        final = [F.when(F.col("next").isNull(), F.col(c)).otherwise(F.col(f"next.{c}")).alias(c) for c in ("new_prefecture", "new_city")]
        resolved = resolved.unionByName(own.select("yymm", *KEY, *final)).checkpoint(eager=True)
    return resolved
