"""The snapshot catalog: live snapshot per table and what retention drops.

The catalog holds one row per published snapshot, so its per-table window
runs over a bounded list of publishes, not over data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_snapshot(snapshots: DataFrame) -> DataFrame:
    """Per table: how many rows claim to be live, and the newest live one."""
    live = F.coalesce(F.col("is_live"), F.lit(False))
    newest = F.max(
        F.when(live, F.struct("created_at", "snapshot_id", "snapshot_name", "run_id"))
    ).alias("_live")
    return snapshots.groupBy("table_name").agg(
        F.count_if(live).alias("live_count"), newest
    ).select(
        "table_name",
        "live_count",
        F.col("_live.snapshot_id").alias("snapshot_id"),
        F.col("_live.snapshot_name").alias("snapshot_name"),
        F.col("_live.created_at").alias("created_at"),
        F.col("_live.run_id").alias("run_id"),
    )


def expire_snapshots(snapshots: DataFrame, keep: int = 3) -> DataFrame:
    """Backups beyond the newest ``keep`` of each table, to be dropped.

    Rows with ``is_live`` true or NULL are never dropped and are not counted
    as backups.
    """
    backups = snapshots.filter(F.col("is_live") == F.lit(False))
    order = Window.partitionBy("table_name").orderBy(
        F.col("created_at").desc(), F.col("snapshot_id").desc()
    )
    return (
        backups.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") > keep)
        .select("snapshot_id", "table_name", "snapshot_name", "created_at", "run_id")
    )
