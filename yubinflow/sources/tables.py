"""Read the job's tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "feed_lines",
    "postal_codes",
    "ingestion_runs",
    "ingestion_files",
    "feed_archives",
    "snapshots",
    "sync_requests",
    "main_archives",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
