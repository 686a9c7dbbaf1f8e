"""Streaming jobs over a folder of tables, run until everything has landed.

Each job streams one table of the folder as if its files were arriving,
runs its query with an available-now trigger in a fresh warehouse and
checkpoint, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from yubinflow.plans.delta_jobs import DEFAULT_RUN_ID
from yubinflow.plans.sync_jobs import MAIN_SOURCE, MASTER_STATE, TABLE, seeded_warehouse
from yubinflow.schemas import FEED_LINE_SCHEMA
from yubinflow.session import scratch_location
from yubinflow.sources.warehouse import Warehouse
from yubinflow.streaming.archive_stream import start_archive_sync
from yubinflow.streaming.manifest_stream import recorded_manifest, start_manifest_stream
from yubinflow.streaming.sync_stream import start_sync_stream
from yubinflow.streaming.validate_stream import table_stream, validate_lines_stream

ARCHIVE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def stream_validate_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed lines, validated as a stream, from the reject table."""
    root = scratch_location(spark, "validate-stream")
    return validate_lines_stream(spark, folder, f"{root}/rejects", f"{root}/checkpoint")


def stream_archive_manifest_job(spark: SparkSession, folder: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """One manifest row per landed archive, recorded by a stream."""
    wh = Warehouse(spark, scratch_location(spark, "warehouse"))
    wh.create_ledger()
    archives = table_stream(spark, folder, "feed_archives", ARCHIVE_LISTING_SCHEMA)
    start_manifest_stream(archives, wh, run_id, f"{wh.root}/checkpoints/manifest").awaitTermination()
    return recorded_manifest(wh, run_id)


def sync_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The master after streaming every feed line through the month sync."""
    wh = seeded_warehouse(spark, folder)
    lines = table_stream(spark, folder, "feed_lines", FEED_LINE_SCHEMA)
    start_sync_stream(lines, wh, f"{wh.root}/checkpoints/sync", table=TABLE, source=MAIN_SOURCE).awaitTermination()
    return wh.live(TABLE)


def sync_archive_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The master after streaming the main feed's archives into an empty warehouse."""
    wh = Warehouse(spark, scratch_location(spark, "warehouse"))
    wh.create_ledger()
    archives = table_stream(spark, folder, "main_archives", ARCHIVE_LISTING_SCHEMA)
    start_archive_sync(archives, wh, f"{wh.root}/checkpoints/archives", full_month=MASTER_STATE).awaitTermination()
    return wh.live(TABLE)


# The recorded manifest: every archive with its size and SHA-256.
STREAMED_MANIFEST_SQL = """SELECT path AS source_uri, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS source_system,
       regexp_extract(path, '([^/]*)$', 1) AS file_name, CAST(octet_length(content) AS BIGINT) AS size_bytes,
       sha256(content) AS hash_sha256
FROM feed_archives"""
