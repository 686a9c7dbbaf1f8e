"""Validate feed lines continuously as files land.

Each micro-batch adds its rejected lines to a Parquet reject table, but for
those already there.  So every rejected line is reported once, however late it
arrives and whether or not a batch is repeated after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yubinflow.schemas import FEED_LINE_SCHEMA
from yubinflow.sources.feed import LINE_ID, parse_lines, reject_reason

REJECT_SCHEMA = "file_name string, arrived_at timestamp_ntz, line_no long, byte_offset long, reason string"


def table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files ``<folder>/<name>.parquet`` (and later arrivals)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected feed lines with their reason, each line once."""
    parsed = parse_lines(lines).withColumn("reason", reject_reason())
    return (
        parsed.filter(F.col("reason").isNotNull())
        .dropDuplicates(LINE_ID)
        .select("file_name", "arrived_at", "line_no", "byte_offset", "reason")
    )


def start_line_validation(
    lines: DataFrame, reject_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the validation stream writing to ``reject_table``."""

    def add_new(batch: DataFrame, batch_id: int) -> None:
        rejects = rejected_lines(batch)
        reported = batch.sparkSession.read.schema(rejects.schema).parquet(reject_table)
        rejects.join(reported, LINE_ID, "left_anti").write.mode("append").parquet(reject_table)

    empty = lines.sparkSession.createDataFrame([], REJECT_SCHEMA)
    empty.write.mode("append").parquet(reject_table)
    writer = lines.writeStream.foreachBatch(add_new).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def validate_lines_stream(spark: SparkSession, folder: str, reject_table: str, checkpoint: str) -> DataFrame:
    """Run the validation over everything that has landed; the reject table."""
    query = start_line_validation(
        table_stream(spark, folder, "feed_lines", FEED_LINE_SCHEMA), reject_table, checkpoint
    )
    query.awaitTermination()
    return spark.read.parquet(reject_table)
