"""Record a file-ledger row for each archive as it lands.

Each micro-batch fingerprints its archives (size and SHA-256, JVM-side)
and appends the ones not yet recorded to the warehouse's file ledger.  The
query checkpoint makes a restart skip files already processed, and the
anti-join on ``(source_uri, hash_sha256)`` makes a replayed batch append
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yubinflow.operators.ids import number_rows
from yubinflow.schemas import FILE_COLUMNS
from yubinflow.sources.archives import fingerprints, source_of
from yubinflow.sources.warehouse import Warehouse


def landing_stream(spark: SparkSession, root: str, glob: str = "*.zip") -> DataFrame:
    """A stream of archives arriving under ``root`` (binary file source)."""
    return (
        spark.readStream.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def _record_batch(wh: Warehouse, run_id: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        recorded = wh.files().select("source_uri", "hash_sha256")
        new = fingerprints(batch).join(recorded, ["source_uri", "hash_sha256"], "left_anti")
        new = new.dropDuplicates(["source_uri", "hash_sha256"])
        if new.limit(1).count() == 0:
            return
        top = wh.files().agg(F.max("file_id")).first()[0] or 0
        numbered, _ = number_rows(new.drop("source_system"), ["source_uri", "hash_sha256"], int(top), "file_id")
        numbered.withColumn("run_id", F.lit(run_id).cast("long")).select(*FILE_COLUMNS).write.mode(
            "append"
        ).parquet(wh.ledger_path("ingestion_files"))

    return write


def start_manifest_stream(
    archives: DataFrame, wh: Warehouse, run_id: int, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending one ledger row per newly landed archive."""
    writer = archives.writeStream.foreachBatch(_record_batch(wh, run_id)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def recorded_manifest(wh: Warehouse, run_id: int) -> DataFrame:
    """The ledger rows the stream recorded for ``run_id``, in manifest layout."""
    files = wh.files().filter(F.col("run_id") == F.lit(run_id))
    return files.select(
        "source_uri",
        source_of(F.col("source_uri")).alias("source_system"),
        "file_name",
        "size_bytes",
        "hash_sha256",
    )
