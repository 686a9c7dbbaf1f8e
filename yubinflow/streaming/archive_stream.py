"""Keep a master up to date from ZIP archives as they land.

Each micro-batch first saves its archives (under its batch id, so that a batch
that is repeated after a stop overwrites itself).  Then the next run that is due
is looked for: the full archive for a table without a snapshot, else the add and
del archives of the month after the last applied one.  A run whose archives are
all there is synced and the next one is looked for; a run that waits for an
archive, or that fails, holds up all later ones until more archives land.

The last applied month is kept on the published snapshot and every archive's hash
in the file ledger, so a restart applies no month and records no archive twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from yubinflow.functions.periods import month_file_names, next_yymm
from yubinflow.plans.archive_jobs import archive_feed_lines
from yubinflow.plans.sync import SUCCEEDED, sync_delta_month, sync_full_refresh
from yubinflow.schemas import FULL_ARCHIVE
from yubinflow.sources.archives import file_name_of, fingerprints
from yubinflow.sources.warehouse import Warehouse

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class ArchiveSync:
    """The foreachBatch body: save arrivals, apply what is due, record every archive once."""

    def __init__(self, wh: Warehouse, full_month: str, table: str = "postal_codes", source: str = "postal_utf"):
        self.wh = wh
        self.full_month = full_month
        self.table = table
        self.source = source

    @property
    def landed_path(self) -> str:
        return f"{self.wh.root}/pending/archives"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = [F.col(f.name).cast(f.dataType) for f in ARCHIVE_SCHEMA.fields[:-1]]
        batch.select(*columns, F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(self.landed_path)
        self.apply_due()
        # What no run has used yet is recorded without one.
        self.wh.record_files(self._unrecorded(self._landed()), run_id=0)

    def apply_due(self) -> None:
        """Sync every run whose archives are all there, in order, until one fails."""
        while True:
            last = self.wh.last_month(self.table)
            names = month_file_names(next_yymm(last), "zip") if last else (FULL_ARCHIVE,)
            own = self._landed().where(F.col("file_name").isin(*names))
            if own.select("file_name").distinct().count() < len(names):
                return
            lines = archive_feed_lines(own).checkpoint(eager=True)
            files = self._unrecorded(own).checkpoint(eager=True)
            common = {"table": self.table, "source": self.source, "files": files}
            if last:
                arrived = [name.removesuffix("zip") + "csv" for name in names]
                outcome = sync_delta_month(self.wh, lines, next_yymm(last), arrived=arrived, **common)
            else:
                outcome = sync_full_refresh(self.wh, lines, last_month=self.full_month, **common)
            if outcome.status != SUCCEEDED:
                return

    def _landed(self) -> DataFrame:
        """All archives so far; of one that landed again at its path, the latest."""
        archives = self.wh.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.landed_path)
        latest = archives.groupBy("path").agg(F.max(F.struct("modification_time", "batch_id")).alias("latest"))
        kept = archives.join(latest, "path").where(F.struct("modification_time", "batch_id") == F.col("latest"))
        return kept.drop("latest", "batch_id").withColumn("file_name", file_name_of(F.col("path")))

    def _unrecorded(self, archives: DataFrame) -> DataFrame:
        found = fingerprints(archives.drop("file_name")).drop("source_system")
        recorded = self.wh.files()
        return found if recorded is None else found.join(recorded, ["source_uri", "hash_sha256"], "left_anti")


def start_archive_sync(
    archives: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    full_month: str,
    table: str = "postal_codes",
    source: str = "postal_utf",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the sync over a stream of archives in the layout of a binary file listing.

    ``full_month`` is the month whose state the full archive has.
    """
    writer = archives.writeStream.foreachBatch(ArchiveSync(wh, full_month, table, source)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    return writer.start()
