"""Snapshot tables, their catalog, the run ledger and the staging table.

Everything lives under one root folder on shared storage:

* ``snapshots/<table>/<snapshot_name>-<random>/`` - one Parquet folder per
  published master, globally sorted by key.  No two publishes share one.
* ``catalog/`` - an append-only Parquet log of publish and drop events.
  The live snapshot of a table is its newest published one, so switching
  readers is the single append of one small file, made only after the
  snapshot is completely written.  Before that, the table's view is set to
  ask this log which of the two snapshots is live.  The append therefore
  switches the warehouse and every reader of the view at once, and a failure
  at any earlier step leaves both on the previous snapshot.
* ``ledger/ingestion_runs`` and ``ledger/ingestion_files`` - append-only
  run and file records; optional: without them nothing is recorded.
* ``staging/landed`` - the short-lived landed rows of one run.

The high-water mark of ids and the last applied month are kept on each
publish event, so a deleted id is never reused and a restart resumes
after the last month applied.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yubinflow.operators.ids import number_rows
from yubinflow.schemas import (
    FILE_COLUMNS,
    FILES_SCHEMA,
    KEY,
    LANDED_SCHEMA,
    MASTER_COLUMNS,
    MASTER_SCHEMA,
    RUN_COLUMNS,
    RUNS_SCHEMA,
    SNAPSHOT_COLUMNS,
)
from yubinflow.session import in_order

logger = logging.getLogger(__name__)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("high_water", T.LongType()),
        T.StructField("last_month", T.StringType()),
    ]
)

STAGING_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + LANDED_SCHEMA.fields
)


@dataclass
class Published:
    snapshot_id: int
    snapshot_name: str
    location: str
    n_rows: int


class Warehouse:
    """Snapshots, catalog, ledger and staging under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        """``buckets`` stores new snapshots hashed by key, so that merging a
        large month needs no shuffle of the master.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._owned: set[str] = set()

    # -- paths -------------------------------------------------------------
    @property
    def catalog_path(self) -> str:
        return f"{self.root}/catalog"

    def ledger_path(self, name: str) -> str:
        return f"{self.root}/ledger/{name}"

    @property
    def staging_path(self) -> str:
        return f"{self.root}/staging/landed"

    # -- file system helpers ----------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def _delete_owned(self, location: str) -> bool:
        """Remove a folder, but only one this object wrote in this run."""
        if location not in self._owned:
            return False
        fs, p = self._fs_path(location)
        fs.delete(p, True)
        self._owned.discard(location)
        return True

    def _read(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    # -- catalog -----------------------------------------------------------
    def events(self) -> DataFrame:
        found = self._read(self.catalog_path, CATALOG_SCHEMA)
        return found if found is not None else self.spark.createDataFrame([], CATALOG_SCHEMA)

    def _append_events(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.catalog_path
        )

    def snapshots(self) -> DataFrame:
        """The catalog in the ``snapshots`` layout: one row per kept snapshot."""
        ev = self.events()
        # Two runs that publish at once can take the same id, never the same folder.
        dropped = ev.filter(F.col("event") == "drop").select("snapshot_id", "location")
        kept = ev.filter(F.col("event") == "publish").join(dropped, ["snapshot_id", "location"], "left_anti")
        newest = kept.groupBy("table_name").agg(F.max(F.struct("snapshot_id", "location")).alias("_live"))
        return kept.join(newest, "table_name").select(
            "snapshot_id",
            "table_name",
            "snapshot_name",
            "created_at",
            "run_id",
            (F.struct("snapshot_id", "location") == F.col("_live")).alias("is_live"),
            "location",
        ).select(*SNAPSHOT_COLUMNS)

    def live_event(self, table: str):
        """The newest kept publish event of ``table`` (one row) or None."""
        ev = self.events()
        dropped = ev.filter(F.col("event") == "drop").select("snapshot_id", "location")
        kept = ev.filter((F.col("event") == "publish") & (F.col("table_name") == table)).join(
            dropped, ["snapshot_id", "location"], "left_anti"
        )
        return kept.orderBy(F.col("snapshot_id").desc(), F.col("location").desc()).limit(1).first()

    def live(self, table: str) -> DataFrame:
        """The live snapshot of ``table`` (an empty master when none)."""
        event = self.live_event(table)
        if event is None:
            return self.spark.createDataFrame([], MASTER_SCHEMA)
        return self._snapshot(event["location"]).select(*MASTER_COLUMNS)

    def _snapshot(self, location: str) -> DataFrame:
        """A snapshot's rows, by its table where there is one, as that knows its buckets."""
        ident = self.statistics_table(location)
        if self.buckets and self.spark.catalog.tableExists(ident):
            return self.spark.table(ident)
        return self.spark.read.parquet(location)

    def high_water(self, table: str) -> int:
        event = self.live_event(table)
        return int(event["high_water"] or 0) if event is not None else 0

    def live_rows(self, table: str) -> int:
        """Rows of the live snapshot, as counted when it was published."""
        event = self.live_event(table)
        return int(event["n_rows"] or 0) if event is not None else 0

    def last_month(self, table: str) -> str | None:
        event = self.live_event(table)
        return event["last_month"] if event is not None else None

    def _last_snapshot_id(self) -> int:
        top = self.events().agg(F.max("snapshot_id")).first()[0]
        return int(top) if top is not None else 0

    def adopt(
        self,
        table: str,
        location: str,
        run_id: int | None = None,
        created_at: datetime | None = None,
        last_month: str | None = None,
    ) -> None:
        """Register existing master data at ``location`` as the live snapshot.

        Nothing is copied and the folder is never removed by this object.
        """
        master = self.spark.read.parquet(location)
        stats = master.agg(F.count("*").alias("n"), F.max("id").alias("h")).first()
        top = self._last_snapshot_id()
        name = f"{table}_adopted_{top + 1:06d}"
        self._append_events(
            [
                (
                    top + 1,
                    table,
                    name,
                    created_at or datetime.now(),
                    run_id,
                    location,
                    "publish",
                    int(stats["n"]),
                    int(stats["h"] or 0),
                    last_month,
                )
            ]
        )

    def import_catalog(self, snapshots: DataFrame) -> None:
        """Seed the catalog with earlier snapshots (names and ids) as published."""
        rows = snapshots.select(
            "snapshot_id",
            "table_name",
            "snapshot_name",
            "created_at",
            "run_id",
            "location",
            F.lit("publish").alias("event"),
            F.lit(None).cast("long").alias("n_rows"),
            F.lit(None).cast("long").alias("high_water"),
            F.lit(None).cast("string").alias("last_month"),
        )
        rows.coalesce(1).write.mode("append").parquet(self.catalog_path)

    def _snapshot_name(self, table: str, day: date) -> str:
        prefix = f"{table}_{day:%Y%m%d}_"
        taken = (
            self.events()
            .filter(F.col("snapshot_name").startswith(prefix))
            .select(F.regexp_extract(F.col("snapshot_name"), r"_(\d+)$", 1).cast("int").alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )
        return f"{prefix}{(taken or 0) + 1:02d}"

    def publish(
        self,
        master: DataFrame,
        table: str,
        run_id: int | None = None,
        high_water: int | None = None,
        last_month: str | None = None,
        now: datetime | None = None,
        n_rows: int | None = None,
    ) -> Published:
        """Write ``master`` as a new snapshot and switch readers to it.

        ``high_water`` is the id mark to keep with it (at least the highest
        id written); pass the carried mark so deleted ids are not reused.
        ``n_rows`` is about how many rows there are, so that large masters are
        sorted in more tasks; without it they are counted first.

        The rows are globally sorted by key, so Parquet row-group statistics
        prune lookups by postal code, or with ``buckets`` sorted in each bucket.
        The row count is observed during the write, not by a second pass.  Table
        statistics are computed through the session catalog.  Only then are
        readers switched.
        """
        now = now or datetime.now()
        name = self._snapshot_name(table, now.date())
        location = f"{self.root}/snapshots/{table}/{name}-{uuid.uuid4().hex[:12]}"
        observed = Observation(f"publish_{name}")
        counts = F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id")
        rows = master.select(*MASTER_COLUMNS)
        self._owned.add(location)
        try:
            if self.buckets:
                dealt = rows.repartition(self.buckets, *KEY).sortWithinPartitions(*KEY).observe(observed, *counts)
                writer = dealt.write.format("parquet").bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", location)
                writer.saveAsTable(self.statistics_table(location))
            else:
                # Observed after the sort, whose sampling reads the rows once more.
                ordered = in_order(rows, *KEY, n_rows=rows.count() if n_rows is None else n_rows)
                ordered.observe(observed, *counts).write.mode("errorifexists").parquet(location)
                self.spark.sql(f"CREATE TABLE {self.statistics_table(location)} USING parquet LOCATION '{location}'")
            self.spark.sql(f"ANALYZE TABLE {self.statistics_table(location)} COMPUTE STATISTICS")
            stats = observed.get
            n_rows = int(stats.get("rows") or 0)
            mark = max(high_water or 0, int(stats.get("max_id") or 0))
            snapshot_id = self._switch(table, name, location, run_id, n_rows, mark, last_month, now)
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.statistics_table(location)}")
            self._delete_owned(location)
            raise
        return Published(snapshot_id, name, location, n_rows)

    def restore(self, table: str, snapshot_name: str, run_id: int | None = None) -> Published:
        """Make a kept snapshot live again, withdrawing all that came after it.

        Nothing is copied.  The last applied month is the snapshot's own, so the
        next sync goes on from there; the id mark stays, so no id is used again.
        """
        kept = self.snapshots().where((F.col("table_name") == table) & (F.col("snapshot_name") == snapshot_name))
        event = self.events().where("event = 'publish'").join(kept.select("snapshot_id", "location"), ["snapshot_id", "location"]).first()
        if event is None:
            raise ValueError(f"{table} has no snapshot {snapshot_name}")
        now, location = datetime.now(), event["location"]
        snapshot_id = self._switch(
            table, snapshot_name, location, run_id, event["n_rows"], self.high_water(table), event["last_month"], now
        )
        return Published(snapshot_id, snapshot_name, location, event["n_rows"])

    def _switch(
        self, table: str, name: str, location: str, run_id: int | None, n_rows: int, mark: int, last_month: str | None, now: datetime
    ) -> int:
        """Switch the warehouse and the readers of the table's view to ``location``."""
        live = self.live_event(table)
        if live is None:
            self._append_events([])  # the view needs a log to ask
        readable = live is not None and self._exists(live["location"])
        self._choosing_view(table, {location, live["location"]} if readable else {location})
        snapshot_id = self._last_snapshot_id() + 1
        try:
            self._append_events([(snapshot_id, table, name, now, run_id, location, "publish", n_rows, mark, last_month)])
        except Exception:
            # The view still names the new files, so they may only go once it doesn't.
            written_here = location in self._owned
            self._owned.discard(location)
            if readable:
                self._choosing_view(table, {live["location"]})
            else:
                self.spark.sql(f"DROP VIEW IF EXISTS `{table}`")
            self._owned |= {location} if written_here else set()
            raise
        try:
            self.spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS SELECT * FROM parquet.`{location}`")
        except Exception:
            # The switch is made; the view that asks the log reads the same rows, only slower.
            logger.warning("the view %s still chooses between two snapshots", table, exc_info=True)
        return snapshot_id

    def _choosing_view(self, table: str, locations: set[str]) -> None:
        """Let the table's view read whichever of the locations the log says is live."""
        live = (
            f"(SELECT max_by(location, struct(snapshot_id, location)) FROM parquet.`{self.catalog_path}` "
            f"WHERE event = 'publish' AND table_name = '{table}')"
        )
        columns = ", ".join(MASTER_COLUMNS)
        parts = [f"SELECT {columns} FROM parquet.`{place}` WHERE {live} = '{place}'" for place in sorted(locations)]
        self.spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS " + " UNION ALL ".join(parts))

    @staticmethod
    def statistics_table(location: str) -> str:
        """The table that holds a snapshot's statistics, named after its folder."""
        return "`" + location.rpartition("/")[2].replace("-", "_") + "`"

    def expire(self, table: str, keep: int = 3) -> list[str]:
        """Drop all but the live snapshot and the newest ``keep`` backups.

        Catalog entries and statistics are dropped for every expired snapshot.
        Files are removed only for snapshots this object wrote in this run; the
        folders of the others are returned for their owner to remove.
        """
        from yubinflow.operators.snapshot_reports import expire_snapshots

        current = self.snapshots().filter(F.col("table_name") == table)
        expired = expire_snapshots(current, keep=keep).join(
            current.filter(~F.col("is_live")).select("snapshot_id", "location"), "snapshot_id"
        )
        rows = expired.collect()  # bounded: one row per expired publish
        if not rows:
            return []
        now = datetime.now()
        self._append_events(
            [
                (r["snapshot_id"], r["table_name"], r["snapshot_name"], now, r["run_id"], r["location"],
                 "drop", None, None, None)
                for r in rows
            ]
        )
        left = []
        # A restored snapshot shares its files with the one that it repeats.
        in_use = {r["location"] for r in self.snapshots().select("location").collect()}
        for r in rows:
            if r["location"] in in_use:
                continue
            if r["location"].startswith(f"{self.root}/snapshots/"):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.statistics_table(r['location'])}")
            if not self._delete_owned(r["location"]):
                left.append(r["location"])
        return left

    # -- ledger ------------------------------------------------------------
    def append_runs(self, runs: DataFrame, files: DataFrame) -> None:
        """Append runs and, after numbering them, their files, given as tables."""
        if not self.has_ledger():
            return
        runs.select(*[F.col(f.name).cast(f.dataType) for f in RUNS_SCHEMA.fields]).write.mode("append").parquet(
            self.ledger_path("ingestion_runs")
        )
        self._append_files(files)

    def create_ledger(self, runs: DataFrame | None = None, files: DataFrame | None = None) -> None:
        """Create the ledger tables, optionally seeded with earlier records."""
        runs = runs if runs is not None else self.spark.createDataFrame([], RUNS_SCHEMA)
        files = files if files is not None else self.spark.createDataFrame([], FILES_SCHEMA)
        runs.select(*RUN_COLUMNS).write.mode("append").parquet(self.ledger_path("ingestion_runs"))
        files.select(*FILE_COLUMNS).write.mode("append").parquet(self.ledger_path("ingestion_files"))

    def runs(self) -> DataFrame | None:
        return self._read(self.ledger_path("ingestion_runs"), RUNS_SCHEMA)

    def files(self) -> DataFrame | None:
        return self._read(self.ledger_path("ingestion_files"), FILES_SCHEMA)

    def has_ledger(self) -> bool:
        return self.runs() is not None and self.files() is not None

    def next_run_id(self) -> int:
        runs = self.runs()
        top = runs.agg(F.max("run_id")).first()[0] if runs is not None else None
        return (int(top) if top is not None else 0) + 1

    def record_run(self, run: dict, files: DataFrame | None = None) -> int | None:
        """Append one run and its fetched files; skip when there is no ledger.

        ``run`` holds the run columns; ``run_id`` defaults to the next free
        id and ``errors`` to ``{}``.  ``files`` has ``source_uri``,
        ``file_name``, ``size_bytes`` and ``hash_sha256``; file ids are
        numbered after the highest one recorded.
        """
        if not self.has_ledger():
            return None
        run_id = run.get("run_id") or self.next_run_id()
        with_id = files.withColumn("run_id", F.lit(run_id).cast("long")) if files is not None else None
        self.record_runs([{**run, "run_id": run_id}], with_id)
        return run_id

    def record_runs(self, runs: list[dict], files: DataFrame | None = None) -> None:
        """Append several runs (each with its ``run_id``) and their files at once.

        ``files`` carries a ``run_id`` column naming the run of each file.
        """
        if not self.has_ledger():
            return
        rows = []
        for run in runs:
            row = {**{c: None for c in RUN_COLUMNS}, "notes": "", "landed_rows": 0, **run}
            if row.get("errors") is None:
                row["errors"] = "{}"
            rows.append(tuple(row[c] for c in RUN_COLUMNS))
        self.spark.createDataFrame(rows, RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.ledger_path("ingestion_runs")
        )
        if files is not None:
            self._append_files(files)

    def record_files(self, files: DataFrame, run_id: int) -> None:
        """Append fetched files to the ledger, if there is one."""
        if self.has_ledger():
            self._append_files(files.withColumn("run_id", F.lit(run_id).cast("long")))

    def _append_files(self, files: DataFrame) -> None:
        top = self.files().agg(F.max("file_id")).first()[0] or 0
        numbered, _ = number_rows(
            files.select("run_id", "source_uri", "file_name", "size_bytes", "hash_sha256"),
            ["run_id", "source_uri", "hash_sha256"],
            int(top),
            column="file_id",
        )
        numbered.select(*FILE_COLUMNS).write.mode("append").parquet(self.ledger_path("ingestion_files"))

    # -- staging -----------------------------------------------------------
    def stage(self, landed: DataFrame) -> DataFrame:
        """Replace the staging rows with ``landed`` and return them as stored."""
        landed.select(*[f.name for f in STAGING_SCHEMA.fields]).write.mode("overwrite").parquet(
            self.staging_path
        )
        return self.spark.read.schema(STAGING_SCHEMA).parquet(self.staging_path)

    def empty_staging(self) -> None:
        self.spark.createDataFrame([], STAGING_SCHEMA).write.mode("overwrite").parquet(
            self.staging_path
        )

    def staged(self) -> DataFrame:
        found = self._read(self.staging_path, STAGING_SCHEMA)
        return found if found is not None else self.spark.createDataFrame([], STAGING_SCHEMA)
