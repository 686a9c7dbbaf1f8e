"""Apply feed months as their files arrive, in YYMM order, exactly once.

Each micro-batch of feed lines is appended to a pending table (partitioned
by month, written per batch id so a replayed batch overwrites itself).
Then the arrivals are replayed in ``arrived_at`` order over delivery
summaries only - one row per delivery with whether it has a rejected
line - to decide which months become applicable and with which
deliveries: a month applies once both its files have arrived and every
earlier month is applied, using each file's latest delivery at that
moment; a month with a rejected line waits for a new delivery and blocks
later months.  Applicable months are then synced one by one (publish a
snapshot, record the run).  The last applied month is kept on the
published snapshot, so a restart or a replayed old month is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from yubinflow.functions.periods import next_yymm
from yubinflow.plans.sync import FAILED, SUCCEEDED, sync_delta_month
from yubinflow.schemas import FEED_LINE_SCHEMA
from yubinflow.sources.feed import parse_lines, reject_reason, with_file_info
from yubinflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Delivery:
    file_name: str
    arrived_at: datetime
    yymm: str
    kind: str
    rejected: bool


def plan_months(deliveries: list[Delivery], last_applied: str) -> list[tuple[str, str, Delivery, Delivery]]:
    """Replay arrivals in order; the months to apply or to fail, with their deliveries.

    Returns ``(action, yymm, add, del)`` tuples, ``action`` being 'apply' or
    'fail'.  A failed pair of deliveries is reported once.
    """
    latest: dict[tuple[str, str], Delivery] = {}
    actions, failed = [], set()
    due = next_yymm(last_applied)
    for d in sorted(deliveries, key=lambda x: (x.arrived_at, x.file_name)):
        if d.yymm <= last_applied:
            continue
        latest[(d.yymm, d.kind)] = d
        while True:
            add, dele = latest.get((due, "add")), latest.get((due, "del"))
            if add is None or dele is None:
                break
            if add.rejected or dele.rejected:
                if (add, dele) not in failed:
                    failed.add((add, dele))
                    actions.append(("fail", due, add, dele))
                break
            actions.append(("apply", due, add, dele))
            due = next_yymm(due)
    return actions


class MonthSync:
    """The foreachBatch body: stage arrivals, plan and apply months."""

    def __init__(self, wh: Warehouse, table: str = "postal_codes", source: str = "postal_utf"):
        self.wh = wh
        self.table = table
        self.source = source

    @property
    def pending_path(self) -> str:
        return f"{self.wh.root}/pending/lines"

    def _pending(self) -> DataFrame:
        schema = T.StructType(
            FEED_LINE_SCHEMA.fields
            + [T.StructField("batch_id", T.LongType()), T.StructField("yymm", T.StringType())]
        )
        return self.wh.spark.read.schema(schema).parquet(self.pending_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        last = self.wh.last_month(self.table)
        if last is None:
            raise ValueError(f"{self.table} has no applied month to continue from")
        months = with_file_info(batch).filter(F.col("yymm").isNotNull() & (F.col("yymm") > F.lit(last)))
        months.drop("kind").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id", "yymm").parquet(self.pending_path)
        self.apply_ready()

    def apply_ready(self) -> None:
        """Apply every month that the arrivals so far make applicable."""
        last = self.wh.last_month(self.table)
        try:
            pending = self._pending().filter(F.col("yymm") > F.lit(last))
        except AnalysisException:
            return
        summary = (
            parse_lines(pending.drop("batch_id"))
            .withColumn("kind", F.regexp_extract("file_name", r"^utf_(add|del)_", 1))
            .groupBy("file_name", "arrived_at", "yymm", "kind")
            .agg(F.bool_or(reject_reason().isNotNull()).alias("rejected"))
            .collect()  # one row per delivery, not per line
        )
        deliveries = [Delivery(r["file_name"], r["arrived_at"], r["yymm"], r["kind"], r["rejected"]) for r in summary]
        for action, yymm, add, dele in plan_months(deliveries, last):
            note = (
                f"deliveries {add.file_name}@{add.arrived_at.isoformat()} "
                f"{dele.file_name}@{dele.arrived_at.isoformat()}"
            )
            if action == "fail" and self._already_failed(note):
                continue
            chosen = pending.filter(
                ((F.col("file_name") == add.file_name) & (F.col("arrived_at") == F.lit(add.arrived_at)))
                | ((F.col("file_name") == dele.file_name) & (F.col("arrived_at") == F.lit(dele.arrived_at)))
            ).drop("batch_id", "yymm")
            outcome = sync_delta_month(self.wh, chosen, yymm, table=self.table, source=self.source, notes=note)
            if action == "apply" and outcome.status != SUCCEEDED:
                break

    def _already_failed(self, note: str) -> bool:
        runs = self.wh.runs()
        if runs is None:
            return False
        return runs.filter((F.col("status") == FAILED) & (F.col("notes") == note)).limit(1).count() > 0


def start_sync_stream(
    lines: DataFrame, wh: Warehouse, checkpoint: str, table: str = "postal_codes",
    source: str = "postal_utf", available_now: bool = True,
) -> StreamingQuery:
    """Start the month-by-month sync over a stream of feed lines."""
    writer = lines.writeStream.foreachBatch(MonthSync(wh, table, source)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    return writer.start()
