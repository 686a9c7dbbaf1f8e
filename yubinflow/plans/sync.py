"""The sync job: land a month or the full file, apply it, publish, record.

Order of the steps, and why:

1. Land the typed lines in staging, a written table, and count each file's
   lines and rejects during that write, so the feed is parsed once.
2. Check that the files are there and that every line loads.  Any missing
   file or rejected line fails the run before anything is published, and
   the live master stays as it is.
3. Apply the month (upsert, then delete) or build the full master.
4. Publish the result as a new snapshot and switch readers to it; expire
   backups beyond the newest ``keep``.
5. Record the run and its files in the ledger (publish first: a crash in
   between leaves a correct master and a harmless re-run), then empty
   staging.

An error while applying or publishing is recorded as a Failed run with its
message and raised again; staging is emptied and the live master stays.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from yubinflow.functions.periods import DEFAULT_BASE_URI, file_yymm, is_valid_yymm_text, month_file_names, next_yymm
from yubinflow.operators.delta import apply_delta, full_load, landed_to_keys, landed_to_master, reconcile
from yubinflow.operators.validate import typed_flags
from yubinflow.schemas import FULL_FILE, LANDED_FIELDS
from yubinflow.sources.feed import current_lines, month_lines, reject_reason
from yubinflow.sources.warehouse import Warehouse

SUCCEEDED, FAILED = "Succeeded", "Failed"


@dataclass
class RunOutcome:
    run_id: int | None
    mode: str
    yymm: str | None
    status: str
    landed_rows: int
    errors: str
    snapshot: str | None = None


def previous_month_start(day: date) -> date:
    """First day of the month before ``day``: the run's version date."""
    first = day.replace(day=1)
    return (first.replace(year=first.year - 1, month=12) if first.month == 1
            else first.replace(month=first.month - 1))


def errors_document(rejects: DataFrame, missing: list[str], limit: int = 100) -> str:
    """The ledger's error JSON: ``{}`` or count plus the first ``limit`` items.

    Only ``limit`` reject rows reach the Spark driver (a top-k by file and
    line number); the count is an aggregate.
    """
    items = [
        {"stage": "fetch", "file": name, "line": None, "offset": None, "message": "missing"}
        for name in missing
    ]
    n_rejects = rejects.count()
    if n_rejects:
        first = rejects.orderBy("file_name", "line_no").limit(max(limit - len(items), 0)).collect()
        items += [
            {"stage": "land", "file": r["file_name"], "line": r["line_no"],
             "offset": r["byte_offset"], "message": r["reason"]}
            for r in first
        ]
    count = n_rejects + len(missing)
    if count == 0:
        return "{}"
    return json.dumps({"count": count, "items": items[:limit]}, ensure_ascii=False, separators=(",", ":"))


def checked_lines(lines: DataFrame, *file_names: str) -> DataFrame:
    """Current lines of the files with the ``reason`` for which they can't load.

    Lines may bring an ``error`` of their own, from before they were text.
    """
    parsed = current_lines(lines, *file_names)
    if "error" in parsed.columns:
        return parsed.withColumn("reason", F.coalesce("error", reject_reason()))
    return parsed.withColumn("reason", reject_reason())


@contextmanager
def _recording_failure(wh: Warehouse, stage: str, files: DataFrame | None, run: dict) -> Iterator[None]:
    """Record ``run`` as Failed if the steps inside raise an error."""
    try:
        yield
    except Exception as error:
        item = {"stage": stage, "file": None, "line": None, "offset": None, "message": str(error)[:1000]}
        doc = json.dumps({"count": 1, "items": [item]}, ensure_ascii=False, separators=(",", ":"))
        wh.empty_staging()
        wh.record_run({**run, "status": FAILED, "errors": doc, "finished_at": datetime.now()}, files)
        raise


def _landed(parsed: DataFrame) -> DataFrame:
    return typed_flags(parsed).select("file_name", "line_no", *LANDED_FIELDS)


@dataclass
class FileStats:
    """What landed of one file: lines, rejected lines and bytes with line ends."""

    lines: int
    rejected: int
    size: int


def _land(wh: Warehouse, parsed: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, dict[str, FileStats]]:
    """Stage the lines that load; also returns the counts of the files that have lines."""
    seen = Observation("landed")
    counts = []
    for i, name in enumerate(names):
        own = F.col("file_name") == name
        counts += [
            F.count_if(own).alias(f"lines_{i}"),
            F.count_if(own & F.col("reason").isNotNull()).alias(f"rejected_{i}"),
            F.sum(F.when(own, F.octet_length("line") + 2)).alias(f"size_{i}"),
        ]
    staged = wh.stage(_landed(parsed.observe(seen, *counts).where("reason is null")))
    got = seen.get
    stats = {
        name: FileStats(*(int(got.get(f"{part}_{i}") or 0) for part in ("lines", "rejected", "size"))) for i, name in enumerate(names)
    }
    return staged, {name: own for name, own in stats.items() if own.lines}


def _delivered(wh: Warehouse, source: str, stats: dict[str, FileStats]) -> DataFrame:
    """File-ledger rows for the archives that the landed files came in.

    The size is that of the lines.  Lines carry no archive bytes, so the hash
    is '', the ledger's value for an unknown one.
    """
    base = DEFAULT_BASE_URI.format(source_system=source)
    names = {name: name.removesuffix("csv") + "zip" for name in stats}
    rows = [(base + names[name], names[name], own.size, "") for name, own in stats.items()]
    return wh.spark.createDataFrame(rows, "source_uri string, file_name string, size_bytes long, hash_sha256 string")


def _run_row(source: str, mode: str, as_of: date, started: datetime, status: str,
             landed: int, errors: str, run_id: int | None, notes: str = "") -> dict:
    return {
        "run_id": run_id,
        "source_system": source,
        "version_date": previous_month_start(as_of),
        "mode": mode,
        "started_at": started,
        "finished_at": datetime.now(),
        "status": status,
        "landed_rows": landed,
        "notes": notes,
        "errors": errors,
    }


def sync_delta_month(
    wh: Warehouse,
    lines: DataFrame,
    yymm: str,
    table: str = "postal_codes",
    source: str = "postal_utf",
    run_id: int | None = None,
    as_of: date | None = None,
    files: DataFrame | None = None,
    keep: int = 3,
    order: str = "add_del",
    notes: str = "",
    arrived: Collection[str] = (),
) -> RunOutcome:
    """Apply month ``yymm`` of ``lines`` to the live master of ``table``.

    ``files`` are the fetched archives to record with the run, by default those
    that the lines came in.  A file without lines counts as missing unless
    ``arrived`` names it.
    """
    started = datetime.now()
    as_of = as_of or date.today()
    if run_id is None and wh.has_ledger():
        run_id = wh.next_run_id()
    add, dele = names = month_file_names(yymm)
    parsed = checked_lines(lines, *names)
    with _recording_failure(wh, "land", files, _run_row(source, "diff", as_of, started, FAILED, 0, "{}", run_id, notes)):
        staged, stats = _land(wh, parsed, names)
    files = files if files is not None else _delivered(wh, source, stats)
    missing = [name for name in names if name not in stats and name not in arrived]
    landed_rows = sum(own.lines for own in stats.values())
    if missing or any(own.rejected for own in stats.values()):
        doc = errors_document(parsed.filter(F.col("reason").isNotNull()), missing)
        wh.empty_staging()
        wh.record_run(_run_row(source, "diff", as_of, started, FAILED, landed_rows, doc, run_id, notes), files)
        return RunOutcome(run_id, "diff", yymm, FAILED, landed_rows, doc)
    n_add, n_del = (stats[name].lines if name in stats else 0 for name in names)
    notes = notes or f"{n_add} add rows, {n_del} del rows"
    run = _run_row(source, "diff", as_of, started, SUCCEEDED, landed_rows, "{}", run_id, notes)
    with _recording_failure(wh, "apply", files, run):
        result = apply_delta(
            wh.live(table),
            landed_to_master(staged.filter(F.col("file_name") == add)),
            landed_to_keys(staged.filter(F.col("file_name") == dele)),
            order=order,
            run_id=run_id,
            high_water=wh.high_water(table),
        )
    with _recording_failure(wh, "publish", files, run):
        # An older month applied again doesn't move the mark back.
        last_month = max(yymm, wh.last_month(table) or yymm)
        published = wh.publish(
            result.master, table, run_id=run_id, high_water=result.high_water, last_month=last_month,
            n_rows=wh.live_rows(table) + result.inserted,
        )
    wh.expire(table, keep=keep)
    wh.record_run({**run, "finished_at": datetime.now()}, files)
    wh.empty_staging()
    return RunOutcome(run_id, "diff", yymm, SUCCEEDED, landed_rows, "{}", published.snapshot_name)


def sync_full_refresh(
    wh: Warehouse,
    lines: DataFrame,
    table: str = "postal_codes",
    source: str = "postal_utf",
    run_id: int | None = None,
    as_of: date | None = None,
    files: DataFrame | None = None,
    keep: int = 3,
    last_month: str | None = None,
    keep_ids: bool = False,
) -> RunOutcome:
    """Bring the master in line with the full file alone and publish it.

    An empty or rejected full file is refused: the run is Failed and the
    live master stays.  ``last_month`` is the month whose state the file has,
    by default the one before ``as_of``; later months are applied to it.

    The master is built anew, with new ids.  With ``keep_ids`` only the rows that
    differ are inserted, updated or deleted, and the run's notes count them.
    """
    started = datetime.now()
    as_of = as_of or date.today()
    if run_id is None and wh.has_ledger():
        run_id = wh.next_run_id()
    parsed = checked_lines(lines, FULL_FILE)
    with _recording_failure(wh, "land", files, _run_row(source, "full", as_of, started, FAILED, 0, "{}", run_id)):
        staged, stats = _land(wh, parsed, (FULL_FILE,))
    files = files if files is not None else _delivered(wh, source, stats)
    own = stats.get(FULL_FILE, FileStats(0, 0, 0))
    if own.lines == 0 or own.rejected:
        missing = [FULL_FILE] if own.lines == 0 else []
        doc = errors_document(parsed.filter(F.col("reason").isNotNull()), missing)
        wh.empty_staging()
        wh.record_run(_run_row(source, "full", as_of, started, FAILED, own.lines, doc, run_id), files)
        return RunOutcome(run_id, "full", None, FAILED, own.lines, doc)
    run = _run_row(source, "full", as_of, started, SUCCEEDED, own.lines, "{}", run_id)
    last_month = last_month or previous_month_start(as_of).strftime("%y%m")
    before, mark, inserted = wh.live(table), wh.high_water(table), 0
    with _recording_failure(wh, "apply", files, run):
        if keep_ids:
            merged = reconcile(before, landed_to_master(staged), run_id=run_id, high_water=mark)
            master, high_water, inserted = merged.master, merged.high_water, merged.inserted
        else:
            master, high_water = full_load(staged, run_id=run_id, n_rows=own.lines), own.lines
    with _recording_failure(wh, "publish", files, run):
        n_before = before.count() if keep_ids else 0
        published = wh.publish(
            master, table, run_id=run_id, high_water=high_water, last_month=last_month, n_rows=own.lines
        )
    if keep_ids:
        updated = wh.live(table).where((F.col("run_id") == run_id) & (F.col("id") <= mark)).count()
        deleted = n_before - (published.n_rows - inserted)
        run["notes"] = f"{inserted} rows inserted, {updated} updated, {deleted} deleted"
    wh.expire(table, keep=keep)
    wh.record_run({**run, "finished_at": datetime.now()}, files)
    wh.empty_staging()
    return RunOutcome(run_id, "full", None, SUCCEEDED, own.lines, "{}", published.snapshot_name)


def roll_back(wh: Warehouse, snapshot_name: str, table: str = "postal_codes", source: str = "postal_utf", as_of: date | None = None) -> None:
    """Make a backup the live master again and record that as a run.

    The next catch-up goes on after the month that the backup stands for.
    """
    started = datetime.now()
    run_id = wh.next_run_id() if wh.has_ledger() else None
    restored = wh.restore(table, snapshot_name, run_id=run_id)
    notes = f"rolled back to {snapshot_name}"
    wh.record_run(_run_row(source, "full", as_of or date.today(), started, SUCCEEDED, restored.n_rows, "{}", run_id, notes))


def catch_up_months(
    wh: Warehouse,
    lines: DataFrame,
    table: str = "postal_codes",
    source: str = "postal_utf",
    after: str | None = None,
    as_of: date | None = None,
    files: DataFrame | None = None,
    until: str | None = None,
) -> list[RunOutcome]:
    """Apply every month after the last applied one, in order, until one fails.

    Months run from the one after ``after`` (default: the live snapshot's
    last month) up to ``until`` or the newest month with a file; the first month that
    is missing a file or has a rejected line is recorded as Failed and
    ends the catch-up, leaving it and later months unapplied.  ``files`` are
    fetched archives, also those that hold no line; each run records those of
    its month.
    """
    last = after or wh.last_month(table)
    if last is None:
        raise ValueError("no applied month to continue from")
    arrived: set[str] = set()
    if files is not None:  # two archive names a month
        arrived = {row["file_name"].removesuffix("zip") + "csv" for row in files.select("file_name").distinct().collect()}
    named = month_lines(lines).select("yymm")
    if files is not None:
        named = named.unionByName(files.select(file_yymm(F.col("file_name")).alias("yymm")))
    newest = until or named.agg(F.max("yymm")).first()[0]
    outcomes: list[RunOutcome] = []
    month = next_yymm(last)
    if newest is not None and month < newest:
        # Each month reads its lines twice, and most of a feed is the full file.
        pending = month_lines(lines).where(F.col("yymm").between(month, newest))
        lines = pending.select(*lines.columns).checkpoint(eager=True)
    while newest is not None and month <= newest:
        own = files.filter(F.col("file_name").isin(*month_file_names(month, "zip"))) if files is not None else None
        outcome = sync_delta_month(wh, lines, month, table=table, source=source, as_of=as_of, files=own, arrived=arrived)
        outcomes.append(outcome)
        if outcome.status != SUCCEEDED:
            break
        month = next_yymm(month)
    return outcomes


def sync(
    spark: SparkSession,
    wh: Warehouse,
    lines: DataFrame,
    today: date,
    full: bool = False,
    yymm: str | None = None,
    table: str = "postal_codes",
    source: str = "postal_utf",
) -> RunOutcome:
    """Run one sync from its options.

    Precedence: ``full``, then an explicit ``yymm``, then a full load when
    the master is empty, else last month's delta.  An invalid ``yymm`` is
    recorded as a Failed run and nothing is applied.
    """
    if full:
        return sync_full_refresh(wh, lines, table=table, source=source, as_of=today)
    if yymm is not None:
        if not is_valid_yymm_text(yymm):
            doc = json.dumps(
                {"count": 1, "items": [{"stage": "options", "file": None, "line": None,
                                        "offset": None, "message": f"invalid month {yymm!r}"}]},
                separators=(",", ":"),
            )
            run_id = wh.record_run(
                _run_row(source, "diff", today, datetime.now(), FAILED, 0, doc, None)
            )
            return RunOutcome(run_id, "diff", yymm, FAILED, 0, doc)
        return sync_delta_month(wh, lines, yymm, table=table, source=source, as_of=today)
    if wh.live_event(table) is None or wh.live(table).limit(1).count() == 0:
        return sync_full_refresh(wh, lines, table=table, source=source, as_of=today)
    return sync_delta_month(
        wh, lines, previous_month_start(today).strftime("%y%m"), table=table, source=source, as_of=today
    )
