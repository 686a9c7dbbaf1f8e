"""Ledger, request and snapshot-catalog jobs over a folder of tables.

The ``*_SQL`` constants state each result in DuckDB SQL over views named
after the tables.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from yubinflow.operators import ledger_reports as lr
from yubinflow.operators import requests as rq
from yubinflow.operators import snapshot_reports as sr
from yubinflow.sources.tables import read_table

# Start time given to run rows completed with defaults.
DEFAULT_NOW = datetime(2025, 7, 1, 0, 0, 0)
# Default filters of the run and file history.
RUN_SOURCE, RUN_STATUS = "postal_utf", "Failed"
RUN_SINCE, RUN_UNTIL = datetime(2024, 6, 1), datetime(2025, 1, 1)
FILE_NAME = "utf_add_2409.zip"
# The day for which freshness is reported.
FRESHNESS_DAY = date(2025, 7, 31)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def apply_defaults_job(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Run rows reduced to id, source and status, completed with defaults."""
    partial = _t(spark, folder, "ingestion_runs").select("run_id", "source_system", "status")
    return lr.apply_defaults(partial, now=now)


def find_runs_job(
    spark: SparkSession,
    folder: str,
    source_system: str | None = RUN_SOURCE,
    status: str | None = RUN_STATUS,
    since: datetime | None = RUN_SINCE,
    until: datetime | None = RUN_UNTIL,
) -> DataFrame:
    """Run history filtered by source, status and start time."""
    return lr.find_runs(_t(spark, folder, "ingestion_runs"), source_system, status, since, until)


def find_files_job(
    spark: SparkSession, folder: str, run_id: int | None = None, file_name: str | None = FILE_NAME
) -> DataFrame:
    """File history by run or by file name."""
    return lr.find_files(_t(spark, folder, "ingestion_files"), run_id, file_name)


def load_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows, files, bytes, duration and throughput."""
    return lr.load_metrics(_t(spark, folder, "ingestion_runs"), _t(spark, folder, "ingestion_files"))


def run_duration_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate run duration percentiles per source and mode."""
    return lr.run_duration_percentiles(_t(spark, folder, "ingestion_runs"))


def source_health_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: failures, failure rate and failures since the last success."""
    return lr.source_health(_t(spark, folder, "ingestion_runs"))


def source_freshness_job(spark: SparkSession, folder: str, today: date = FRESHNESS_DAY) -> DataFrame:
    """Per source: the last month synced against the month expected today."""
    return lr.source_freshness(_t(spark, folder, "ingestion_runs"), today)


def retry_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per source and feed month."""
    return lr.retry_chains(_t(spark, folder, "ingestion_files"), _t(spark, folder, "ingestion_runs"))


def last_applied_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest successfully synced month per source."""
    return lr.last_applied_month(_t(spark, folder, "ingestion_runs"))


def missing_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Months without a successful run inside each source's range."""
    return lr.missing_months(_t(spark, folder, "ingestion_runs"))


def republished_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """URIs fetched with different contents."""
    return lr.republished_files(_t(spark, folder, "ingestion_files"))


def missing_run_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs missing an archive their mode and month require."""
    return lr.missing_run_files(_t(spark, folder, "ingestion_runs"), _t(spark, folder, "ingestion_files"))


def ledger_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run rows that break the ledger's rules."""
    return lr.ledger_anomalies(_t(spark, folder, "ingestion_runs"))


def run_error_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """The runs' JSON error documents, one row per item."""
    return lr.run_error_items(_t(spark, folder, "ingestion_runs"))


def run_lineage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with their files and the master rows they wrote."""
    return lr.run_lineage(
        _t(spark, folder, "ingestion_runs"),
        _t(spark, folder, "ingestion_files"),
        _t(spark, folder, "postal_codes"),
    )


def orphan_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose run id names no run."""
    return lr.orphan_rows(
        _t(spark, folder, "postal_codes"),
        _t(spark, folder, "ingestion_files"),
        _t(spark, folder, "snapshots"),
        _t(spark, folder, "ingestion_runs"),
    )


def target_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's target month and version date."""
    return rq.target_period(_t(spark, folder, "sync_requests"))


def resolve_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's mode and month."""
    resolved = rq.resolve_mode(_t(spark, folder, "sync_requests"), _t(spark, folder, "ingestion_runs"))
    return resolved.select("request_id", "mode", "yymm", "version_date")


def feed_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """The archives each request's run expects, with download URIs."""
    return rq.feed_names(_t(spark, folder, "sync_requests"), _t(spark, folder, "ingestion_runs"))


def current_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """The live snapshot of each table."""
    return sr.current_snapshot(_t(spark, folder, "snapshots"))


def expire_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backups beyond the newest three of each table."""
    return sr.expire_snapshots(_t(spark, folder, "snapshots"))


_SECONDS = "date_diff('microsecond', started_at, finished_at) / 1000000.0"
_VALID = "regexp_full_match(yymm, '[0-9]{2}(0[1-9]|1[0-2])')"
_PREV = "CAST(date_trunc('month', CAST(requested_at AS DATE)) - INTERVAL 1 MONTH AS DATE)"

# Run rows completed with the ledger defaults.
RUNS_WITH_DEFAULTS_SQL = f"""SELECT run_id, source_system, CAST(NULL AS DATE) AS version_date, '' AS mode,
       TIMESTAMP '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}' AS started_at, CAST(NULL AS TIMESTAMP) AS finished_at,
       status, CAST(0 AS BIGINT) AS landed_rows, '' AS notes, '{{}}' AS errors
FROM ingestion_runs"""

# Failed main-feed runs started in the second half of 2024.
RUN_HISTORY_SQL = f"""SELECT * FROM ingestion_runs WHERE source_system = '{RUN_SOURCE}'
  AND status = '{RUN_STATUS}' AND started_at >= TIMESTAMP '{RUN_SINCE:%Y-%m-%d %H:%M:%S}'
  AND started_at < TIMESTAMP '{RUN_UNTIL:%Y-%m-%d %H:%M:%S}'"""

# Fetches of one archive name.
FILE_HISTORY_SQL = f"SELECT * FROM ingestion_files WHERE file_name = '{FILE_NAME}'"

# Per-run load figures.
LOAD_METRICS_SQL = f"""SELECT r.run_id, source_system, mode, status, landed_rows,
       coalesce(f.files, 0) AS files, coalesce(f.bytes, 0) AS bytes,
       {_SECONDS} AS duration_seconds,
       CASE WHEN {_SECONDS} > 0 THEN landed_rows / ({_SECONDS}) END AS rows_per_second
FROM ingestion_runs r LEFT JOIN (SELECT run_id, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
                                 FROM ingestion_files GROUP BY 1) f USING (run_id)"""

# Failure figures per source.
SOURCE_HEALTH_SQL = """WITH s AS (SELECT source_system, count(*) AS n_runs,
              count(*) FILTER (WHERE status = 'Failed') AS failed,
              count(*) FILTER (WHERE status = '') AS unfinished,
              max(finished_at) FILTER (WHERE status = 'Succeeded') AS last_success_at,
              max(run_id) FILTER (WHERE status = 'Succeeded') AS last_ok
       FROM ingestion_runs GROUP BY 1)
SELECT source_system, n_runs, failed, unfinished, failed / n_runs AS failure_rate, last_success_at,
       (SELECT count(*) FROM ingestion_runs r WHERE r.source_system = s.source_system
          AND r.status = 'Failed' AND (s.last_ok IS NULL OR r.run_id > s.last_ok)) AS failed_since_success
FROM s"""

# Attempts per source and feed month.
RETRY_CHAINS_SQL = r"""WITH rm AS (SELECT DISTINCT run_id,
         regexp_extract(file_name, '^utf_(add|del)_([0-9]{4})\.(csv|zip)$', 2) AS yymm
       FROM ingestion_files WHERE regexp_matches(file_name, '^utf_(add|del)_([0-9]{4})\.(csv|zip)$'))
SELECT source_system, yymm, count(*) AS attempts, count(*) FILTER (WHERE status = 'Failed') AS failed,
       bool_or(status = 'Succeeded') AS succeeded, min(started_at) AS first_started_at,
       max(run_id) AS last_run_id
FROM rm JOIN ingestion_runs USING (run_id) GROUP BY ALL"""

# Latest successful version date per source.
LAST_APPLIED_SQL = """WITH ok AS (SELECT * FROM ingestion_runs WHERE status = 'Succeeded'),
lv AS (SELECT source_system, max(version_date) AS v FROM ok GROUP BY 1)
SELECT lv.source_system, lv.v AS last_version_date,
       (SELECT max(run_id) FROM ok WHERE ok.source_system = lv.source_system AND ok.version_date = lv.v)
         AS last_run_id,
       (SELECT count(*) FROM ok WHERE ok.source_system = lv.source_system) AS succeeded_runs
FROM lv WHERE lv.v IS NOT NULL"""

# Months without a successful run inside each source's range.
MISSING_MONTHS_SQL = """WITH m AS (SELECT DISTINCT source_system, CAST(date_trunc('month', version_date) AS DATE) AS v
       FROM ingestion_runs WHERE status = 'Succeeded' AND version_date IS NOT NULL),
s AS (SELECT source_system, min(v) AS lo, max(v) AS hi FROM m GROUP BY 1),
cal AS (SELECT source_system, lo, hi, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS v
        FROM s)
SELECT source_system, v AS version_date FROM cal
WHERE v > lo AND v < hi AND NOT EXISTS (
  SELECT 1 FROM m WHERE m.source_system = cal.source_system AND m.v = cal.v)"""

# URIs fetched with two or more distinct hashes.
REPUBLISHED_SQL = """SELECT source_uri, min(file_name) AS file_name, count(DISTINCT lower(hash_sha256)) AS n_hashes,
       count(*) AS fetches, min(file_id) AS first_file_id, max(file_id) AS last_file_id
FROM ingestion_files WHERE hash_sha256 <> '' GROUP BY 1
HAVING count(DISTINCT lower(hash_sha256)) >= 2"""

# Required archives absent from each run's files.
MISSING_RUN_FILES_SQL = """WITH e AS (
  SELECT run_id, source_system, status, 'utf_ken_all.zip' AS file_name FROM ingestion_runs WHERE mode = 'full'
  UNION ALL
  SELECT run_id, source_system, status, 'utf_' || k || '_' || strftime(version_date, '%y%m') || '.zip'
  FROM ingestion_runs, (VALUES ('add'), ('del')) t(k) WHERE mode = 'diff' AND version_date IS NOT NULL)
SELECT run_id, source_system, status, file_name FROM e WHERE NOT EXISTS (
  SELECT 1 FROM ingestion_files f WHERE f.run_id = e.run_id AND f.file_name = e.file_name)"""

_ANOMALIES = {
    "no_finish": "finished_at IS NULL",
    "finish_before_start": "finished_at < started_at",
    "no_start": "started_at IS NULL",
    "bad_status": "status NOT IN ('Succeeded', 'Failed')",
    "bad_mode": "mode NOT IN ('full', 'diff')",
    "no_version_date": "version_date IS NULL",
    "failed_without_errors": "status = 'Failed' AND errors = '{}'",
    "succeeded_with_errors": "status = 'Succeeded' AND errors <> '{}'",
    "bad_version_date": "day(version_date) <> 1",
}

# One row per run and broken rule.
LEDGER_ANOMALIES_SQL = " UNION ALL ".join(
    f"SELECT run_id, '{name}' AS anomaly FROM ingestion_runs WHERE {cond}"
    for name, cond in _ANOMALIES.items()
)

# Error document items of each run.
RUN_ERROR_ITEMS_SQL = """WITH v AS (SELECT run_id, CAST(errors AS JSON) AS j FROM ingestion_runs
           WHERE json_valid(errors) AND json_type(errors, '$.items') = 'ARRAY'),
items AS (SELECT run_id, CAST(json_extract(j, '$.count') AS BIGINT) AS declared_count,
                 unnest(CAST(json_extract(j, '$.items') AS JSON[])) AS item,
                 generate_subscripts(CAST(json_extract(j, '$.items') AS JSON[]), 1) AS item_no
          FROM v)
SELECT run_id, CAST(item_no AS INTEGER) AS item_no, declared_count, item ->> 'stage' AS stage,
       item ->> 'file' AS file_name, CAST(item ->> 'line' AS BIGINT) AS line_no,
       CAST(item ->> 'offset' AS BIGINT) AS byte_offset, item ->> 'message' AS message
FROM items"""

# Runs with their files and the master rows they wrote.
RUN_LINEAGE_SQL = """WITH w AS (SELECT run_id, count(*) AS n FROM postal_codes WHERE run_id IS NOT NULL GROUP BY 1)
SELECT r.run_id, r.source_system, r.mode, r.status, r.version_date, f.file_id, f.file_name,
       f.hash_sha256, coalesce(w.n, 0) AS master_rows
FROM ingestion_runs r LEFT JOIN ingestion_files f ON f.run_id = r.run_id
     LEFT JOIN w ON w.run_id = r.run_id"""

# Rows of three tables whose run id names no run.
ORPHAN_ROWS_SQL = """SELECT 'postal_codes' AS table_name, id AS row_id, run_id FROM postal_codes c
WHERE run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ingestion_runs r WHERE r.run_id = c.run_id)
UNION ALL
SELECT 'ingestion_files', file_id, run_id FROM ingestion_files c
WHERE run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ingestion_runs r WHERE r.run_id = c.run_id)
UNION ALL
SELECT 'snapshots', snapshot_id, run_id FROM snapshots c
WHERE run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ingestion_runs r WHERE r.run_id = c.run_id)"""

# Target month and version date per request.
TARGET_PERIOD_SQL = f"""SELECT request_id,
       CASE WHEN yymm IS NULL THEN strftime({_PREV}, '%y%m') WHEN {_VALID} THEN yymm END AS yymm,
       {_PREV} AS version_date, yymm IS NULL OR {_VALID} AS valid
FROM sync_requests"""

_RESOLVED = f"""fo AS (SELECT source_system, min(started_at) AS first_ok FROM ingestion_runs
       WHERE status = 'Succeeded' AND started_at IS NOT NULL GROUP BY 1),
q AS (SELECT r.*, fo.first_ok IS NULL OR fo.first_ok >= r.requested_at AS empty,
             coalesce(force_full, false) AS forced, {_VALID} AS valid, {_PREV} AS prev
      FROM sync_requests r LEFT JOIN fo USING (source_system)),
rm AS (SELECT request_id, source_system, prev AS version_date,
              CASE WHEN forced THEN 'full' WHEN yymm IS NOT NULL THEN CASE WHEN valid THEN 'diff' END
                   WHEN empty THEN 'full' ELSE 'diff' END AS mode,
              CASE WHEN forced THEN NULL WHEN yymm IS NOT NULL THEN CASE WHEN valid THEN yymm END
                   WHEN empty THEN NULL ELSE strftime(prev, '%y%m') END AS yymm
       FROM q)"""

# Mode and month per request.
RESOLVED_MODE_SQL = f"WITH {_RESOLVED} SELECT request_id, mode, yymm, version_date FROM rm"

# Expected archives and URIs per request.
EXPECTED_FEED_NAMES_SQL = f"""WITH {_RESOLVED},
n AS (SELECT request_id, source_system, 'all' AS kind, 'utf_ken_all.zip' AS file_name FROM rm WHERE mode = 'full'
      UNION ALL
      SELECT request_id, source_system, k, 'utf_' || k || '_' || yymm || '.zip'
      FROM rm, (VALUES ('add'), ('del')) t(k) WHERE mode = 'diff')
SELECT request_id, kind, file_name,
       'https://dl.feed-mirror.invalid/' || source_system || '/utf/zip/' || file_name AS source_uri
FROM n"""

# The newest live snapshot of each table, with the live count.
CURRENT_SNAPSHOT_SQL = """WITH lv AS (SELECT table_name, count(*) FILTER (WHERE is_live) AS live_count
            FROM snapshots GROUP BY 1),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name
                                 ORDER BY created_at DESC, snapshot_id DESC) AS rn
                        FROM snapshots WHERE is_live) WHERE rn = 1)
SELECT lv.table_name, lv.live_count, b.snapshot_id, b.snapshot_name, b.created_at, b.run_id
FROM lv LEFT JOIN best b USING (table_name)"""

# Backups beyond the newest three of each table.
EXPIRED_SNAPSHOTS_SQL = """SELECT snapshot_id, table_name, snapshot_name, created_at, run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY created_at DESC, snapshot_id DESC) AS rn
  FROM snapshots WHERE is_live = false) WHERE rn > 3"""

# The last month synced per source and how far it is behind.
SOURCE_FRESHNESS_SQL = f"""WITH s AS (
  SELECT source_system, max(version_date) FILTER (WHERE status = 'Succeeded') AS last_version_date,
         CAST(date_trunc('month', DATE '{FRESHNESS_DAY}') - INTERVAL 1 MONTH AS DATE) AS expected_version_date
  FROM ingestion_runs GROUP BY source_system)
SELECT *, date_diff('month', last_version_date, expected_version_date) AS age_months FROM s"""
