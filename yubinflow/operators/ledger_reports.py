"""Reports over the run and file ledger.

The ledger tables are small next to the feed, but every report is still a
group-by or an equi-join so it scales with them; per-source figures that
need a second pass join a one-row-per-source aggregate back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yubinflow.functions.periods import MONTH_FILE, yymm_of_date
from yubinflow.schemas import NOW, OTHER_DEFAULTS, TABLE_SCHEMAS, TYPE_DEFAULTS

SUCCEEDED = "Succeeded"
FAILED = "Failed"


def _seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def apply_defaults(partial: DataFrame, table: str = "ingestion_runs", now: datetime | Column | None = None) -> DataFrame:
    """Complete partial rows of a table with its declared column defaults.

    Given columns are kept as they are, also an explicit ``''`` or NULL; every
    omitted column gets its default.  ``now`` stands for the current time.  Ids are
    left NULL for :func:`~yubinflow.operators.ids.assign_ids`.
    """
    current = F.localtimestamp() if now is None else now if isinstance(now, Column) else F.lit(now)
    out = []
    for field in TABLE_SCHEMAS[table].fields:
        kind = field.dataType.simpleString()
        default = OTHER_DEFAULTS[table].get(field.name, TYPE_DEFAULTS.get(kind))
        value = F.col(field.name) if field.name in partial.columns else current if default is NOW else F.lit(default)
        out.append(value.cast(field.dataType).alias(field.name))
    return partial.select(*out)


def find_runs(
    runs: DataFrame,
    source_system: str | None = None,
    status: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Runs by source, status and a start-time range ``since <= t < until``."""
    cond = F.lit(True)
    if source_system is not None:
        cond = cond & (F.col("source_system") == F.lit(source_system))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    if since is not None:
        cond = cond & (F.col("started_at") >= F.lit(since).cast("timestamp_ntz"))
    if until is not None:
        cond = cond & (F.col("started_at") < F.lit(until).cast("timestamp_ntz"))
    return runs.filter(cond)


def find_files(files: DataFrame, run_id: int | None = None, file_name: str | None = None) -> DataFrame:
    """Fetched files by run, by exact file name, or both."""
    cond = F.lit(True)
    if run_id is not None:
        cond = cond & (F.col("run_id") == F.lit(run_id))
    if file_name is not None:
        cond = cond & (F.col("file_name") == F.lit(file_name))
    return files.filter(cond)


def load_metrics(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Per run: files and bytes fetched, duration and rows per second."""
    per_run = files.groupBy("run_id").agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )
    duration = _seconds_between(F.col("started_at"), F.col("finished_at"))
    return (
        runs.join(per_run, "run_id", "left")
        .withColumn("duration_seconds", duration.cast("double"))
        .select(
            "run_id",
            "source_system",
            "mode",
            "status",
            "landed_rows",
            F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
            F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
            "duration_seconds",
            F.when(
                F.col("duration_seconds") > 0, F.col("landed_rows") / F.col("duration_seconds")
            ).alias("rows_per_second"),
        )
    )


def run_duration_percentiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 run duration per source and mode."""
    timed = runs.filter(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
    timed = timed.withColumn(
        "_d", _seconds_between(F.col("started_at"), F.col("finished_at")).cast("double")
    )
    pct = F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy)
    return (
        timed.groupBy("source_system", "mode")
        .agg(F.count("*").alias("n_runs"), pct.alias("_p"))
        .select(
            "source_system",
            "mode",
            "n_runs",
            F.col("_p")[0].alias("p50"),
            F.col("_p")[1].alias("p90"),
            F.col("_p")[2].alias("p99"),
        )
    )


def source_health(runs: DataFrame) -> DataFrame:
    """Per source: runs, failures, rate, last success and failures since it."""
    status = F.col("status")
    first = runs.groupBy("source_system").agg(
        F.count("*").alias("n_runs"),
        F.count_if(status == FAILED).alias("failed"),
        F.count_if(status == "").alias("unfinished"),
        F.max(F.when(status == SUCCEEDED, F.col("finished_at"))).alias("last_success_at"),
        F.max(F.when(status == SUCCEEDED, F.col("run_id"))).alias("_last_ok"),
    )
    since = (
        runs.filter(status == FAILED)
        .join(first.select("source_system", "_last_ok"), "source_system")
        .filter(F.col("_last_ok").isNull() | (F.col("run_id") > F.col("_last_ok")))
        .groupBy("source_system")
        .agg(F.count("*").alias("failed_since_success"))
    )
    return first.join(since, "source_system", "left").select(
        "source_system",
        "n_runs",
        "failed",
        "unfinished",
        (F.col("failed") / F.col("n_runs")).alias("failure_rate"),
        "last_success_at",
        F.coalesce(F.col("failed_since_success"), F.lit(0)).cast("long").alias(
            "failed_since_success"
        ),
    )


def _file_month(file_name: Column) -> Column:
    return F.when(file_name.rlike(MONTH_FILE), F.regexp_extract(file_name, MONTH_FILE, 2))


def retry_chains(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Attempts per source and feed month, and whether one succeeded."""
    run_months = (
        files.select("run_id", _file_month(F.col("file_name")).alias("yymm"))
        .filter(F.col("yymm").isNotNull())
        .distinct()
    )
    attempts = run_months.join(runs, "run_id")
    return attempts.groupBy("source_system", "yymm").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.bool_or(F.col("status") == SUCCEEDED).alias("succeeded"),
        F.min("started_at").alias("first_started_at"),
        F.max("run_id").alias("last_run_id"),
    )


def last_applied_month(runs: DataFrame) -> DataFrame:
    """Latest successfully synced version date per source and its run."""
    ok = runs.filter(F.col("status") == SUCCEEDED)
    return (
        ok.groupBy("source_system")
        .agg(
            F.max(
                F.when(
                    F.col("version_date").isNotNull(), F.struct("version_date", "run_id")
                )
            ).alias("_last"),
            F.count("*").alias("succeeded_runs"),
        )
        .filter(F.col("_last").isNotNull())
        .select(
            "source_system",
            F.col("_last.version_date").alias("last_version_date"),
            F.col("_last.run_id").alias("last_run_id"),
            "succeeded_runs",
        )
    )


def missing_months(runs: DataFrame) -> DataFrame:
    """Months with no successful run strictly inside each source's range."""
    months = (
        runs.filter((F.col("status") == SUCCEEDED) & F.col("version_date").isNotNull())
        .select("source_system", F.trunc("version_date", "MM").alias("version_date"))
        .distinct()
    )
    # One row per source; the calendar it spans is generated, not collected.
    spans = months.groupBy("source_system").agg(
        F.min("version_date").alias("_lo"), F.max("version_date").alias("_hi")
    )
    calendar = spans.select(
        "source_system",
        F.explode(
            F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH"))
        ).alias("version_date"),
        "_lo",
        "_hi",
    ).filter((F.col("version_date") > F.col("_lo")) & (F.col("version_date") < F.col("_hi")))
    return calendar.select("source_system", "version_date").join(
        months, ["source_system", "version_date"], "left_anti"
    )


def republished_files(files: DataFrame) -> DataFrame:
    """URIs fetched with two or more different hashes (case-insensitive)."""
    fetched = files.filter(F.col("hash_sha256") != "")
    return (
        fetched.groupBy("source_uri")
        .agg(
            F.min("file_name").alias("file_name"),
            F.count_distinct(F.lower("hash_sha256")).alias("n_hashes"),
            F.count("*").alias("fetches"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
        .filter(F.col("n_hashes") >= 2)
    )


def expected_archives(runs: DataFrame) -> DataFrame:
    """The archive names each run's mode and month require."""
    yymm = yymm_of_date(F.col("version_date"))
    names = (
        F.when(F.col("mode") == "full", F.array(F.lit("utf_ken_all.zip")))
        .when(
            (F.col("mode") == "diff") & F.col("version_date").isNotNull(),
            F.array(
                F.concat(F.lit("utf_add_"), yymm, F.lit(".zip")),
                F.concat(F.lit("utf_del_"), yymm, F.lit(".zip")),
            ),
        )
        .otherwise(F.array().cast("array<string>"))
    )
    return runs.select(
        "run_id", "source_system", "status", F.explode(names).alias("file_name")
    )


def missing_run_files(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Runs lacking a required archive among their recorded files."""
    return expected_archives(runs).join(
        files.select("run_id", "file_name"), ["run_id", "file_name"], "left_anti"
    ).select("run_id", "source_system", "status", "file_name")


def ledger_anomalies(runs: DataFrame) -> DataFrame:
    """One row per run and broken ledger rule."""
    status, mode, errors = F.col("status"), F.col("mode"), F.col("errors")
    version = F.col("version_date")
    rules = [
        ("no_finish", F.col("finished_at").isNull()),
        ("finish_before_start", F.col("finished_at") < F.col("started_at")),
        ("no_start", F.col("started_at").isNull()),
        ("bad_status", ~F.coalesce(status.isin(SUCCEEDED, FAILED), F.lit(False))),
        ("bad_mode", ~F.coalesce(mode.isin("full", "diff"), F.lit(False))),
        ("no_version_date", version.isNull()),
        ("failed_without_errors", (status == FAILED) & (errors == "{}")),
        ("succeeded_with_errors", (status == SUCCEEDED) & ~errors.eqNullSafe("{}")),
        ("bad_version_date", F.dayofmonth(version) != 1),
    ]
    tags = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    )
    return runs.select("run_id", F.explode(tags).alias("anomaly"))


ERROR_DOC = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("stage", T.StringType()),
                        T.StructField("file", T.StringType()),
                        T.StructField("line", T.LongType()),
                        T.StructField("offset", T.LongType()),
                        T.StructField("message", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def run_error_items(runs: DataFrame) -> DataFrame:
    """One row per item of each run's JSON error document."""
    doc = F.from_json(F.col("errors"), ERROR_DOC, {"mode": "PERMISSIVE"})
    parsed = runs.select("run_id", doc.alias("_doc")).filter(F.col("_doc.items").isNotNull())
    return parsed.select(
        "run_id",
        F.col("_doc.count").alias("declared_count"),
        F.posexplode("_doc.items").alias("_pos", "_item"),
    ).select(
        "run_id",
        (F.col("_pos") + 1).cast("int").alias("item_no"),
        "declared_count",
        F.col("_item.stage").alias("stage"),
        F.col("_item.file").alias("file_name"),
        F.col("_item.line").alias("line_no"),
        F.col("_item.offset").alias("byte_offset"),
        F.col("_item.message").alias("message"),
    )


def run_lineage(runs: DataFrame, files: DataFrame, master: DataFrame) -> DataFrame:
    """Each run with the files it fetched and the master rows it wrote."""
    written = master.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.count("*").alias("master_rows")
    )
    return (
        runs.join(files.select("run_id", "file_id", "file_name", "hash_sha256"), "run_id", "left")
        .join(written, "run_id", "left")
        .select(
            "run_id",
            "source_system",
            "mode",
            "status",
            "version_date",
            "file_id",
            "file_name",
            "hash_sha256",
            F.coalesce(F.col("master_rows"), F.lit(0)).cast("long").alias("master_rows"),
        )
    )


def orphan_rows(
    master: DataFrame, files: DataFrame, snapshots: DataFrame, runs: DataFrame
) -> DataFrame:
    """Rows whose non-null run_id names no run, from three tables."""
    children = (
        master.select(F.lit("postal_codes").alias("table_name"), F.col("id").alias("row_id"), "run_id")
        .unionByName(
            files.select(
                F.lit("ingestion_files").alias("table_name"), F.col("file_id").alias("row_id"), "run_id"
            )
        )
        .unionByName(
            snapshots.select(
                F.lit("snapshots").alias("table_name"), F.col("snapshot_id").alias("row_id"), "run_id"
            )
        )
        .filter(F.col("run_id").isNotNull())
    )
    return children.join(runs.select("run_id"), "run_id", "left_anti").select(
        "table_name", "row_id", "run_id"
    )



def source_freshness(runs: DataFrame, today: date) -> DataFrame:
    """Per source, the last month synced against the one a run ``today`` would expect.

    ``age_months`` is 0 if up to date, negative if ahead, and null for a source
    that never succeeded.
    """
    succeeded = F.when(F.col("status") == SUCCEEDED, F.col("version_date"))
    expected = F.add_months(F.trunc(F.lit(today), "month"), -1)

    def months(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    return (
        runs.groupBy("source_system")
        .agg(F.max(succeeded).alias("last_version_date"))
        .withColumn("expected_version_date", expected)
        .withColumn("age_months", (months(F.col("expected_version_date")) - months(F.col("last_version_date"))).cast("long"))
    )
