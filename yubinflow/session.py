"""Spark session helpers: sensible defaults and a shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for.  AQE re-plans joins from measured
# shuffle sizes (turning a small side into a broadcast only when it is
# measured to be small), splits skewed partitions of sort-merge joins and
# coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "yubinflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


# Rows that one task takes at most on average, where their number is known.
ROWS_PER_TASK = 500_000


def task_count(spark: SparkSession, n_rows: int) -> int:
    """As many tasks as the session shuffles to, or more if ``n_rows`` rows need them."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROWS_PER_TASK))


def spread(df: DataFrame, *columns: str, n_rows: int = 0) -> DataFrame:
    """Deal rows out by ``columns`` to as many tasks as the session shuffles to.

    With their number in ``n_rows``, large tables go to more tasks, so that a
    task's share doesn't grow with the table.

    Aggregations by these and further columns then work on one such share at a
    time.  Without it they start on whole file splits, and a split of a few
    megabytes can hold millions of rows that compress well.
    """
    return df.repartition(task_count(df.sparkSession, n_rows), *columns)


def in_order(df: DataFrame, *columns: str, n_rows: int) -> DataFrame:
    """Sort the whole of a table of ``n_rows`` rows, a large one in more tasks."""
    n_tasks = task_count(df.sparkSession, n_rows)
    if n_tasks == task_count(df.sparkSession, 0):
        return df.orderBy(*columns)  # small shares are put together
    return df.repartitionByRange(n_tasks, *columns).sortWithinPartitions(*columns)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when unset.

    On a cluster the folder comes from ``spark.checkpoint.dir`` and must be
    on shared storage.  Only a local-mode session without that setting gets
    a fresh folder of its own under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_app_dir(current)
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="yubinflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def _strip_app_dir(path: str) -> str:
    # SparkContext appends a per-application UUID folder to the setting.
    parent, _, last = path.rstrip("/").rpartition("/")
    try:
        uuid.UUID(last)
        return parent
    except ValueError:
        return path


def scratch_location(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
