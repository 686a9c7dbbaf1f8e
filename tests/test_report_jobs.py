"""Master, ledger, request and catalog jobs against their DuckDB statements."""

import pytest

from tests.conftest import assert_same_rows
from yubinflow.plans import ledger_jobs as lj
from yubinflow.plans import master_jobs as mj

CASES = [
    (mj.duplicate_keys_job, mj.DUPLICATE_KEYS_SQL),
    (mj.prefecture_summary_job, mj.PREFECTURE_SIZES_SQL),
    (mj.lookup_address_job, mj.ADDRESS_ROWS_SQL),
    (mj.lookup_postal_code_job, mj.CODE_ROWS_SQL),
    (mj.rows_of_run_job, mj.RUN_ROWS_SQL),
    (mj.merge_conflicts_job, mj.MERGE_CONFLICTS_SQL),
    (mj.delta_counts_job, mj.DELTA_COUNTS_SQL),
    (lj.apply_defaults_job, lj.RUNS_WITH_DEFAULTS_SQL),
    (lj.find_runs_job, lj.RUN_HISTORY_SQL),
    (lj.find_files_job, lj.FILE_HISTORY_SQL),
    (lj.load_metrics_job, lj.LOAD_METRICS_SQL),
    (lj.source_health_job, lj.SOURCE_HEALTH_SQL),
    (lj.source_freshness_job, lj.SOURCE_FRESHNESS_SQL),
    (lj.retry_chains_job, lj.RETRY_CHAINS_SQL),
    (lj.last_applied_month_job, lj.LAST_APPLIED_SQL),
    (lj.missing_months_job, lj.MISSING_MONTHS_SQL),
    (lj.republished_files_job, lj.REPUBLISHED_SQL),
    (lj.missing_run_files_job, lj.MISSING_RUN_FILES_SQL),
    (lj.ledger_anomalies_job, lj.LEDGER_ANOMALIES_SQL),
    (lj.run_error_items_job, lj.RUN_ERROR_ITEMS_SQL),
    (lj.run_lineage_job, lj.RUN_LINEAGE_SQL),
    (lj.orphan_rows_job, lj.ORPHAN_ROWS_SQL),
    (lj.target_period_job, lj.TARGET_PERIOD_SQL),
    (lj.resolve_mode_job, lj.RESOLVED_MODE_SQL),
    (lj.feed_names_job, lj.EXPECTED_FEED_NAMES_SQL),
    (lj.current_snapshot_job, lj.CURRENT_SNAPSHOT_SQL),
    (lj.expire_snapshots_job, lj.EXPIRED_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
