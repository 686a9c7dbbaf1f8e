"""Feed-line jobs against their DuckDB statements on the shared tables."""

import pytest

from tests.conftest import assert_same_rows
from yubinflow.plans import feed_jobs as f

CASES = [
    (f.parse_feed_lines_job, f.PARSED_LINES_SQL),
    (f.reject_rows_job, f.REJECTED_LINES_SQL),
    (f.check_formats_job, f.FORMAT_WARNINGS_SQL),
    (f.type_landed_job, f.TYPED_LANDED_SQL),
    (f.decode_update_codes_job, f.UPDATE_CODE_LABELS_SQL),
    (f.status_file_mismatch_job, f.STATUS_FILE_MISMATCH_SQL),
    (f.errors_json_job, f.DELIVERY_ERRORS_SQL),
    (f.file_quality_summary_job, f.DELIVERY_QUALITY_SQL),
    (f.repeated_records_job, f.REPEATED_LINES_SQL),
    (f.monthly_change_summary_job, f.MONTHLY_CHANGES_SQL),
    (f.add_del_overlap_job, f.ADD_DEL_OVERLAP_SQL),
    (f.late_files_job, f.LATE_DELIVERIES_SQL),
    (f.pending_months_job, f.PENDING_MONTHS_SQL),
    (f.multi_town_flag_check_job, f.MULTI_TOWN_FLAG_SQL),
    (f.multi_zip_flag_check_job, f.MULTI_ZIP_FLAG_SQL),
    (f.to_master_job, f.FILE_AS_MASTER_ROWS_SQL),
    (f.to_keys_job, f.FILE_AS_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
