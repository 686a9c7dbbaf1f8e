"""Month jobs against their DuckDB statements on the shared tables."""

import pytest

from tests.conftest import assert_same_rows
from yubinflow.plans import delta_jobs as d

CASES = [
    (d.apply_delta_job, d.MASTER_AFTER_DELTA_SQL),
    (d.apply_delta_del_add_job, d.MASTER_AFTER_DEL_ADD_SQL),
    (d.upsert_adds_job, d.UPSERTED_MASTER_SQL),
    (d.delete_keys_job, d.MASTER_AFTER_DELETE_SQL),
    (d.assign_ids_job, d.INSERTED_IDS_SQL),
    (d.full_load_job, d.FULL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
