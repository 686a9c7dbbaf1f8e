"""Month replays against their DuckDB statements on the shared tables."""

import pytest

from tests.conftest import assert_same_rows
from tests.golden import FULL, feed_frame, month_files
from yubinflow.operators.delta import full_load
from yubinflow.plans import replay_jobs as r
from yubinflow.schemas import FULL_FILE, MASTER_COLUMNS
from yubinflow.sources.feed import parse_lines

CASES = [
    (r.master_as_of_month_job, r.MASTER_AS_OF_SQL),
    (r.snapshot_diff_job, r.SNAPSHOT_DIFF_SQL),
    (r.full_vs_delta_drift_job, r.DRIFT_SQL),
    (r.key_change_history_job, r.KEY_HISTORY_SQL),
    (r.rerun_month_noop_job, r.RERUN_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_key_added_deleted_and_added_again(spark):
    """The town is made up.  Its last row has a new id; other towns stay as they are."""
    town = '13101,"10000","1000009","トウキョウト","イク","{}","東京都","伊区","九町",0,0,0,0,1,2'
    files = month_files([town.format("ハジメ")], [], "2501")
    files |= month_files([], [town.format("ハジメ")], "2502")
    files |= month_files([town.format("オワリ")], [], "2503")
    master = full_load(parse_lines(feed_frame(spark, {FULL_FILE: FULL}))).select(*MASTER_COLUMNS)
    before = {tuple(row) for row in master.collect()}

    after = [tuple(row) for row in r.master_as_of(master, feed_frame(spark, files), "2503").collect()]

    added = (7, "1000009", "トウキョウト", "イク", "オワリ", "東京都", "伊区", "九町", None)
    assert sorted(after) == sorted(before | {added})
