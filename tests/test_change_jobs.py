"""Month reviews against their DuckDB statements and on hand-made files."""

import pytest

from tests.conftest import assert_same_rows
from tests.golden import ADD, DEL, FULL, feed_frame, month_files
from yubinflow.operators.change_reports import code_town_changes, kana_changes, prefecture_month_changes
from yubinflow.operators.delta import apply_delta, full_load, landed_to_keys, landed_to_master, last_add_per_key
from yubinflow.plans import change_jobs as c
from yubinflow.sources.feed import current_loadable

CASES = [
    (c.kana_changes_job, c.KANA_CHANGES_SQL),
    (c.code_town_changes_job, c.CODE_TOWN_CHANGES_SQL),
    (c.prefecture_month_changes_job, c.PREFECTURE_MONTH_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _month(spark):
    master = full_load(current_loadable(feed_frame(spark, {"utf_ken_all.csv": FULL}), "utf_ken_all.csv"), run_id=1)
    lines = feed_frame(spark, month_files(ADD, DEL))
    adds = landed_to_master(current_loadable(lines, "utf_add_2508.csv"))
    dels = landed_to_keys(current_loadable(lines, "utf_del_2508.csv"))
    after = apply_delta(master, adds, dels, run_id=2).master
    return master, adds, after


def test_kana_changes_lists_corrected_readings(spark):
    master, adds, _ = _month(spark)
    rows = sorted(
        (r["postal_code"], r["town"], r["old_town_katakana"], r["new_town_katakana"])
        for r in kana_changes(master, last_add_per_key(adds)).collect()
    )
    assert rows == [("0600001", "一町", "イチマチ", "イッチョウ"), ("0600002", "三町", "サンマチ", "ミマチ")]


def test_code_town_changes_counts_gained_and_lost(spark):
    master, _, after = _month(spark)
    rows = sorted(tuple(r) for r in code_town_changes(master, after).collect())
    # 0600002 loses 三町 (deleted after its kana update); 1000002 loses its empty
    # town; 1000003 is a new code.
    assert rows == [("0600002", 2, 1, 0, 1), ("1000002", 1, 0, 0, 1), ("1000003", 0, 1, 1, 0)]


def test_prefecture_month_changes(spark):
    master, _, after = _month(spark)
    rows = sorted(tuple(r) for r in prefecture_month_changes(master, after).collect())
    assert rows == [("北海道", 3, 2, 0, 1, 1), ("東京都", 2, 2, 1, 0, 1)]
