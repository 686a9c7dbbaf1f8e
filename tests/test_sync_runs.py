"""The sync run on hand-made feed files: modes, failures, retention, ledger."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.golden import ADD, DEL, FULL, feed_frame, month_files
from yubinflow.plans import sync as sy
from yubinflow.schemas import MASTER_SCHEMA
from yubinflow.session import scratch_location
from yubinflow.sources.warehouse import Warehouse

TABLE = "postal_codes"
SEPTEMBER = date(2025, 9, 2)


def _warehouse(spark, ledger: bool = True) -> Warehouse:
    wh = Warehouse(spark, scratch_location(spark, "sync-test"))
    if ledger:
        wh.create_ledger()
    return wh


def _rows(df):
    return sorted((r["id"], r["postal_code"], r["town"], r["town_katakana"]) for r in df.collect())


def test_empty_master_gets_a_full_load_then_last_months_delta(spark):
    wh = _warehouse(spark)
    lines = feed_frame(spark, {"utf_ken_all.csv": FULL, **month_files(ADD, DEL)})
    first = sy.sync(spark, wh, lines, today=SEPTEMBER)
    assert (first.mode, first.status) == ("full", sy.SUCCEEDED)
    assert wh.live(TABLE).count() == 5
    second = sy.sync(spark, wh, lines, today=SEPTEMBER)
    assert (second.mode, second.yymm, second.status) == ("diff", "2508", sy.SUCCEEDED)
    assert [(r[1], r[2]) for r in _rows(wh.live(TABLE))] == [
        ("0600001", "一町"), ("0600002", "二町"), ("1000001", '四町"東",西'), ("1000003", "五町"),
    ]
    runs = wh.runs().orderBy("run_id").collect()
    assert [(r["mode"], r["status"]) for r in runs] == [("full", "Succeeded"), ("diff", "Succeeded")]
    assert str(runs[1]["version_date"]) == "2025-08-01"


def test_rejected_line_fails_the_run_and_keeps_the_live_master(spark):
    wh = _warehouse(spark)
    # A made-up add line with 14 fields.
    bad_add = ADD + ['13101,"10000","1000009","トウキョウト","イク","ナナマチ","東京都","伊区","七町",0,0,0,0,1']
    lines = feed_frame(spark, {"utf_ken_all.csv": FULL, **month_files(bad_add, DEL)})
    sy.sync(spark, wh, lines, today=SEPTEMBER, full=True)
    before = _rows(wh.live(TABLE))
    outcome = sy.sync(spark, wh, lines, today=SEPTEMBER, yymm="2508")
    assert outcome.status == sy.FAILED
    assert _rows(wh.live(TABLE)) == before
    doc = json.loads(outcome.errors)
    assert doc["count"] == 1 and doc["items"][0]["line"] == 4
    failed = wh.runs().filter("status = 'Failed'").collect()
    assert len(failed) == 1 and json.loads(failed[0]["errors"]) == doc


def test_missing_del_file_fails_and_invalid_month_is_refused(spark):
    wh = _warehouse(spark)
    lines = feed_frame(spark, {"utf_ken_all.csv": FULL, "utf_add_2508.csv": ADD})
    sy.sync(spark, wh, lines, today=SEPTEMBER, full=True)
    missing = sy.sync(spark, wh, lines, today=SEPTEMBER, yymm="2508")
    assert missing.status == sy.FAILED and "utf_del_2508.csv" in missing.errors
    invalid = sy.sync(spark, wh, lines, today=SEPTEMBER, yymm="2513")
    assert invalid.status == sy.FAILED and "2513" in invalid.errors
    assert wh.live(TABLE).count() == 5


def test_retention_keeps_the_live_snapshot_and_three_backups(spark):
    wh = _warehouse(spark, ledger=False)
    lines = feed_frame(spark, {"utf_ken_all.csv": FULL})
    names = [sy.sync(spark, wh, lines, today=SEPTEMBER, full=True).snapshot for _ in range(6)]
    kept = {r["snapshot_name"] for r in wh.snapshots().filter(f"table_name = '{TABLE}'").collect()}
    assert kept == set(names[-4:])
    assert wh.live_event(TABLE)["snapshot_name"] == names[-1]
    assert wh.runs() is None


def test_rerunning_a_month_changes_nothing(spark):
    wh = _warehouse(spark)
    lines = feed_frame(spark, {"utf_ken_all.csv": FULL, **month_files(ADD, DEL)})
    sy.sync(spark, wh, lines, today=SEPTEMBER, full=True)
    sy.sync(spark, wh, lines, today=SEPTEMBER, yymm="2508")
    once = _rows(wh.live(TABLE))
    again = sy.sync(spark, wh, lines, today=SEPTEMBER, yymm="2508")
    assert again.status == sy.SUCCEEDED
    assert _rows(wh.live(TABLE)) == once


def test_error_while_publishing_is_recorded_and_a_rerun_succeeds(spark, monkeypatch):
    wh = _warehouse(spark)
    lines = feed_frame(spark, {"utf_ken_all.csv": FULL, **month_files(ADD, DEL)})
    sy.sync(spark, wh, lines, today=SEPTEMBER, full=True)
    before = _rows(wh.live(TABLE))
    with monkeypatch.context() as broken:
        broken.setattr(wh, "publish", lambda *a, **k: (_ for _ in ()).throw(OSError("disk full, made up")))
        with pytest.raises(OSError):
            sy.sync(spark, wh, lines, today=SEPTEMBER, yymm="2508")
    failed = wh.runs().filter("status = 'Failed'").collect()
    assert len(failed) == 1 and "disk full" in failed[0]["errors"]
    assert wh.staged().count() == 0 and _rows(wh.live(TABLE)) == before
    assert sy.sync(spark, wh, lines, today=SEPTEMBER, yymm="2508").status == sy.SUCCEEDED


def test_an_older_month_does_not_move_the_mark_back(spark):
    wh = _warehouse(spark, ledger=False)
    lines = feed_frame(spark, {"utf_ken_all.csv": FULL, **month_files(ADD, DEL)})
    sy.sync_full_refresh(wh, lines, as_of=date(2025, 12, 1))
    assert wh.last_month(TABLE) == "2511"
    sy.sync(spark, wh, lines, today=SEPTEMBER, yymm="2508")
    assert wh.last_month(TABLE) == "2511"


def test_publishes_at_once_keep_their_data_and_true_counts(spark, monkeypatch):
    wh = _warehouse(spark, ledger=False)
    other = Warehouse(spark, wh.root)
    master = spark.createDataFrame([(1, "0600001", "a", "b", "c", "d", "e", "f", 1)], MASTER_SCHEMA)
    # Both take the same name and id, as two runs at the same moment would.
    for one in (wh, other):
        monkeypatch.setattr(one, "_snapshot_name", lambda table, day: f"{table}_20250902_01")
        monkeypatch.setattr(one, "_last_snapshot_id", lambda: 7)
    both = [wh.publish(master, TABLE), other.publish(master.union(master), TABLE)]
    assert [spark.read.parquet(p.location).count() for p in both] == [p.n_rows for p in both] == [1, 2]
    live = wh.snapshots().filter("is_live").collect()
    assert len(live) == 1 and live[0]["location"] in {p.location for p in both}
    assert spark.newSession().table(TABLE).count() == 2
