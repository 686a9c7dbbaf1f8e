"""Merging with any key, replaying months and switching snapshots, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.golden import FULL, feed_frame, month_files
from yubinflow.operators.delta import delete_keys, reconcile, upsert
from yubinflow.operators.history import combined_delta, master_versions, month_changes, standing_rows
from yubinflow.operators.ids import assign_ids
from yubinflow.operators.ledger_reports import apply_defaults
from yubinflow.operators.merge import MergeConflict, merge_rows
from yubinflow.operators.register import merge_files
from yubinflow.operators.successors import address_successors
from yubinflow.plans import replay_jobs, sync
from yubinflow.schemas import FILES_SCHEMA, KANA, KEY, MASTER_SCHEMA, RUNS_SCHEMA
from yubinflow.session import scratch_location
from yubinflow.sources.feed import current_loadable
from yubinflow.sources.warehouse import Warehouse

STOCK = "code string, name string, price int, changed string"
ROWS = "code string, name string, price int, line_no int"


def _stock(spark):
    return spark.createDataFrame([("a", "A", 1, None), ("a", "A", 2, None), ("b", "B", 3, None), (None, "N", 4, None)], STOCK)


def test_merge_takes_key_and_columns_as_arguments(spark):
    source = spark.createDataFrame([("a", "x", 9, 2), ("a", "x", 8, 1), ("c", "C", 5, 1), (None, "n", 6, 1), ("b", "z", 3, 1)], ROWS)
    merged = merge_rows(_stock(spark), source, ["code"], ["price"], on_change={"changed": F.lit("now")})
    got = sorted((tuple(r) for r in merged.collect()), key=str)
    # The name isn't updatable, a NULL key matches nothing, and an equal price is no change.
    assert got == sorted(
        [("a", "A", 9, "now"), ("a", "A", 9, "now"), ("b", "B", 3, None), (None, "N", 4, None), ("c", None, 5, None), (None, None, 6, None)],
        key=str,
    )


def test_strict_merge_refuses_two_rows_for_one(spark):
    conflict = spark.createDataFrame([("b", "x", 9, 1), ("b", "y", 8, 2)], ROWS)
    with pytest.raises(MergeConflict, match="code='b'"):
        merge_rows(_stock(spark), conflict, ["code"], ["name", "price"], on_duplicate="error")
    new = spark.createDataFrame([("d", "x", 9, 1), ("d", "y", 8, 2)], ROWS)
    assert merge_rows(_stock(spark), new, ["code"], ["name", "price"], on_duplicate="error").count() == 6
    lines = spark.createDataFrame([("1", "b", "x", 1), ("2", "b", "y", 1), ("2", "b", "z", 2)], "file_name string, code string, name string, line_no int")
    with pytest.raises(MergeConflict):
        merge_files(lines, ["1", "2"], ["code"], ["name"], on_duplicate="error")
    [row] = merge_files(lines, ["1", "2"], ["code"], ["name"]).collect()
    assert tuple(row) == ("b", "z", "1", "2")


def test_upsert_and_delete_with_another_key(spark):
    master = spark.createDataFrame([(1, "a", "old", None), (2, "b", "old", None)], "id long, code string, name string, run_id long")
    adds = spark.createDataFrame([("a", "new"), ("c", "new")], "code string, name string")
    merged = upsert(master, adds, key=["code"], update=["name"], run_id=7).master
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a", "new", 7), (2, "b", "old", None), (3, "c", "new", 7)]
    assert [r["code"] for r in delete_keys(merged, adds, key=["code"]).collect()] == ["b"]


def test_given_ids_are_kept_and_avoided(spark):
    rows = spark.createDataFrame([("d", None), ("a", 12), ("c", None), ("b", 3)], "name string, id long")
    numbered, highest = assign_ids(rows, ["name"], after=5)
    assert {r["name"]: r["id"] for r in numbered.collect()} == {"a": 12, "b": 3, "c": 13, "d": 14}
    assert highest == 14


@pytest.mark.parametrize(
    ("table", "given", "want"),
    [
        ("postal_codes_landed", "city", (None, *[""] * 6, None, "", *[False] * 4, "", "")),
        ("postal_codes", "city", (None, *[""] * 5, None, "", None)),
        ("ingestion_files", "file_name", (None, 0, "", None, 0, "")),
    ],
)
def test_omitted_columns_get_defaults_and_nulls_stay(spark, table, given, want):
    [row] = apply_defaults(spark.createDataFrame([(None,)], f"{given} string"), table).collect()
    assert tuple(row) == want


def _master(spark, *rows):
    """Rows given as id, town and reading."""
    return spark.createDataFrame([(i, "1", "p", "c", kana, "P", "C", town, 1) for i, town, kana in rows], MASTER_SCHEMA)


def _landed(spark, *lines):
    """Lines given as file, line number, town and reading."""
    rows = [(file, n, "1", "p", "c", kana, "P", "C", town) for file, n, town, kana in lines]
    return spark.createDataFrame(rows, "file_name string, line_no long, zip_code7 string, " + ", ".join(f"{c} string" for c in [*KANA, *KEY[1:]]))


# One town is added, changed, deleted and added again; one is only ever added and deleted in one month.
SERIES = [
    ("utf_add_2501.csv", 1, "new", "a"), ("utf_add_2502.csv", 1, "new", "b"), ("utf_del_2503.csv", 1, "new", "-"),
    ("utf_add_2505.csv", 1, "new", "b"), ("utf_add_2502.csv", 2, "brief", "x"), ("utf_del_2502.csv", 1, "brief", "x"),
    ("utf_add_2501.csv", 2, "twice", "t"), ("utf_del_2504.csv", 1, "twice", "t"), ("utf_del_2501.csv", 9, "unknown", "u"),
]


def test_versions_of_a_key_that_comes_and_goes(spark):
    master = _master(spark, (1, "still", "s"), (2, "twice", "t"), (3, "twice", "other"))
    versions = master_versions(master, month_changes(_landed(spark, *SERIES)), start="2412").checkpoint()
    got = sorted((r["town"], r["id"], r["town_katakana"], r["valid_from"], r["valid_to"]) for r in versions.collect())
    assert got == [
        ("new", 4, "a", "2501", "2501"), ("new", 4, "b", "2502", "2502"), ("new", 6, "b", "2505", None), ("still", 1, "s", "2412", None),
        ("twice", 2, "t", "2412", "2503"), ("twice", 3, "other", "2412", "2412"), ("twice", 3, "t", "2501", "2503"),
    ]
    assert {r["town"] for r in standing_rows(versions).collect()} == {"new", "still"}


def test_combined_delta_keeps_the_last_word_on_each_key(spark):
    got = {r["town"]: (r["action"], r["town_katakana"]) for r in combined_delta(_landed(spark, *SERIES)).collect()}
    assert got == {"new": ("add", "b"), "brief": ("del", None), "twice": ("del", None), "unknown": ("del", None)}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (replay_jobs.combined_delta_job, replay_jobs.COMBINED_DELTA_SQL),
        (replay_jobs.address_history_job, replay_jobs.ADDRESS_HISTORY_SQL),
    ],
)
def test_history_matches_the_months_in_order(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_successors_are_followed_through_later_months(spark):
    columns = "yymm string, postal_code string, prefecture string, city string, town string, added boolean, deleted boolean"
    rows = [
        # City A becomes B, then C; D has two candidates; E has none; F's successor is deleted without one.
        ("2501", "1", "P", "A", "t", False, True), ("2501", "1", "P", "B", "t", True, False),
        ("2503", "1", "P", "B", "t", False, True), ("2503", "1", "Q", "C", "t", True, False),
        ("2501", "2", "P", "D", "t", False, True), ("2501", "2", "P", "X", "t", True, False), ("2501", "2", "P", "Y", "t", True, False),
        ("2502", "3", "P", "E", "t", False, True), ("2502", "3", "P", "Z", "t", True, True),
        ("2501", "4", "P", "F", "t", False, True), ("2501", "4", "P", "G", "t", True, False), ("2502", "4", "P", "G", "t", False, True),
    ]
    found = address_successors(spark.createDataFrame(rows, columns), ["2501", "2502", "2503"]).collect()
    assert {(r["yymm"], r["city"]): (r["new_prefecture"], r["new_city"]) for r in found} == {
        ("2501", "A"): ("Q", "C"), ("2503", "B"): ("Q", "C"), ("2501", "D"): (None, None), ("2502", "E"): (None, None),
        ("2502", "Z"): (None, None), ("2501", "F"): (None, None), ("2502", "G"): (None, None),
    }


def test_reconcile_keeps_the_ids_of_rows_that_stay(spark):
    master = _master(spark, (1, "same", "s"), (2, "other", "old"), (3, "gone", "g"), (4, "same", "s"))
    rows = current_loadable(feed_frame(spark, {"utf_ken_all.csv": FULL}), "utf_ken_all.csv").limit(0)
    assert reconcile(master, rows.withColumn("postal_code", F.lit("1"))).master.count() == 0
    full = _landed(spark, ("f", 1, "same", "s"), ("f", 2, "other", "new"), ("f", 3, "added", "a")).withColumnRenamed("zip_code7", "postal_code")
    once = reconcile(master, full, run_id=9).master.checkpoint()
    got = sorted((r["id"], r["town"], r["town_katakana"], r["run_id"]) for r in once.collect())
    assert got == [(1, "same", "s", 1), (2, "other", "new", 9), (5, "added", "a", 9)]
    assert reconcile(once, full, run_id=10).master.exceptAll(once).count() == 0


def _towns(df):
    return sorted(r["town"] for r in df.collect())


@pytest.mark.parametrize("step", ["_choosing_view", "_append_events"])
def test_a_failed_switch_leaves_all_readers_on_the_old_snapshot(spark, monkeypatch, step):
    wh, table = Warehouse(spark, scratch_location(spark, "switch")), f"switched{step}"
    wh.publish(_master(spark, (1, "old", "o")), table)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(wh, step, fail)
        with pytest.raises(OSError):
            wh.publish(_master(spark, (1, "new", "n")), table)
    assert _towns(wh.live(table)) == _towns(spark.newSession().table(table)) == ["old"]
    wh.publish(_master(spark, (1, "new", "n")), table)
    assert _towns(wh.live(table)) == _towns(spark.newSession().table(table)) == ["new"]


def test_the_view_follows_the_catalog_between_both_steps(spark):
    wh, table = Warehouse(spark, scratch_location(spark, "switch")), "followed"
    old = wh.publish(_master(spark, (1, "old", "o")), table)
    new = wh.publish(_master(spark, (1, "new", "n")), table)
    wh._choosing_view(table, {old.location, new.location})
    assert _towns(spark.table(table)) == ["new"]
    wh.restore(table, old.snapshot_name)
    assert _towns(spark.table(table)) == _towns(wh.live(table)) == ["old"]


def test_a_name_that_is_taken_fails_before_the_switch(spark):
    wh = Warehouse(spark, scratch_location(spark, "switch"))
    spark.sql("CREATE TABLE taken_name (x INT) USING parquet")
    try:
        with pytest.raises(Exception, match="taken_name"):
            wh.publish(_master(spark, (1, "new", "n")), "taken_name")
        assert wh.live_event("taken_name") is None
    finally:
        spark.sql("DROP TABLE taken_name")


def test_merging_into_a_bucketed_master_needs_no_shuffle_of_it(spark):
    wh = Warehouse(spark, scratch_location(spark, "buckets"), buckets=4)
    wh.publish(_master(spark, *[(i, f"town {i}", "k") for i in range(50)]), "bucketed")
    dels = _master(spark, (1, "town 7", "k")).hint("merge")
    joined = wh.live("bucketed").join(dels.select(*KEY), KEY, "left_anti")
    assert joined.count() == 49
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") <= 2  # the dels' own, shown in both plans


def test_a_month_with_an_empty_file_applies_and_files_are_recorded(spark):
    wh = Warehouse(spark, scratch_location(spark, "files"))
    wh.create_ledger(spark.createDataFrame([], RUNS_SCHEMA), spark.createDataFrame([], FILES_SCHEMA))
    lines = feed_frame(spark, {"utf_ken_all.csv": FULL, **month_files(dele=[])})
    sync.sync_full_refresh(wh, lines, last_month="2507")
    assert sync.sync_delta_month(wh, lines, "2508").status == sync.FAILED
    assert sync.sync_delta_month(wh, lines, "2508", arrived=["utf_del_2508.csv"]).status == sync.SUCCEEDED
    recorded = sorted((r["run_id"], r["file_name"]) for r in wh.files().collect())
    assert recorded == [(1, "utf_ken_all.zip"), (2, "utf_add_2508.zip"), (3, "utf_add_2508.zip")]
