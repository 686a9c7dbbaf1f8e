"""The load check, the merge and the full load on small hand-made files."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.golden import ADD, DEL, FULL, feed_frame, month_files
from yubinflow.operators.compare import multiset_diff
from yubinflow.operators.delta import apply_delta, full_load, landed_to_keys, landed_to_master
from yubinflow.operators.validate import check_formats, reject_rows
from yubinflow.schemas import MASTER_COLUMNS
from yubinflow.sources.feed import current_loadable, parse_lines


def _master(spark):
    lines = feed_frame(spark, {"utf_ken_all.csv": FULL})
    return full_load(current_loadable(lines, "utf_ken_all.csv"), run_id=1)


def _month(spark, add=ADD, dele=DEL):
    lines = feed_frame(spark, month_files(add, dele))
    adds = landed_to_master(current_loadable(lines, "utf_add_2508.csv"))
    dels = landed_to_keys(current_loadable(lines, "utf_del_2508.csv"))
    return adds, dels


def _rows(df):
    return sorted((r["postal_code"], r["town"], r["town_katakana"]) for r in df.collect())


def test_quotes_and_empty_fields_parse(spark):
    parsed = parse_lines(feed_frame(spark, {"f.csv": FULL})).collect()
    assert parsed[3]["town"] == '四町"東",西'
    assert parsed[4]["town"] == "" and parsed[4]["town_katakana"] == ""
    assert all(r["n_fields"] == 15 for r in parsed)


def test_full_load_numbers_rows_in_key_order(spark):
    rows = _master(spark).orderBy("id").collect()
    assert [r["id"] for r in rows] == [1, 2, 3, 4, 5]
    keys = [(r["postal_code"], r["prefecture"], r["city"], r["town"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: [s.encode("utf-8") for s in k])
    assert {r["run_id"] for r in rows} == {1}


def test_add_then_delete(spark):
    adds, dels = _month(spark)
    out = apply_delta(_master(spark), adds, dels, run_id=7).master
    assert _rows(out) == [
        ("0600001", "一町", "イッチョウ"),
        ("0600002", "二町", "ニマチ"),
        ("1000001", '四町"東",西', "ヨンマチ"),
        ("1000003", "五町", "ゴマチ"),
    ]
    by_town = {r["town"]: r for r in out.collect()}
    assert by_town["一町"]["id"] == 1 and by_town["一町"]["run_id"] == 7
    assert by_town["二町"]["run_id"] == 1
    assert by_town["五町"]["id"] == 6


def test_delete_then_add_keeps_corrected_row(spark):
    adds, dels = _month(spark)
    out = apply_delta(_master(spark), adds, dels, order="del_add", run_id=7).master
    assert ("0600002", "三町", "ミマチ") in _rows(out)
    assert out.count() == 5


def test_add_only_and_del_only(spark):
    adds, dels = _month(spark)
    master = _master(spark)
    empty_dels = dels.limit(0)
    assert apply_delta(master, adds, empty_dels).master.count() == 6
    assert apply_delta(master, adds.limit(0), dels).master.count() == 3


def test_same_month_twice_changes_nothing(spark):
    adds, dels = _month(spark)
    once = apply_delta(_master(spark), adds, dels, run_id=7)
    first = once.master.checkpoint()
    twice = apply_delta(first, adds, dels, run_id=7, high_water=once.high_water).master
    assert multiset_diff(first, twice, MASTER_COLUMNS, "first", "second").count() == 0


def test_repeated_add_key_keeps_last_line(spark):
    # The first add line sent again later with other kana.
    changed = ADD[0].replace("イッチョウ", "イチバン")
    adds, dels = _month(spark, add=[*ADD, changed])
    out = apply_delta(_master(spark), adds, dels.limit(0)).master
    assert out.filter(F.col("town") == "一町").first()["town_katakana"] == "イチバン"


def test_identical_unmatched_adds_insert_once_per_key(spark):
    adds, dels = _month(spark, add=[*ADD, ADD[1]])
    out = apply_delta(_master(spark), adds, dels.limit(0)).master
    assert out.filter(F.col("town") == "五町").count() == 1


def _one_line_file(spark, line):
    return feed_frame(spark, {"utf_add_2508.csv": [line]})


def test_rejects_with_first_reason(spark):
    base = ADD[1]
    cases = {
        base.rsplit(",", 1)[0]: "column_count",
        base + ",0": "column_count",
        "": "column_count",
        base.replace('"五町"', ""): "null",
        base.replace(",0,0,0,0,1,2", ",2,0,0,0,1,2"): "bad_boolean",
        base.replace('"1000003"', '"10000031"'): "postal_code_too_long",
    }
    for line, reason in cases.items():
        got = reject_rows(_one_line_file(spark, line)).collect()
        assert [r["reason"] for r in got] == [reason], line


def test_loadable_breaches_are_warned_not_rejected(spark):
    base = ADD[1]
    cases = {
        base.replace('"1000003"', '"100003"'): "zip_code7",
        base.replace('"ゴマチ"', '"ｺﾞﾏﾁ"'): "town_katakana",
        base.replace(",1,2", ",9,2"): "update_status",
    }
    for line, column in cases.items():
        lines = _one_line_file(spark, line)
        assert reject_rows(lines).count() == 0
        assert [r["column"] for r in check_formats(lines).collect()] == [column]


def test_trailing_cr_and_bom_stay_in_fields(spark):
    line = "﻿" + ADD[1] + "\r"
    row = parse_lines(_one_line_file(spark, line)).first()
    assert row["local_government_code"].startswith("﻿")
    assert row["update_reason"] == "2\r"
    assert reject_rows(_one_line_file(spark, line)).count() == 0


def test_read_feed_csv_gives_feed_lines(spark, tmp_path):
    from tests.golden import feed_rows
    from yubinflow.sources.feed import read_feed_csv

    # The made-up full file with CRLF ends and a leading byte-order mark.
    lines = ["﻿" + FULL[0], *FULL[1:]]
    (tmp_path / "utf_ken_all.csv").write_bytes(("\r\n".join(lines) + "\r\n").encode("utf-8"))
    (tmp_path / "notes.txt").write_bytes(b"not a feed file")
    read = read_feed_csv(spark, str(tmp_path)).collect()
    got = sorted((r["file_name"], r["line_no"], r["byte_offset"], r["line"]) for r in read)
    want = sorted(row[:4] for row in feed_rows({"utf_ken_all.csv": lines}))
    assert got == want
    parsed = parse_lines(read_feed_csv(spark, str(tmp_path))).orderBy("line_no").collect()
    assert parsed[0]["local_government_code"] == "﻿01101"
    assert parsed[3]["town"] == '四町"東",西'
