"""Plans that keep the memory of a task, and of Spark's driver, small on large tables."""

from __future__ import annotations

import re
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.golden import feed_frame, month_files
from yubinflow import session
from yubinflow.llm import language_id, token_records
from yubinflow.llm.shared import remember_alone
from yubinflow.operators.compare import multiset_diff
from yubinflow.operators.delta import full_load, reconcile
from yubinflow.operators.feed_reports import multi_town_flag_check, multi_zip_flag_check
from yubinflow.plans.sync import sync_delta_month
from yubinflow.schemas import FULL_FILE, KEY, MASTER_DATA, MASTER_SCHEMA
from yubinflow.session import scratch_location
from yubinflow.sources.feed import current_lines, unique_lines
from yubinflow.sources.warehouse import Warehouse

LINES = "file_name string, line_no long, byte_offset long, line string, arrived_at timestamp_ntz"


def steps(df, capsys) -> list[str]:
    """The shuffles and aggregations of a plan, first one first."""
    capsys.readouterr()
    df.explain()
    return re.findall(r"Exchange|HashAggregate", capsys.readouterr().out)[::-1]


def test_repeated_lines_are_dropped_after_lines_are_dealt_out(spark, capsys):
    line = ("utf_add_2501.csv", 1, 0, "a", None)
    once = unique_lines(spark.createDataFrame([line, line, (*line[:1], 2, 3, "a", None)], LINES))
    assert steps(once, capsys) == ["Exchange", "HashAggregate", "HashAggregate"]
    assert sorted(row["line_no"] for row in once.collect()) == [1, 2]


def test_more_lines_are_dealt_out_to_more_tasks(spark, monkeypatch, capsys):
    lines = spark.createDataFrame([(FULL_FILE, n, 0, "a", datetime(2025, 1, 1)) for n in range(100)], LINES)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    for found in (unique_lines(lines), current_lines(lines), multi_town_flag_check(lines), multi_zip_flag_check(lines)):
        capsys.readouterr()
        found.explain()
        assert set(re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)) == {"20"}
    assert current_lines(lines).count() == 100


def test_compared_rows_are_counted_after_they_are_dealt_out(spark, capsys):
    left, right = spark.createDataFrame([(1,), (1,), (None,)], "x int"), spark.createDataFrame([(1,), (2,)], "x int")
    found = multiset_diff(left, right, ["x"], "left", "right")
    assert steps(found, capsys)[:3] == ["Exchange", "HashAggregate", "HashAggregate"]
    assert {tuple(row) for row in found.collect()} == {("left", 1), ("left", None), ("right", 2)}


def test_only_texts_go_to_python_and_only_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    told = language_id.identify_language(docs, language_id.LanguageModel([], {})).where("lang_pred <> 'und'")
    capsys.readouterr()
    told.explain()
    assert re.findall(r"ArrowEvalPython|MapInArrow", capsys.readouterr().out) == ["ArrowEvalPython"]


def test_an_operator_forgets_its_words_when_another_one_starts():
    level = ({"a": 0}, np.zeros((1, 1)))
    first, second = (language_id.LanguageModel(["en"], dict.fromkeys(language_id.LEVELS, level)) for _ in range(2))
    remember_alone(first)
    before = first.predict("a b")
    remember_alone(first)
    assert first._memo
    remember_alone(second)
    assert not first._memo and first._scores is None
    assert first.predict("a b") == before


def test_reading_token_records_frees_the_remembered_words():
    model = language_id.LanguageModel(["en"], dict.fromkeys(language_id.LEVELS, ({"a": 0}, np.zeros((1, 1)))))
    remember_alone(model)
    model.predict("a b")
    assert model._memo
    records = [token_records.frame(doc, b"\1\0\0\0" * (1 << 18), 2) for doc in (1, 2, 3, 4)]
    files = pa.RecordBatch.from_pydict({"path": ["x/part-0"], "content": [b"".join(records)]})
    parts = list(token_records._records_of(iter([files])))
    assert not model._memo
    assert [part["doc"].to_pylist() for part in parts] == [[1, 2, 3], [4]]


def test_master_rows_are_dealt_out_before_the_first_of_each_key_is_chosen(spark, capsys):
    row = (1, "0600000", "ア", "イ", "ウ", "a", "b", "c", None)
    master = spark.createDataFrame([row, (2, *row[1:])], MASTER_SCHEMA)
    lines = master.select(F.lit(1).alias("line_no"), *master.columns[1:-1]).limit(1)
    merged = reconcile(master, lines, high_water=2).master
    capsys.readouterr()
    merged.explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan
    assert [tuple(r) for r in merged.collect()] == [row]


def test_a_large_master_is_numbered_and_published_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    names = {"postal_code": "zip_code7"}
    text = F.format_string("%03d", "line_no")
    lines = spark.range(100).select(F.col("id").alias("line_no"), *[text.alias(names.get(c, c)) for c in MASTER_DATA])
    master = full_load(lines, run_id=1, n_rows=100)
    parts = master.groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 8 and max(row["count"] for row in parts) < 100 / 8
    published = Warehouse(spark, scratch_location(spark, "warehouse")).publish(master, "large_master")
    stored = spark.read.parquet(published.location)
    assert len(stored.inputFiles()) > 8
    assert [row["id"] for row in stored.orderBy(*KEY).collect()] == list(range(1, 101))


def test_a_month_leaves_a_large_master_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    text = F.format_string("%03d", "id")
    master = spark.range(1, 101).select("id", *[text.alias(c) for c in MASTER_DATA], F.lit(1).cast("long").alias("run_id"))
    wh = Warehouse(spark, scratch_location(spark, "warehouse"))
    wh.publish(master, "monthly_master")
    assert wh.live_rows("monthly_master") == 100
    sync_delta_month(wh, feed_frame(spark, month_files()), "2508", table="monthly_master")
    live = wh.live("monthly_master")
    assert len(live.inputFiles()) > 8 and live.join(master, master.columns, "left_semi").count() == 100
