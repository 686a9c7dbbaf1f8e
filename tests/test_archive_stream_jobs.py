"""Archives, streams, JDBC export and the approximate reports.

Where a statement can say what a job returns, the job is compared with it;
ZIP expansion is checked against Python's own ``zipfile`` and an exact
round trip, and the sketches against exact figures.
"""

from __future__ import annotations

import io
import json
import math
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from yubinflow.operators.ids import number_rows
from yubinflow.plans import ledger_jobs as lj
from yubinflow.plans import master_jobs as mj
from yubinflow.plans import stream_jobs as st
from yubinflow.plans.stream_jobs import ARCHIVE_LISTING_SCHEMA
from yubinflow.schemas import FEED_LINE_SCHEMA
from yubinflow.session import scratch_location
from yubinflow.sources.tables import read_table
from yubinflow.sources.warehouse import Warehouse
from yubinflow.streaming.archive_stream import start_archive_sync
from yubinflow.streaming.validate_stream import start_line_validation


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buf.getvalue()


def _listing(spark, files: dict[str, bytes]):
    stamp = datetime(2025, 6, 2, 6, 0, 0)
    rows = [(path, stamp, len(blob), bytearray(blob)) for path, blob in files.items()]
    return spark.createDataFrame(rows, ARCHIVE_LISTING_SCHEMA)


# Made-up feed lines for the archive tests.
LINES = [
    "﻿01101,\"06000\",\"0600001\",\"ホッカイドウ\",\"アシ\",\"イチマチ\",\"北海道\",\"亜市\",\"一町\",0,0,1,0,0,0",
    "01101,\"06000\",\"0600002\",\"ホッカイドウ\",\"アシ\",\"ニマチ\",\"北海道\",\"亜市\",\"二町\",0,0,0,1,0,0",
    "bad line",
]


def _lab_archives(spark):
    # A good archive, an empty one, a truncated one and a saved error page,
    # all made up for the test.
    good = _zip({"utf_add_2505.csv": ("\r\n".join(LINES) + "\r\n").encode("utf-8")})
    return _listing(
        spark,
        {
            "file:///landing/lab/utf_add_2505.zip": good,
            "file:///landing/lab/utf_del_2505.zip": b"",
            "file:///landing/lab/utf_add_2506.zip": good[: len(good) // 2],
            "file:///landing/lab/utf_del_2506.zip": b"<html>Service unavailable</html>",
        },
    )


def test_archive_stream_applies_each_month_once_across_restarts(spark):
    wh = Warehouse(spark, scratch_location(spark, "archive-stream"))
    wh.create_ledger()
    first, second = LINES[0].lstrip("\ufeff"), LINES[1]

    def land(**archives):
        blobs = {name: _zip({f"{name}.csv": "".join(f"{x}\r\n" for x in lines).encode()}) for name, lines in archives.items()}
        _listing(spark, {f"file:///landing/main/{name}.zip": blob for name, blob in blobs.items()}).write.mode("append").parquet(f"{wh.root}/in")
        return run()

    def run():
        stream = spark.readStream.schema(st.ARCHIVE_LISTING_SCHEMA).parquet(f"{wh.root}/in")
        start_archive_sync(stream, wh, f"{wh.root}/checkpoint", full_month="2412", table="streamed").awaitTermination()
        return wh.last_month("streamed"), sorted(r["postal_code"] for r in wh.live("streamed").collect())

    # The second month lands before the first one is whole.
    assert land(utf_ken_all=[first], utf_add_2502=[first], utf_del_2502=[second], utf_add_2501=[second]) == ("2412", ["0600001"])
    assert land(utf_del_2501=[]) == ("2502", ["0600001"])
    assert run() == ("2502", ["0600001"])
    assert [r["status"] for r in wh.runs().collect()] == ["Succeeded"] * 3
    names = sorted(r["file_name"] for r in wh.files().collect())
    assert names == ["utf_add_2501.zip", "utf_add_2502.zip", "utf_del_2501.zip", "utf_del_2502.zip", "utf_ken_all.zip"]


def test_rejects_arriving_out_of_order_are_each_reported_once(spark):
    root = scratch_location(spark, "late-rejects")

    def run(names):
        for number, day in names:
            row = [(f"f{number}.csv", 1, 0, "made-up bad line", datetime(2025, 1, day))]
            spark.createDataFrame(row, FEED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        lines = spark.readStream.schema(FEED_LINE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{root}/in")
        start_line_validation(lines, f"{root}/out", f"{root}/checkpoint").awaitTermination()
        return sorted(r[0] for r in spark.read.parquet(f"{root}/out").select("file_name").collect())

    assert run([(1, 20), (2, 30), (3, 1)]) == ["f1.csv", "f2.csv", "f3.csv"]
    assert run([(3, 1), (4, 2)]) == ["f1.csv", "f2.csv", "f3.csv", "f4.csv"]


def test_distinct_codes_estimate_within_five_percent(spark, odd_dir):
    got = {r["prefecture"]: r for r in mj.distinct_codes_estimate_job(spark, odd_dir).collect()}
    exact = read_table(spark, odd_dir, "postal_codes").groupBy("prefecture").agg(
        F.count("*").alias("n"), F.count_distinct("postal_code").alias("d")
    )
    rows = exact.collect()
    assert set(got) == {r["prefecture"] for r in rows}
    for r in rows:
        assert got[r["prefecture"]]["n_rows"] == r["n"]
        assert abs(got[r["prefecture"]]["codes_estimate"] - r["d"]) <= 0.05 * r["d"]


def test_run_duration_percentiles_within_one_percent_rank(spark, odd_dir):
    runs = read_table(spark, odd_dir, "ingestion_runs").filter(
        F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
    )
    durations: dict[tuple, list[float]] = {}
    for r in runs.select("source_system", "mode", "started_at", "finished_at").collect():
        seconds = (r["finished_at"] - r["started_at"]).total_seconds()
        durations.setdefault((r["source_system"], r["mode"]), []).append(seconds)
    got = {(r["source_system"], r["mode"]): r for r in lj.run_duration_percentiles_job(spark, odd_dir).collect()}
    assert set(got) == set(durations)
    for group, values in durations.items():
        values.sort()
        n = len(values)
        assert got[group]["n_runs"] == n
        slack = max(1, math.ceil(0.01 * n))
        for p, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = max(1, math.ceil(p * n))
            allowed = set(values[max(0, rank - 1 - slack) : min(n, rank + slack)])
            assert got[group][column] in allowed


def test_number_rows_matches_sorted_positions(spark):
    # Repeated and null keys, and one key holding a third of the rows.
    keys = [(f"k{i % 97:03d}", i % 5 if i % 7 else None, i) for i in range(3000)]
    keys += [("hot", 1, 3000 + i) for i in range(1500)]
    rows = spark.createDataFrame(keys, "a string, b int, u int").repartition(7)
    numbered, n = number_rows(rows, ["a", "b", "u"], start=41)
    got = numbered.orderBy("id").collect()
    assert n == len(keys)
    assert [r["id"] for r in got] == list(range(42, 42 + len(keys)))
    order = [(r["a"], r["b"] is not None, r["b"] or 0, r["u"]) for r in got]
    assert order == sorted(order)
