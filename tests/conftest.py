"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from yubinflow.session import build_session
from yubinflow.sources.tables import TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="yubinflow-test-ckpt-")
    session = build_session(
        "yubinflow-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "sf0.01")
    return path


def _canon(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, str) and value.startswith("{"):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def duck_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return Counter(tuple(_canon(v) for v in row) for row in con.execute(sql).fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(_canon(v) for v in row) for row in df.collect())


def assert_same_rows(df, folder: str, sql: str):
    got, want = spark_rows(df), duck_rows(folder, sql)
    assert got == want, (
        f"only in Spark: {list((got - want).items())[:5]}; "
        f"only in DuckDB: {list((want - got).items())[:5]}"
    )
