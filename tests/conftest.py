"""Shared fixtures: one local Spark session and the folder of input tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table folders.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tallybayes-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallybayes-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_factory():
    """DuckDB connections with the input tables of a folder registered as views."""
    import duckdb

    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for name in ("train_lines", "score_lines", "topic_codes", "model_lines"):
                con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
            cache[folder] = con
        return cache[folder]

    return connect
