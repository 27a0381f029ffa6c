"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["advertisement", "flats", "city", "settlement_type", "sale_registry"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def location(scale: str = "sf0.01") -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("listing-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duckdb_over(folder: str):
    """An in-process DuckDB connection with one view per table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    con = duckdb_over(location("sf0.01"))
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd():
    con = duckdb_over(location("odd"))
    yield con
    con.close()


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    return value


def as_multiset(rows) -> list[tuple]:
    """Rows as sorted tuples, floats rounded for comparison across engines."""
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)


def assert_same_rows(actual, expected):
    a, e = as_multiset(actual), as_multiset(expected)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)} expected"
    mismatched = [(x, y) for x, y in zip(a, e) if x != y]
    assert not mismatched, f"{len(mismatched)} rows differ, e.g. {mismatched[:3]}"
