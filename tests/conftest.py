"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pytest

from soilscreen import session

TABLES = ["samples", "results", "guidelines", "guideline_cells", "result_uploads", "blank_visits", "guideline_revisions"]


@pytest.fixture(scope="session")
def spark():
    s = session.build_session("local[4]", app_name="soilscreen-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    session.checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{Path(data_root)}/odd"


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.10g}")
    return v


def canon(rows) -> list[tuple]:
    """Rows as a sorted multiset with floats compared to 10 significant digits."""
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=repr)


def assert_same_rows(actual, expected):
    a, b = canon(actual), canon(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only actual: {list(sa - sb)[:5]}; only expected: {list(sb - sa)[:5]}"
        )
