"""Shared fixtures: one local Spark session, the test-data folders and DuckDB."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from ledgerflow.session import local_session

RAW_TABLES = ("customers", "accounts", "transactions", "fraud_flags", "customer_snapshots", "feed_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerflow-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(app="ledgerflow-tests", cores="4", shuffle_partitions=8,
                            warehouse_dir=f"{scratch}/warehouse")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each raw table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, repr(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list, expected: list, label: str = "") -> None:
    """Compare two results as multisets of rows; floats compare approximately."""
    got = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"{label}: row widths differ {g} vs {w}"
        assert all(_same(x, y) for x, y in zip(g, w)), f"{label}: {g} != {w}"
