"""Shared fixtures: one local Spark session with its own checkpoint folder, and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row

from tessera.session import build_session, ensure_checkpoint_dir

RAW_TABLES = ["flight_lines", "airport_lines", "carrier_lines", "plane_lines", "station_lines", "trip_lines",
              "mail_files", "play_lines", "verse_lines", "book_abbrevs", "edit_events", "point_lines", "part"]


def data_dir(name: str) -> str:
    """A folder of tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def spark_rows(df) -> list[tuple]:
    return [_norm(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [_norm(r) for r in con.execute(sql).fetchall()]


def _coarse(v):
    """A sort key in which floats are rounded, so rows differing in the last float bits sort together."""
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    if isinstance(v, float):
        return ("f", round(v, 6))
    return ("n", "") if v is None else ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: list, expected: list) -> None:
    """Equal as multisets; floats compare with a relative tolerance of 1e-9."""
    a, e = Counter(actual), Counter(expected)
    missing, extra = e - a, a - e
    if not missing and not extra:
        return
    left = sorted(missing.elements(), key=_coarse)
    right = sorted(extra.elements(), key=_coarse)
    assert len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right)), (
        f"{len(actual)} vs {len(expected)} rows; missing {left[:5]}; extra {right[:5]}")
