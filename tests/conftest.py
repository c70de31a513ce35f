"""Shared fixtures: a local Spark session, DuckDB over the same tables, and a
comparison of a DataFrame with SQL that states its result.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile

import duckdb
import pytest

from wayfare.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_set(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="wayfare-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wayfare-test-"))
    yield session
    session.stop()


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


_DUCKS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    if root not in _DUCKS:
        _DUCKS[root] = duck_for(root)
    return _DUCKS[root]


def canon(v):
    """A comparable form of one value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=_sort_key)


def sql_rows(root: str, sql: str) -> list[tuple]:
    out = duck(root).execute(sql).fetchall()
    return sorted((tuple(canon(x) for x in r) for r in out), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a} != {e}"


def assert_matches_sql(df, root: str, sql: str):
    assert_same_rows(rows_of(df), sql_rows(root, sql))
