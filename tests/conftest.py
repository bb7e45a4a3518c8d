"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "laps", "car_data", "weather", "feed_pages", "session_list", "timezones", "race_calendar", "weekend_laps", "telemetry_packets",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pitwall-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pitwall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("pitwall.store.dir", os.path.join(scratch, "store"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the test data")
    return path


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck(data_dir)
    try:
        return con.execute(sql).fetch_df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return (0, "")
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, (bool, np.bool_)):
        return (1, int(v))
    if isinstance(v, (int, float, np.integer, np.floating, decimal.Decimal)):
        f = float(v)
        if math.isinf(f):
            return (3, f)
        return (2, f)
    if isinstance(v, (pd.Timedelta, np.timedelta64)) or type(v).__name__ == "timedelta":
        return (5, pd.Timedelta(v).value)
    if hasattr(v, "isoformat") or isinstance(v, np.datetime64):
        ts = pd.Timestamp(v)
        return (4, ts.tz_convert("UTC").tz_localize(None).value if ts.tzinfo else ts.value)
    return (6, str(v))


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((k, v if not isinstance(v, float) else round(v, 6)) for k, v in r))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a[1] == b[1]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None):
    columns = list(columns or actual.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns)
    a = rows_of(actual, columns)
    e = rows_of(expected, columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y), f"row {i} column {c}: {x} != {y}\nactual {ra}\nexpected {re_}"


def assert_matches_sql(spark_df, data_dir: str, sql: str):
    actual = spark_df.toPandas()
    expected = oracle_frame(data_dir, sql)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert_same_rows(actual, expected)
