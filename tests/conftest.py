"""Shared fixtures: one local Spark session, the table folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "order_messages",
    "order_snapshot",
    "customer_names",
    "name_updates",
    "users_many",
    "categories",
    "houses",
    "water_samples",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="streamforge-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("streamforge-tests")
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
def sf_small() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df, columns=None) -> list[tuple]:
    """Spark rows as sorted tuples (None sorts first)."""
    cols = columns or df.columns
    data = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(data, key=_sort_key)


def duck_rows(con, sql: str, columns=None) -> list[tuple]:
    rel = con.sql(sql)
    cols = columns or rel.columns
    data = [tuple(r) for r in con.sql(f"SELECT {', '.join(_q(c) for c in cols)} FROM ({sql})").fetchall()]
    return sorted(data, key=_sort_key)


def _q(c: str) -> str:
    return '"' + c + '"'


def _sort_key(row):
    return tuple((v is not None, _norm(v)) for v in row)


def _norm(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return str(v)
    return v


def normalise(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(df, con, sql: str, columns=None):
    """The DataFrame holds exactly the rows of the DuckDB query (as a multiset)."""
    cols = columns or df.columns
    got = normalise(rows_of(df, cols))
    expected = normalise(duck_rows(con, sql, cols))
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        got_set, expected_set = set(got), set(expected)
        missing = [r for r in expected if r not in got_set][:5]
        extra = [r for r in got if r not in expected_set][:5]
        raise AssertionError({"missing": missing, "extra": extra})


@pytest.fixture(scope="session")
def duck_small(sf_small):
    return duck(sf_small)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck(odd_dir)
