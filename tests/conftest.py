"""Shared fixtures: one local Spark session, table folders from
``TEST_DATA_DIR`` and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", "tessera-tests", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "sf0.001")
    return path


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM read_parquet('{root}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), round(v, 5) if isinstance(v, float) else v) for v in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-6) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(sorted(a, key=_key), sorted(b, key=_key)):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if (x is None) != (y is None):
                    return False
                if x is not None and not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def assert_matches_sql(df, root: str, sql: str) -> None:
    cols, expected = duck_rows(root, sql)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols
    assert same_rows(got, expected), (sorted(got, key=_key)[:5], sorted(expected, key=_key)[:5])
