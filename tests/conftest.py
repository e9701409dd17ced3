"""Shared fixtures: one local Spark session, DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("raw_landings", "fetch_responses", "api_sources", "stations", "tagged_results")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="obslake-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("obslake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", root)
        .config("spark.sql.warehouse.dir", os.path.join(root, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(root)
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as _dt

        v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    return (2, v) if isinstance(v, (int,)) and not isinstance(v, bool) else (4, str(v))


def rows_of(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    got, want = rows_of(df), duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, oracle {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
