"""Shared fixtures: a local Spark session, the test-table folders and a DuckDB connection over them."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

TABLES = ["companies_raw", "partners_raw", "registry_archives", "registry_pages", "load_requests"]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quadro-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def spark_rows(df) -> Counter:
    """Rows of a Spark result as a multiset; instants are read in UTC whatever the session zone."""
    from pyspark.sql import types as T

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            from pyspark.sql import functions as F

            cols.append(F.date_format(F.to_utc_timestamp(F.col(field.name), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(field.name))
        else:
            cols.append(field.name)
    out = Counter()
    for row in df.select(*cols).collect():
        out[tuple(_norm(v) for v in row)] += 1
    return out


def duck_rows(con, sql: str) -> Counter:
    rel = con.sql(sql)
    types = [str(t) for t in rel.types]
    out = Counter()
    for row in rel.fetchall():
        vals = []
        for v, t in zip(row, types):
            if isinstance(v, dt.datetime):
                if v.tzinfo is not None:
                    v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                vals.append(v.strftime("%Y-%m-%dT%H:%M:%S.%f") if "TIME ZONE" in t else v.isoformat())
            else:
                vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def assert_same_rows(left: Counter, right: Counter, limit: int = 5) -> None:
    if left == right:
        return
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    raise AssertionError(
        f"results differ: {sum(left.values())} vs {sum(right.values())} rows\n"
        f"only in first: {only_left}\nonly in second: {only_right}"
    )
