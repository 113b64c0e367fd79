"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest

from pyspark.sql import SparkSession

TABLES = ["yellow_trips", "yellow_trips_2025", "trip_csv_lines", "trip_json_lines", "landed_files", "taxi_zones",
          "rideshare_trips"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys,
    kept beside the scale folders; tests that need it skip when it is absent."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables beside the scale folders")
    return path


def duck(sf_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0:
            return 0.0
        return float(f"{v:.10g}")
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), repr(x)) for x in r))


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = norm_rows(spark_df.collect())
    cur = con.execute(sql)
    want = norm_rows(cur.fetchall())
    names = [d[0] for d in cur.description]
    assert spark_df.columns == names, (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
