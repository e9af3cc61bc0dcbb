"""Shared fixtures: one local Spark session, the raw-table folders, and a DuckDB view catalogue."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest

from tally.session import build_session
from tally.sources.tables import SCHEMAS

RAW_TABLES = list(SCHEMAS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    warehouse = os.path.join(tempfile.mkdtemp(prefix="tally-test-home-"), "spark-warehouse")
    session = build_session(master="local[4]", shuffle_partitions=8, app="tally-tests", conf={"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    # Print pushed filters in full so plan tests can read them.
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tally-test-ckpt-"))
    session.conf.set("tally.output.dir", tempfile.mkdtemp(prefix="tally-test-out-"))
    yield session


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session as on a cluster that names no output folder: the warehouse lies where the application was started."""
    given = spark.conf.get("tally.output.dir")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.chdir(os.path.dirname(warehouse_of(spark)))
    spark.conf.unset("tally.output.dir")
    yield spark
    spark.conf.set("tally.output.dir", given)


def warehouse_of(spark) -> str:
    folder = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    return folder


def files_in(folder: str) -> set[str]:
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


@pytest.fixture(scope="session")
def one_row_tables(spark, tmp_path_factory) -> str:
    """A folder of raw tables with one made-up row each."""
    folder = str(tmp_path_factory.mktemp("tables"))
    noon = dt.datetime(2021, 1, 12, 12)
    export = b'WEEK,INITIAL,INIT_PCT,REOPENED,REOP_PCT,CONTINUED,CONT_PCT\n"1: {01/03 - 01/09}","40","1.00%","28","1.00%","42","1.00%"\n'
    values = {"bigint": 1, "int": 1, "string": "primary", "binary": export, "double": 1.5, "date": noon.date(), "timestamp_ntz": noon}
    for name, schema in SCHEMAS.items():
        row = tuple(values.get(f.dataType.simpleString(), decimal.Decimal(1)) for f in schema)
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path


def duck(tables_dir: str):
    """A DuckDB connection with one view per raw table."""
    import duckdb

    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v, "f").rstrip("0")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_rows, columns: list[str] | None = None):
    if columns is not None:
        assert spark_df.columns == columns
    got = norm_rows(spark_df.collect())
    want = norm_rows(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
