"""Shared fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["fasta_lines", "fasta_files", "messages", "protein_store", "lookup_requests", "fasta_deliveries",
          "offset_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="seqforge-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("seqforge-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="seqforge-case-")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duck(base_dir)
    try:
        return norm_rows(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(spark_df, expected_rows, columns: list[str] | None = None):
    if columns is not None:
        assert spark_df.columns == columns, spark_df.columns
    got = norm_rows(spark_df.collect())
    exp = norm_rows(expected_rows)
    assert len(got) == len(exp), (len(got), len(exp), got[:3], exp[:3])
    for g, e in zip(got, exp):
        assert g == e, (g, e)
