from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import StoreTables

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def sf001(spark) -> StoreTables:
    return StoreTables.read(spark, data_path("sf0.01"))


@pytest.fixture(scope="session")
def odd(spark) -> StoreTables:
    return StoreTables.read(spark, data_path("odd"))


def duck(folder: str):
    """A DuckDB connection with every store table of `folder` as a view."""
    import duckdb

    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
