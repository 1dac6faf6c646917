"""Shared fixtures: one local Spark session and the folders of stored test tables.

TEST_DATA_DIR names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd`` (a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["log_lines", "logind_lines", "log_files", "log_sources", "user_pseudonyms"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="logloom-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("logloom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", checkpoint)
               .getOrCreate())
    session.sparkContext.setCheckpointDir(checkpoint)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
