"""Shared fixtures: one local Spark session, the test tables and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

import duckdb
import pytest

from tillsight.session import local_session

# The JVM starts with the first session, after this, so it runs in UTC too.
os.environ["TZ"] = "UTC"
time.tzset()

LANDED_TABLES = ("sales_export", "merchant_responses", "postal_codes", "queue_polls")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tillsight-test-")
    session = local_session(
        cores=8,
        shuffle_partitions=8,
        **{"spark.checkpoint.dir": checkpoints, "spark.sql.session.timeZone": "UTC"},
    )
    yield session
    session.stop()


def duck_connection(tables_dir: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def tables_01() -> Path:
    return data_root() / "sf0.01"


@pytest.fixture(scope="session")
def tables_001() -> Path:
    return data_root() / "sf0.001"
