"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection over them.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SOURCE_TABLES = ["providers", "customer_agreements", "customer_agreement_terms",
                 "customer_notifications", "customer_calls",
                 "customer_users", "payments", "customer_payments", "provider_product_price",
                 "products", "product_feature", "product_price", "config"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="segmentkit-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("segmentkit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_over(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_mid(sf_mid):
    return duck_over(sf_mid)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_over(odd_dir)


@pytest.fixture(scope="session")
def only():
    """Optional comma-separated job names (SEGMENTKIT_ONLY) to narrow the reference checks."""
    names = os.environ.get("SEGMENTKIT_ONLY", "")
    return {n.strip() for n in names.split(",") if n.strip()}
