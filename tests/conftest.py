"""Shared fixtures for the Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest
from marquee.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone far from UTC, to catch results that depend on the time zone."""
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("marquee-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
