"""Shared fixtures: one Spark session for all tests and an isolated warehouse per test."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from clickmill.jobs.daily import JobSettings
from clickmill.plans.layers import to_silver
from clickmill.queries.inputs import scratch_namespace
from clickmill.session import LOCAL_TUNING, build_session
from clickmill.sources.warehouse import Warehouse
from tests import awkward, events

# Tiny inputs do not benefit from a large heap, large sort buffers or the optimizing JIT compiler.
SMALL_DATA_SETTINGS = {
    **LOCAL_TUNING,
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    # Skip checksum files to halve the number of files written.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.leafNodeDefaultParallelism": "2",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder containing the sample data at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data folder with the smallest sample plus the edge-case rows from `tests.awkward`."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, scratch_namespace(), str(tmp_path / "warehouse"))


@pytest.fixture
def job_settings(tmp_path: Path) -> JobSettings:
    (tmp_path / "landing").mkdir()
    folders = {
        "landing_path": str(tmp_path / "landing"),
        "location": str(tmp_path / "tables"),
    }
    return JobSettings(namespace=scratch_namespace(), clock=events.LOADED_AT, **folders)


@pytest.fixture(scope="session")
def morning_silver(spark: SparkSession) -> DataFrame:
    """A silver DataFrame with the eight valid events from `events.MORNING_EVENTS`."""
    return to_silver(events.bronze(spark, events.MORNING_EVENTS))
