"""Shared fixtures for the Spark session and test data."""

import itertools
import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import EdgeCaseDataGenerator
from tests.rows import write_input_tables
from trastienda.config import REPORT_ONLY, Config, StoragePaths, RunPolicy
from trastienda.layers.warehouse import Warehouse
from trastienda.session import LOCAL_JAVA_OPTIONS, build_session, local_settings
from trastienda.sources import schemas
from trastienda.sources.files import Folder

# On tables this small, the JVM's optimising compiler costs more time than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

SETTINGS = {
    "spark.driver.extraJavaOptions": f"{LOCAL_JAVA_OPTIONS} {FAST_JIT_OPTIONS}",
    "spark.sql.shuffle.partitions": "4",
    # Keep even tiny tables in multiple partitions to exercise cross-partition logic.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Results must not depend on the time zone, so test in one with a UTC offset and DST.
    "spark.sql.session.timeZone": "America/Santiago",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(local_settings() | SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def delivered() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def delivered_large() -> str:
    """Return the path to a dataset large enough for meaningful model accuracy checks."""
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_tables) -> str:
    return write_input_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.INPUTS, ())
    )


@pytest.fixture
def data(tmp_path) -> Callable[..., str]:
    """Return a function that writes the given tables and returns their directory."""
    return lambda **tables: write_input_tables(tmp_path / "input", **tables)


@pytest.fixture
def warehouse(spark, data) -> Callable[..., Warehouse]:
    return lambda **tables: Warehouse.over(spark, data(**tables))


@pytest.fixture
def config(tmp_path) -> Config:
    """Configure a fresh data lake with report-only quality checks and no retry delay."""
    paths = StoragePaths.under(str(tmp_path / "lake"))
    return Config(paths, quality=REPORT_ONLY, run=RunPolicy(first_retry_seconds=0))


@pytest.fixture
def embedded_database_url(spark, tmp_path) -> str:
    """Return the JDBC URL of a new in-memory Derby database in Spark's JVM. No port is opened."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def crash_at_commit(monkeypatch) -> Callable[[int], list[str]]:
    """Inject a one-off failure at the n-th commit from now. The returned list records its path."""
    write_record = Folder.write_record

    def inject_failure(n: int) -> list[str]:
        commit_counter = itertools.count(1)
        failed_paths = []

        def write_or_fail(
            folder: Folder, name: str, record: dict, **options: bool
        ) -> None:
            if next(commit_counter) == n:
                failed_paths.append(folder / name)
                raise ConnectionError("storage went away")
            write_record(folder, name, record, **options)

        monkeypatch.setattr(Folder, "write_record", write_or_fail)
        return failed_paths

    return inject_failure
