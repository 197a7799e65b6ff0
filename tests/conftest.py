from __future__ import annotations

import contextlib
import os
from pathlib import Path

import duckdb
import pytest

from millrace.session import build_session
from millrace.sources.archive import SCHEMAS
from millrace.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a fractional-hour UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Mimic a cluster: workers start in a directory without this package, and failed tasks are retried once.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[8,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01").split()
)
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data {request.param}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        yield connection


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, settings):
    """Run a test with and without automatic broadcast joins, to cover both small- and large-table plans."""
    if request.param == "shuffled":
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
