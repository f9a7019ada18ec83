from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from ludolake import Lakehouse, build_session
from ludolake.sources.lakehouse import LAYERS, NAMESPACE_SETTING
from tests import samples
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "ludolake-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, which are fastest with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC "
            "-XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session configuration for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def reopen_lake(spark, tmp_path, configure) -> Callable[[], Lakehouse]:
    """Return a function that opens the test lakehouse in new namespaces to simulate a restart."""

    def reopen() -> Lakehouse:
        suffix = uuid.uuid4().hex[:8]
        configure(
            {
                NAMESPACE_SETTING.format(layer=name): f"{name}_{suffix}"
                for name in LAYERS
            }
        )
        return Lakehouse.open(spark, str(tmp_path / "lake"))

    return reopen


@pytest.fixture
def lake(reopen_lake) -> Lakehouse:
    return reopen_lake()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_store() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_store() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def medium_store() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_store(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **samples.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))
