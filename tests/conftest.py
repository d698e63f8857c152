"""Shared fixtures for the Spark session and source sheets."""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from splitbook.session import build_session
from splitbook.sources.workspace import CHECKPOINT_SETTING
from tests.hostile import generate_adversarial_sheets
from tests.support import LARGE_DATA_SETTINGS, settings, write_sheets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset with daylight saving to catch time zone-dependent results.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def hostile(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sheets(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_sheets(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sheets(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sheets(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes the given rows as this test's source sheets."""
    return partial(write_sheets, tmp_path / "sheets")


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")
