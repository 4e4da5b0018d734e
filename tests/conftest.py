"""Shared fixtures for the Spark session and sample data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from halfstar.operators import skew
from halfstar.session import build_session
from tests.odd_rows import write_with_edge_cases
from tests.support import NO_BROADCASTS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session with a large UTC offset, to expose any time zone dependence."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of the smallest sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a sample dataset with enough ratings to measure model accuracy."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(
    spark: SparkSession, small_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the path of a copy of the smallest sample dataset with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_with_edge_cases(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-data code paths: disable broadcasts and salt hot keys."""
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 1)
    with settings(spark, NO_BROADCASTS):
        yield


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
