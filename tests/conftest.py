from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lendlens.functions.reshape import small_table
from lendlens.session import build_session
from tests.made_up import write_dirty_copy

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test. Use only for settings the session leaves at their defaults."""
    overridden_keys = []

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a small DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to the dataset with 300 applications."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the dataset with 3,000 applications, enough to evaluate model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(tiny_dir), output_dir)
    return str(output_dir)
