"""Fixtures for the shared Spark session and the sample tables under ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
from functools import partial

import pytest

from foldwise.frames import local_frame
from foldwise.plans.common_sql import RECORDS
from foldwise.session import get_session
from tests.support import run_sql, drop_unseen_categories


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the smallest sample dataset."""
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    """Return the path to a sample dataset large enough to evaluate model quality."""
    return sample_tables("sf0.01")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return partial(local_frame, spark)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span multiple shuffle partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def run(spark, larger_data_dir):
    """Return a function that runs a job on the larger dataset and converts the result to pandas."""
    return lambda job, **options: job(spark, larger_data_dir, **options).toPandas()


@pytest.fixture(scope="session")
def usable(larger_data_dir):
    """Return the valid census records with their label, split and fold, computed in SQL."""
    return run_sql(f"WITH {RECORDS} SELECT * FROM usable", larger_data_dir).to_pandas()


@pytest.fixture(scope="session")
def train(usable):
    return usable[usable.split == "train"]


@pytest.fixture(scope="session")
def holdout(usable, train):
    return drop_unseen_categories(usable[usable.split == "test"], train)
