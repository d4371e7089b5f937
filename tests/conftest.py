"""Shared fixtures for the Spark session and sample datasets."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.rough_data import write_empty_copy, write_dirty_copy
from wattmill.session import build_session, get_checkpoint_root
from wattmill.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def sample(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_sample(small_sample, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("rough"))
    write_dirty_copy(small_sample, data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_sample(small_sample, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_copy(small_sample, data_dir)
    return data_dir


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path))


@pytest.fixture(scope="session")
def outcomes(spark):
    """Store the futures of concurrent test cases and initialise their shared checkpoint root."""
    get_checkpoint_root(spark)
    return {}


@pytest.fixture
def side_by_side(spark, request, outcomes):
    """Run all selected cases of a parametrised test concurrently and report the current result.

    Query planning dominates small jobs, so running several takes little longer than running one.
    Each case gets its own SparkSession and receives its parameters as keyword arguments.
    """

    def run(check):
        if request.node not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(5) as pool:
                for case in cases:
                    outcomes[case] = pool.submit(
                        run_in_new_session, check, case.callspec.params
                    )
        outcomes.pop(request.node).result()

    def run_in_new_session(check, parameters):
        check(spark.newSession(), **parameters)

    return run
