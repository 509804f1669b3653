import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paged_events.session import configure
from paged_events.storage.store import Store
from tests import awkward_tables
from tests.helpers import LARGE_DATA_SETTINGS, session_settings


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder of sample tables under TEST_DATA_DIR to use",
    )
    parser.addoption(
        "--seed",
        type=int,
        default=0,
        help="the seed from which the awkward tables are made",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The tests run thousands of tiny jobs, which are fastest with only the JVM's C1 JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def any_size(request):
    if request.param == "split groups":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(request, data_dir) -> str:
    return str(data_dir / request.config.getoption("--sample", "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(request, spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(folder, request.config.getoption("--seed", 0))
    return str(folder)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Provide the sample tables with default settings, then the edge-case tables with large-data settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
