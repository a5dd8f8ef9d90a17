"""Shared fixtures for the Spark session, test datasets and cached query results."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import SparkSession

from shelfrank.plans.shop import ShopDataset
from tests.awkward_shop import generate_edge_case_tables, write_shop_tables
from tests.brute_force.shop import LocalShopDataset

pytest.register_assert_rewrite("tests.compare")

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--shop",
        default=EDGE_CASE_DATASET,
        help="compare the queries on this folder in TEST_DATA_DIR instead of on the awkward shop",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone, so test with one that observes DST.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor, such as ``sf0.01``, to its data directory."""
    return lambda scale: f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def shop_dir(request, tmp_path_factory, sample_dir):
    name = request.config.getoption("--shop")
    if name != EDGE_CASE_DATASET:
        return sample_dir(name)
    return write_shop_tables(
        tmp_path_factory.mktemp(EDGE_CASE_DATASET), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def shop(shop_dir):
    """Return the in-memory dataset used by the brute-force reference implementations."""
    return LocalShopDataset(shop_dir)


@pytest.fixture(scope="session")
def tables(spark, shop_dir):
    """Return the same dataset as ``shop``, backed by Spark."""
    return ShopDataset(spark, shop_dir)


@pytest.fixture(scope="session")
def rows_of(request, spark, shop_dir):
    """Return a function that maps a query to its collected rows on the test dataset.

    On small tables, run time is dominated by the latency of many short Spark jobs, so the queries
    of all selected tests run concurrently during fixture setup and their results are cached.
    """
    with ThreadPoolExecutor(6) as pool:
        submit_query = cache(
            lambda query: pool.submit(lambda: query(spark, shop_dir).collect())
        )
        for test in request.session.items:
            if "rows_of" in test.fixturenames:
                submit_query(test.callspec.params["query"])
    return lambda query: submit_query(query).result()


@pytest.fixture
def rows(query, rows_of):
    """Return the collected rows for the test's ``query`` parameter."""
    return rows_of(query)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
