"""Fixtures for the shared Spark session, sample datasets and temporary warehouses."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up_feeds import (
    EDGE_CASE_RATES,
    generate_malformed_feed_lines,
    generate_edge_case_feeds,
    write_extracts,
    write_feed_lines,
)
from tillbook.session import CHECKPOINT_DIR_KEY, build_session
from tillbook.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # No result may depend on the time zone, so the tests use one with daylight saving.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.ui.retainedExecutions": "5",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_sample(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_feed_lines(data_dir, generate_malformed_feed_lines())
    return write_extracts(data_dir, generate_edge_case_feeds(), EDGE_CASE_RATES)


@pytest.fixture(scope="session")
def empty_sample(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_feed_lines(data_dir, {})
    return write_extracts(data_dir, {})


@pytest.fixture
def prefix() -> str:
    """A schema prefix that keeps a test's tables apart from the others' in the catalog."""
    return f"test_{uuid.uuid4().hex[:8]}_"


@pytest.fixture
def warehouse(spark, tmp_path, prefix) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), prefix)


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them when the test ends."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a check concurrently for all selected cases of a parametrized test.

    Small queries are dominated by single-threaded query planning. ``side_by_side(check)`` maps
    each ``case`` parameter to a future whose ``result()`` re-raises any exception from the check.
    """
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params["case"] for item in items if "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield lambda check: {case: pool.submit(check, case) for case in cases}
    pool.shutdown(cancel_futures=True)
