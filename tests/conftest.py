from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clicktrail.operators.lookup import BROADCAST_LIMIT_CONF_KEY, ROWS_PER_SALT_CONF_KEY
from clicktrail.session import build_session, using_defaults
from clicktrail.sources.storage import CHECKPOINT_SETTING, Location
from tests import samples

JVM_OPTIONS = "-Xms2g -Xmn512m -XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.default.parallelism": "2",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_tables() -> str:
    """Path to the shop tables, at a scale factor large enough for the crawler session to span several blocks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_shop_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.awkward_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def codebook(spark):
    return samples.table(spark, "codebook", samples.CODEBOOK)


@pytest.fixture(scope="module")
def background(spark) -> Iterator[ThreadPoolExecutor]:
    """Thread pool for a module's Spark jobs. Jobs this small are mostly idle, so four take little longer than one."""
    pool = ThreadPoolExecutor(max_workers=4)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def run_ahead(background, request) -> Callable[..., dict[str, Future]]:
    """Submit `run_case(name)` to the thread pool for each selected case of a test parametrized by `name`."""

    def submit_cases(
        test_func: Callable, run_case: Callable[[str], object]
    ) -> dict[str, Future]:
        case_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test_func
        ]
        return {name: background.submit(run_case, name) for name in case_names}

    return submit_cases


@pytest.fixture
def output(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "job output"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-table code paths on small tables: no broadcast joins, salted hot keys and many partitions."""
    spark_conf = {
        BROADCAST_LIMIT_CONF_KEY: "-1",
        ROWS_PER_SALT_CONF_KEY: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_defaults(spark, spark_conf):
        yield
