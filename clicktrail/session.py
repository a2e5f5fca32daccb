"""Helpers for creating a Spark session and running concurrent actions on it."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Observation, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Share executors evenly between jobs in different pools (see `scheduler_pool`).
    "spark.scheduler.mode": "FAIR",
    # Recording the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and batches repeat many stages. These settings let them reuse compiled classes from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("clicktrail").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave executors idle.

    Returns the results in input order. Waits for all actions to finish before raising the first error.
    """
    with ThreadPoolExecutor(max_workers=max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def observed(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict if Spark optimized away the observation of an empty DataFrame."""
    return observation.get if observation._jo.getRow().length() else {}


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run the jobs in a `with` block in a dedicated scheduler pool. Has no effect without the fair scheduler."""
    sc = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(pool_property)
    sc.setLocalProperty(pool_property, f"clicktrail-{name}")
    try:
        yield
    finally:
        sc.setLocalProperty(pool_property, previous_pool)


@contextmanager
def using_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings within a `with` block, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
