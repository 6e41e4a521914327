"""Spark session configuration and helpers for running independent actions concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    # Use the JVM's built-in lowercasing, since loading the ICU tables stalls every new executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `DEFAULT_SPARK_CONF` without overriding values already set on the session.

    In local mode, also default to one shuffle partition per core instead of 200.
    """
    settings = dict(DEFAULT_SPARK_CONF)
    sc = spark.sparkContext
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "threadmood") -> SparkSession:
    """Get or create a session. The master and resources are configured by `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return configure_session(builder.getOrCreate())


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run `action` on each item in a thread pool, so that short Spark jobs share the cluster.

    With `max_workers=1`, items run sequentially and the first error aborts the rest.
    """
    if max_workers <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize `compute` so that it runs only on the first call, even with concurrent callers."""
    cached_compute, lock = cache(compute), Lock()

    def wrapper() -> Result:
        with lock:
            return cached_compute()

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
