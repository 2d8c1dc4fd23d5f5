"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins with a lookup table too large to broadcast rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics that let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Covers ten years of monthly partitions. Beyond this limit, a task sorts its remaining rows.
_DEFAULT_MAX_OPEN_FILES = 128


def build_session(
    app_name: str = "shelfcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying library defaults to settings not explicitly configured."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def enable_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent output writers so that partitioned writes avoid a per-task sort.

    An existing open-file limit is preserved. The change lasts for the session, because reverting
    it would fail any write that another thread has already planned without a sort.
    """
    if spark.conf.get(_MAX_OPEN_FILES_SETTING) == "0":
        spark.conf.set(_MAX_OPEN_FILES_SETTING, str(_DEFAULT_MAX_OPEN_FILES))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks overlap with other work.

    Results are returned in input order. All actions finish before the first exception is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
