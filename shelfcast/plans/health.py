"""System health queries. ``now`` defaults to the timestamp of the latest logged event."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import health, sketches
from shelfcast.sources.parquet import read_table


def recent_events(
    spark: SparkSession, data_dir: str, hours: int = 24, now: dt.datetime | None = None
) -> DataFrame:
    """Return the events in the lookback window, newest first."""
    return health.list_events(
        health.filter_recent_events(_read_system_events(spark, data_dir), hours, now)
    )


def api_health(
    spark: SparkSession, data_dir: str, hours: int = 24, now: dt.datetime | None = None
) -> DataFrame:
    """Compute availability, mean latency and errors over the lookback window."""
    return health.overall_health(
        health.filter_recent_events(_read_system_events(spark, data_dir), hours, now)
    )


def events_per_hour(
    spark: SparkSession, data_dir: str, hours: int = 24, now: dt.datetime | None = None
) -> DataFrame:
    """Count events per clock hour in the lookback window, zero-filling gaps to show outages."""
    return health.events_per_hour(
        health.filter_recent_events(_read_system_events(spark, data_dir), hours, now)
    )


def health_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, mean latency and errors by day, service and model to isolate faults."""
    return health.health_by_service(_read_system_events(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency by day and service."""
    return sketches.latency_percentiles(_read_system_events(spark, data_dir))


def _read_system_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "system_events")
