"""Availability, latency and error metrics from the service log.

Log delivery is at-least-once: rows with the same ``sys_event_id`` are duplicates and count once.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import (
    epoch_hour,
    hour_start,
    timestamp_literal,
    to_utc_date,
)

SUCCESS = "success"
FAILED = "failed"
MAX_HOURS = 72

# Additive counters: values from adjacent time ranges of the log can be summed.
COUNTER_COLUMNS = [
    "event_count",
    "success_count",
    "error_count",
    "timed_count",
    "total_ms",
]


def deduplicate_events(log: DataFrame, *columns: str) -> DataFrame:
    """Return distinct events with their id, timestamp and ``columns``, dropping null timestamps."""
    timestamped = log.filter(F.col("datetime").isNotNull())
    return timestamped.select(
        *dict.fromkeys(["sys_event_id", "datetime", *columns])
    ).distinct()


def filter_recent_events(
    log: DataFrame, hours: int = 24, now: dt.datetime | None = None
) -> DataFrame:
    """Keep events since ``hours`` before ``now``, which defaults to the log's latest timestamp."""
    if not 1 <= hours <= MAX_HOURS:
        raise ValueError(f"hours must be between 1 and {MAX_HOURS}, not {hours}")
    lookback = F.lit(dt.timedelta(hours=hours))
    start = (
        timestamp_literal(now) - lookback
        if now
        else log.agg(F.max("datetime") - lookback).scalar()
    )
    return log.filter(F.col("datetime") >= start)


def list_events(log: DataFrame) -> DataFrame:
    """Return deduplicated events, newest first."""
    events = deduplicate_events(log, *log.columns).withColumnRenamed(
        "sys_event_id", "event_id"
    )
    return events.orderBy(F.desc("datetime"))


def aggregate_counters(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate already deduplicated events into ``COUNTER_COLUMNS`` by the given keys."""
    aggregates = (
        F.count("*"),
        F.count_if(F.col("status") == SUCCESS),
        F.count_if(F.col("status") == FAILED),
        F.count("duration_ms"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)),
    )
    return events.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in zip(COUNTER_COLUMNS, aggregates))
    )


def merge_counters(counters: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the counters by the given keys."""
    return counters.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in COUNTER_COLUMNS)
    )


def compute_health_metrics(counters: DataFrame) -> DataFrame:
    """Compute availability (%) and mean latency from counters; each is 0 when there is no data."""
    availability = F.try_divide(F.col("success_count") * 100.0, "event_count")
    return counters.select(
        *(name for name in counters.columns if name not in COUNTER_COLUMNS),
        "event_count",
        F.coalesce(availability, F.lit(0.0)).alias("availability"),
        F.coalesce(F.try_divide("total_ms", "timed_count"), F.lit(0.0)).alias(
            "avg_latency_ms"
        ),
        "error_count",
    )


def overall_health(log: DataFrame) -> DataFrame:
    """Return one row of metrics for the whole log, rounded half-even to one decimal place."""
    return compute_health_metrics(
        aggregate_counters(deduplicate_events(log, "status", "duration_ms"))
    ).select(
        F.bround("availability", 1).alias("availability"),
        F.bround("avg_latency_ms", 1).alias("avg_latency_ms"),
        "error_count",
    )


def health_by_service(log: DataFrame) -> DataFrame:
    """Compute unrounded health metrics by UTC day, service and model."""
    events = deduplicate_events(log, "service", "model_id", "status", "duration_ms")
    event_date = to_utc_date("datetime").alias("event_date")
    return compute_health_metrics(
        aggregate_counters(events, event_date, "service", "model_id")
    )


def events_per_hour(log: DataFrame) -> DataFrame:
    """Count events per UTC hour from the first event to the last, filling gaps with 0."""
    counts = (
        deduplicate_events(log).groupBy(epoch_hour("datetime").alias("hour")).count()
    )
    hour_range = counts.agg(F.sequence(F.min("hour"), F.max("hour")).alias("hours"))
    all_hours = hour_range.select(F.explode("hours").alias("hour"))
    return all_hours.join(counts, "hour", "left").select(
        hour_start("hour").alias("hour_start"),
        F.coalesce("count", F.lit(0)).alias("event_count"),
    )
