"""Sliding-window health metrics computed from the service event stream.

Each event is counted exactly once in its event-time windows, however late it or its duplicates
arrive. A watermark would break both guarantees, and streaming state would otherwise be unbounded,
so seen IDs are stored in a table partitioned by day. Each batch reads only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.dates import epoch_hour, hour_start, to_utc_date
from shelfcast.operators.health import (
    COUNTER_COLUMNS,
    merge_counters,
    compute_health_metrics,
    aggregate_counters,
)
from shelfcast.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, table_schema
from shelfcast.sources.upserts import InsertOnlyTable, UpsertTable
from shelfcast.streaming.sinks import StreamTarget

_SEEN_EVENTS_SCHEMA = table_schema(
    sys_event_id=TEXT, datetime=TIMESTAMP, status=TEXT, duration_ms=INT, event_date=DATE
)
_PERIOD_SCHEMA = table_schema(period_start=TIMESTAMP, period_end=TIMESTAMP)
_PERIOD_COUNTERS_SCHEMA = table_schema(
    *_PERIOD_SCHEMA, **dict.fromkeys(COUNTER_COLUMNS, BIGINT)
)


def start_health_tracking(
    event_stream: DataFrame, target: StreamTarget, window_hours: int = 24
) -> list[StreamingQuery]:
    """Maintain counters for sliding windows of ``window_hours`` that start on each UTC hour."""
    if window_hours < 1:
        raise ValueError(f"a period lasts at least 1 hour, not {window_hours}")
    spark = event_stream.sparkSession
    events_table = InsertOnlyTable(
        spark, target.path("events"), _SEEN_EVENTS_SCHEMA, "sys_event_id", "event_date"
    )
    periods_table = _periods_table(spark, target)

    def process_batch(batch_df: DataFrame, change: str) -> None:
        new_events_df = events_table.insert_missing(change, batch_df)
        periods_table.merge(
            change,
            _aggregate_period_counters(new_events_df, window_hours),
            _merge_period_counters,
        )

    events_df = event_stream.filter(F.col("datetime").isNotNull()).withColumn(
        "event_date", to_utc_date("datetime")
    )
    return [
        target.for_each_batch(
            events_df.select(*_SEEN_EVENTS_SCHEMA.names), "periods", process_batch
        )
    ]


def read_period_metrics(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Return the event count, availability, latency and errors for each non-empty window."""
    return compute_health_metrics(_periods_table(spark, target).read())


def _aggregate_period_counters(events_df: DataFrame, window_hours: int) -> DataFrame:
    """Aggregate counters per window, pre-aggregating by hour so that few rows are exploded."""
    hourly_df = aggregate_counters(events_df, epoch_hour("datetime").alias("hour"))
    start_hours = F.sequence(F.col("hour") - (window_hours - 1), F.col("hour"))
    exploded_df = hourly_df.withColumn(
        "first_hour", F.explode(start_hours)
    ).withColumns(
        {
            "period_start": hour_start("first_hour"),
            "period_end": hour_start(F.col("first_hour") + window_hours),
        }
    )
    return _merge_period_counters(exploded_df)


def _merge_period_counters(tallies: DataFrame) -> DataFrame:
    return merge_counters(tallies, *_PERIOD_SCHEMA.names)


def _periods_table(spark: SparkSession, target: StreamTarget) -> UpsertTable:
    return UpsertTable(
        spark, target.path("periods"), _PERIOD_COUNTERS_SCHEMA, _PERIOD_SCHEMA.names
    )
