"""Estimates from mergeable sketches: one scan, and a few kilobytes shuffled per task and group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import OUTLIER_GROUP, OUTLIER_MEASURES, SHOP_ITEM_KEY
from shelfcast.functions.dates import to_utc_date
from shelfcast.operators.accuracy import error
from shelfcast.operators.health import deduplicate_events
from shelfcast.operators.sales import amounts_by_month

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
PERCENTILE_ACCURACY = 1_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def sales_profile(enriched_sales: DataFrame) -> DataFrame:
    """Estimate price and quantity percentiles per outlier group, with exact count, min and max."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p98": 0.98}
    profiles = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("row_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            *_percentiles(F.col(name), quantiles),
        )
        for name in OUTLIER_MEASURES
    ]
    grouped = enriched_sales.groupBy(*OUTLIER_GROUP).agg(
        F.array(*profiles).alias("profiles")
    )
    return grouped.select(*OUTLIER_GROUP, F.inline("profiles"))


def assortment_counts(sales: DataFrame, aliases: DataFrame) -> DataFrame:
    """Estimate the distinct shops, items and shop-item pairs with sales in each month.

    The 'all' period is computed by merging the monthly sketches.
    """
    sketch_inputs = {
        "shop_count": "shop_id",
        "item_count": "item_id",
        "pair_count": F.xxhash64(*SHOP_ITEM_KEY),
    }
    rows = amounts_by_month(sales, {"sale_rows": F.lit(1)}, aliases)
    monthly_sketches = rows.groupBy(F.col("year_month_date").alias("month")).agg(
        F.sum("sale_rows").alias("sale_rows"),
        *(
            F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    by_period = monthly_sketches.withColumn(
        "period", F.col("month").cast("string").substr(1, 7)
    )
    overall = monthly_sketches.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("sale_rows"), F.lit(0)).alias("sale_rows"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    sketches = by_period.drop("month").unionByName(overall)
    return sketches.select(
        "period",
        "sale_rows",
        *(F.hll_sketch_estimate(name).alias(name) for name in sketch_inputs),
    )


def error_quantiles(matched_forecasts: DataFrame) -> DataFrame:
    """Estimate the median, p90 and p99 absolute forecast error per category."""
    return matched_forecasts.groupBy("category_id").agg(
        F.count("*").alias("samples"),
        *_percentiles(F.abs(error()), {"medae": 0.5, "p90": 0.9, "p99": 0.99}),
    )


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency by UTC day and service, ignoring null durations."""
    timed_events = deduplicate_events(
        log.filter(F.col("duration_ms").isNotNull()), "service", "duration_ms"
    )
    return timed_events.groupBy(
        to_utc_date("datetime").alias("event_date"), "service"
    ).agg(
        F.count("*").alias("event_count"),
        F.max("duration_ms").alias("max_ms"),
        *_percentiles(
            F.col("duration_ms"), {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
        ),
    )


def _percentiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Build percentile aggregates from a single sketch so that the estimates are monotonic."""
    estimates = F.percentile_approx(
        value.cast("double"), list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
