"""Exact demand reports and summary statistics for the training table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_index
from shelfcast.functions.numbers import from_ticks, to_ticks
from shelfcast.operators.catalogs import Catalogs
from shelfcast.operators.joins import as_lookup
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.sales import sum_by_month
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_concurrently
from shelfcast.runtime.tasks import task_count

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def regional_demand(
    sales: DataFrame,
    aliases: DataFrame,
    catalogs: Catalogs,
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate units, returns and revenue by month, macro region and general category.

    Includes the units for the same month of the prior year. Sales are pre-aggregated by shop and
    item to reduce the input to the lookup joins and distinct counts. If ``num_partitions`` is
    omitted, it is derived by counting the sales.
    """
    quantity = F.col("item_cnt_day")
    measures = {
        "units": to_ticks(quantity),
        "returned_units": to_ticks(F.when(quantity < 0, -quantity).otherwise(0.0)),
        "revenue": to_ticks("item_price") * quantity,
    }
    segment_key = ["macro_region", "general_category"]
    totals = sum_by_month(sales, measures, aliases)
    by_item = totals.repartition(num_partitions or task_count(sales), "item_id")
    # Rows are partitioned by item, so count each item's first row per group to avoid a distinct count.
    item_window = Window.partitionBy(
        "item_id", "year_month_date", *segment_key
    ).orderBy("shop_id")
    report = (
        catalogs.describe(by_item)
        .withColumn(
            "new_item", F.when(F.row_number().over(item_window) == 1, F.col("item_id"))
        )
        .groupBy("year_month_date", *segment_key)
        .agg(
            *(from_ticks(F.sum(name)).alias(name) for name in measures),
            F.count_distinct("shop_id").alias("shop_count"),
            F.count("new_item").alias("item_count"),
        )
    )
    month_window = Window.partitionBy(*segment_key).orderBy(
        month_index("year_month_date")
    )
    prior_year_units = F.max("units").over(month_window.rangeBetween(-12, -12))
    return report.withColumn("units_year_before", prior_year_units)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column.

    The input is scanned once to build a frequency table, from which all statistics are derived.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    unpivoted = numeric_df.unpivot([], list(columns), "column_name", "value").dropna()
    frequencies = materialize(
        unpivoted.groupBy("column_name", "value").count(), "frequencies"
    )
    value, weight = F.col("value"), F.col("count")
    totals = frequencies.groupBy("column_name").agg(
        F.sum(weight).alias("row_count"),
        (F.sum(value * weight) / F.sum(weight)).alias("mean"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    totals, quartiles = run_concurrently(
        df.sparkSession,
        partial(as_lookup, totals, "column-totals"),
        partial(
            exact_quantiles, frequencies, ["column_name"], value, _QUARTILES, "count"
        ),
    )
    variance = F.try_divide(
        F.sum((value - F.col("mean")) ** 2 * weight), F.sum(weight) - 1
    )
    moments = (
        frequencies.join(totals, "column_name")
        .groupBy(*totals.columns)
        .agg(F.sqrt(variance).alias("std"))
    )
    # All-null columns are missing from the frequency table but still need an output row.
    column_names = df.sparkSession.sql(
        "SELECT explode(:names) AS column_name", {"names": list(columns)}
    )
    profile = column_names.join(
        moments.join(quartiles, "column_name"), "column_name", "left"
    )
    return profile.fillna(0, ["row_count"]).select(
        "column_name", "row_count", "mean", "std", "min_value", *_QUARTILES, "max_value"
    )
