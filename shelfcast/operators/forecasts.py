"""Dashboard queries over stored forecasts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import FORECAST_KEY
from shelfcast.functions.dates import month_start, to_utc_date
from shelfcast.functions.numbers import finite_or_null, stable_sum
from shelfcast.schemas import PREDICTIONS

FORECAST_VALUE_COLUMNS = ["value", "value_lower", "value_upper"]

# Maps each filter dimension to the column it filters on.
_DIMENSIONS = {"regions": "region", "shops": "shop_id", "categories": "category_id"}


@dataclass(frozen=True)
class ForecastFilter:
    """Regions, shops and categories to keep. An empty list keeps everything, nulls included."""

    regions: Sequence[str] = ()
    shops: Sequence[int] = ()
    categories: Sequence[int] = ()

    def apply(self, forecasts: DataFrame) -> DataFrame:
        """Return the forecasts that match every non-empty filter."""
        for dimension, column in _DIMENSIONS.items():
            if selected_values := getattr(self, dimension):
                forecasts = forecasts.filter(F.col(column).isin(*selected_values))
        return forecasts


NO_FILTER = ForecastFilter()


def has_forecast_key() -> Column:
    """Return a predicate that is true when date, shop id and item id are all non-null."""
    return (
        F.col("date").isNotNull()
        & F.col("shop_id").isNotNull()
        & F.col("item_id").isNotNull()
    )


def current_forecasts(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each month, shop and item.

    A null ``created_at`` sorts as oldest, and the highest id breaks ties. Spark keeps only the top
    row per key in each task before the shuffle, so frequently scored keys do not cause skew.
    """
    newest_first = Window.partitionBy(*FORECAST_KEY).orderBy(
        F.desc_nulls_last("created_at"), F.desc("id")
    )
    ranked = predictions.filter(has_forecast_key()).withColumn(
        "rank", F.row_number().over(newest_first)
    )
    return ranked.filter(F.col("rank") == 1).select(*PREDICTIONS.names)


def current_forecasts_with_version_count(predictions: DataFrame) -> DataFrame:
    """Return ``current_forecasts`` with the number of distinct predictions for each key."""
    latest_prediction = F.max_by(
        F.struct(*PREDICTIONS.names), F.struct("created_at", "id")
    )
    return (
        predictions.filter(has_forecast_key())
        .groupBy(*FORECAST_KEY)
        .agg(
            latest_prediction.alias("newest"), F.count_distinct("id").alias("versions")
        )
        .select("newest.*", "versions")
    )


def with_dashboard_names(forecasts: DataFrame) -> DataFrame:
    """Rename ``region`` and ``created_at`` to the names used by the dashboard and its exports."""
    return forecasts.withColumnsRenamed(
        {"region": "region_id", "created_at": "run_date"}
    )


def filter_options(predictions: DataFrame) -> DataFrame:
    """List the distinct regions, shops and categories, each numbered in ascending order."""
    columns = list(_DIMENSIONS.values())
    # Each row sets only one column, so ordering by all three sorts values by their native type.
    distinct_values = predictions.groupingSets(
        [[name] for name in columns], *columns
    ).count()
    dimension = F.coalesce(
        *(
            F.when(F.col(column).isNotNull(), name)
            for name, column in _DIMENSIONS.items()
        )
    )
    options = distinct_values.withColumn("dimension", dimension).filter(
        F.col("dimension").isNotNull()
    )
    return options.select(
        "dimension",
        F.coalesce(*(F.col(name).cast("string") for name in columns)).alias(
            "option_value"
        ),
        F.row_number()
        .over(Window.partitionBy("dimension").orderBy(*columns))
        .alias("position"),
    )


def compute_overall_kpis(forecasts: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Return one row with total forecast units (truncated), shop count and overall mean MAPE."""
    totals = forecasts.agg(
        _sum_or_zero("value").try_cast("bigint").alias("total_units"),
        F.count_distinct("shop_id").alias("stores_count"),
    )
    return totals.withColumn("avg_mape", _mean_mape(evaluations))


def compute_regional_kpis(forecasts: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Aggregate counts, units and bounds by date and region, and add the overall mean MAPE."""
    totals = forecasts.groupBy("date", "region").agg(
        F.count("*").alias("forecasts"),
        F.count_distinct("shop_id").alias("stores_count"),
        *(_sum_or_zero(name).alias(name) for name in FORECAST_VALUE_COLUMNS),
    )
    return totals.withColumn("avg_mape", _mean_mape(evaluations))


def sum_by_forecast_date(forecasts: DataFrame) -> DataFrame:
    """Sum forecast units and their stored bounds by forecast date."""
    return forecasts.groupBy("date").agg(
        *(_sum_or_zero(name).alias(name) for name in FORECAST_VALUE_COLUMNS)
    )


def rank_categories(forecasts: DataFrame) -> DataFrame:
    """Rank categories by descending forecast units, excluding null categories."""
    totals = (
        forecasts.filter(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.round(_sum_or_zero("value"), 4).alias("value"))
    )
    # An unpartitioned window is safe here: there is only one row per category.
    rank_window = Window.orderBy(F.desc("value"), "category_id")
    return totals.withColumn("position", F.row_number().over(rank_window))


def preview(forecasts: DataFrame, limit: int = 50) -> DataFrame:
    """Return the first forecasts by date and id, formatted for display, with the total count."""
    first_rows = forecasts.orderBy("date", "id").limit(limit)
    return first_rows.select(
        F.row_number().over(Window.orderBy("date", "id")).alias("position"),
        "item_id",
        "shop_id",
        "category_id",
        F.col("region").alias("region_id"),
        F.col("date").cast("string").alias("date"),
        to_utc_date("created_at").cast("string").alias("run_date"),
        F.rint(finite_or_null("value")).try_cast("bigint").alias("value"),
    ).withColumn("total_rows", forecasts.agg(F.count("*")).scalar())


def history_and_forecast(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return actual units, forecast units and bounds by calendar month; null where missing."""
    month = month_start("date").alias("year_month_date")
    monthly_actuals = sales.groupBy(month).agg(
        stable_sum("item_cnt_day").alias("actual_units")
    )
    monthly_forecasts = forecasts.groupBy(month).agg(
        *(
            stable_sum(finite_or_null(name)).alias(name)
            for name in FORECAST_VALUE_COLUMNS
        )
    )
    return monthly_actuals.join(monthly_forecasts, "year_month_date", "full")


def _mean_mape(evaluations: DataFrame) -> Column:
    return F.coalesce(
        evaluations.agg(F.avg(finite_or_null("mape"))).scalar(), F.lit(0.0)
    )


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(stable_sum(finite_or_null(column)), F.lit(0.0))
