"""Evaluate forecast accuracy against actual sales.

The metrics expect rows with a forecast ``value`` and an ``actual``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import FORECAST_KEY
from shelfcast.functions.labels import first_matching_label
from shelfcast.functions.numbers import is_finite, stable_sum
from shelfcast.operators.joins import join_null_safe
from shelfcast.operators.monthly import drop_net_returns
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.runtime.scratch import materialize


def error() -> Column:
    """Return the signed forecast error, which is positive for an over-forecast."""
    return F.col("value") - F.col("actual")


def filter_sales_to_forecast_months(
    sales: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Filter sales to the range from the first to the last forecast month, before any shuffle."""
    min_date, max_date = (
        predictions.agg(agg_fn("date")).scalar() for agg_fn in (F.min, F.max)
    )
    return sales.filter(
        F.col("date").between(F.trunc(min_date, "month"), F.last_day(max_date))
    )


def match_actuals(forecasts: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Join each finite forecast to its shop-item pair's monthly sales, with units as ``actual``.

    Forecasts for months with no sales or with net returns are dropped, consistent with how
    training excludes those months.
    """
    actuals = drop_net_returns(monthly_sales).withColumnsRenamed(
        {"year_month_date": "date", "monthly_items": "actual"}
    )
    return forecasts.filter(is_finite("value")).join(actuals, FORECAST_KEY)


def reconcile(forecasts: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Total the pairs and units ``match_actuals`` keeps or drops, by month, shop and ``status``.

    Only months with a finite forecast are included.
    """
    finite_forecasts = forecasts.filter(is_finite("value")).select(
        *FORECAST_KEY, "value"
    )
    finite_forecasts = materialize(finite_forecasts, "forecasts")
    # Safe to broadcast: the number of distinct dates is bounded by the calendar.
    dates = F.broadcast(finite_forecasts.select("date").distinct())
    actuals = monthly_sales.withColumnRenamed("year_month_date", "date").join(
        dates, "date", "left_semi"
    )
    status_conditions = {
        "not_forecast": F.col("value").isNull(),
        "not_sold": F.col("monthly_items").isNull(),
        "net_return": F.col("monthly_items") < 0,
    }
    unit_cols = {"forecast_units": "value", "actual_units": "monthly_items"}
    return (
        finite_forecasts.join(actuals, FORECAST_KEY, "full")
        .groupBy(
            "date",
            "shop_id",
            first_matching_label(status_conditions, "matched").alias("status"),
        )
        .agg(
            F.count("*").alias("pairs"),
            *(
                F.coalesce(stable_sum(col), F.lit(0.0)).alias(name)
                for name, col in unit_cols.items()
            ),
        )
    )


def error_metrics(*names: str) -> list[Column]:
    """Return the requested aggregate expressions: any of samples, mape, mse, rmse, mae, bias, r2.

    MAPE is a percentage and skips actuals of 0. R2 is null if all actuals are equal.
    """
    forecast_error, actual = error(), F.col("actual")
    mse = F.avg(forecast_error * forecast_error)
    has_variance = F.min(actual) < F.max(actual)
    metrics = {
        "samples": F.count("*"),
        "mape": F.avg(F.when(actual > 0, F.try_divide(F.abs(forecast_error), actual)))
        * 100,
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(forecast_error)),
        "bias": F.avg(forecast_error),
        "r2": F.when(has_variance, 1 - F.try_divide(mse, F.var_pop(actual))),
    }
    return [metrics[name].alias(name) for name in names]


def baseline_mae(forecast_col: str) -> Column:
    """Return an aggregate expression for the mean absolute error of ``forecast_col``."""
    return F.avg(F.abs(F.col(forecast_col) - F.col("actual")))


def compute_accuracy_metrics(
    matched: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the sample count, MAE, RMSE, exact median absolute error and R2 per group."""
    df = materialize(matched.select(*group_cols, "value", "actual"), "errors")
    metrics = df.groupBy(*group_cols).agg(
        *error_metrics("samples", "mae", "rmse", "r2")
    )
    joined = join_null_safe(metrics, median_absolute_error(df, group_cols), group_cols)
    return joined.select(*group_cols, "samples", "mae", "rmse", "medae", "r2")


def median_absolute_error(
    matched: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact median absolute error per group as ``medae``."""
    return exact_quantiles(matched, group_cols, F.abs(error()), {"medae": 0.5})


def evaluate_by_category(matched: DataFrame) -> DataFrame:
    """Compute the evaluation metrics and test date range for each category."""
    return (
        matched.filter(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            *error_metrics("samples", "mape", "mse", "rmse", "mae", "bias"),
            F.min("date").alias("test_start_date"),
            F.last_day(F.max("date")).alias("test_end_date"),
        )
    )


def compare_with_baselines(matched: DataFrame) -> DataFrame:
    """Compare model MAE with the previous-month and rolling-mean baselines, by month and region.

    The input must include the lag features. A positive ``skill`` beats the previous-month baseline.
    """
    metrics = matched.groupBy("date", "region").agg(
        F.count("*").alias("samples"),
        baseline_mae("value").alias("model_mae"),
        baseline_mae("monthly_items_lag_1").alias("lag_mae"),
        baseline_mae("rolling_mean_3").alias("rolling_mae"),
    )
    return metrics.withColumn("skill", 1 - F.try_divide("model_mae", "lag_mae"))


def interval_coverage(matched: DataFrame) -> DataFrame:
    """Count actuals below, inside and above finite prediction intervals, by month and region."""
    actual = F.col("actual")
    lower = F.col("value_lower")
    upper = F.col("value_upper")
    position = first_matching_label(
        {"below": actual < lower, "above": actual > upper}, "inside"
    )
    return (
        matched.filter(is_finite(lower) & is_finite(upper))
        .groupBy("date", "region")
        .agg(
            F.count("*").alias("samples"),
            *(
                F.count_if(position == name).alias(name)
                for name in ("below", "inside", "above")
            ),
            (F.count_if(position == "inside") / F.count("*")).alias("coverage"),
            F.avg(upper - lower).alias("mean_width"),
        )
    )


def largest_misses(matched: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` forecasts with the largest absolute error per month and category.

    Spark applies the rank limit within each task before the shuffle (for ``top_n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large category doesn't cause skew.
    """
    error_window = Window.partitionBy("date", "category_id").orderBy(
        F.desc(F.abs("error")),
        F.col("shop_id").cast("bigint"),
        F.col("item_id").cast("bigint"),
    )
    return (
        matched.withColumn("error", F.round(error(), 4))
        .withColumn("position", F.row_number().over(error_window))
        .filter(F.col("position") <= top_n)
        .select(
            "date",
            "category_id",
            "position",
            "shop_id",
            "item_id",
            "value",
            "actual",
            "error",
        )
    )
