"""Evaluate stored forecasts against actual sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, monthly, sketches
from shelfcast.operators.feedback import compare_feedback_to_actuals
from shelfcast.runtime.scratch import scratch_path
from shelfcast.sources.data_folder import DataFolder
from shelfcast.sources.parquet import read_table, replace_table


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, median error and R2 for each forecast month."""
    return accuracy.compute_accuracy_metrics(
        _load_forecasts_with_actuals(spark, data_dir), ["date"]
    )


def evaluate_by_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the evaluation table of error metrics per category across all months."""
    metrics_df = accuracy.evaluate_by_category(
        _load_forecasts_with_actuals(spark, data_dir)
    )
    return replace_table(
        metrics_df, output or scratch_path(spark, "evaluation"), "evaluation"
    )[0]


def forecast_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts with the previous-month and rolling-mean baselines by month and region."""
    data = DataFolder(spark, data_dir)
    lagged_df = monthly.add_lag_features(data.monthly_demand)
    return accuracy.compare_with_baselines(
        accuracy.match_actuals(data.current_forecasts, lagged_df)
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often actuals fall within the prediction intervals, by month and region."""
    return accuracy.interval_coverage(_load_forecasts_with_actuals(spark, data_dir))


def worst_forecasts(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the forecasts with the largest errors for each month and category."""
    return accuracy.largest_misses(_load_forecasts_with_actuals(spark, data_dir), top)


def reconcile_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecasts without sales and sales without forecasts, by month and shop."""
    return accuracy.reconcile(*_load_forecasts_and_demand(spark, data_dir))


def feedback_vs_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user reports of over- and underforecasting that actual sales confirm."""
    return compare_feedback_to_actuals(
        read_table(spark, data_dir, "feedback"),
        _load_forecasts_with_actuals(spark, data_dir),
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail quantiles of absolute error per category."""
    return sketches.error_quantiles(_load_forecasts_with_actuals(spark, data_dir))


def _load_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.match_actuals(*_load_forecasts_and_demand(spark, data_dir))


def _load_forecasts_and_demand(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    sales_df = accuracy.filter_sales_to_forecast_months(
        data.sales, data.table("past_predictions")
    )
    demand_df = monthly.monthly_demand(monthly.monthly_totals(sales_df, data.aliases))
    return data.current_forecasts, demand_df
