"""Dashboard queries for forecasts, model quality and feedback.

``data_dir`` can be a data folder or a folder of serving tables, which are populated by the monthly
cycle, the forecast stream and feedback submissions. Only ``history_and_forecast`` requires a data
folder.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import forecast_store
from shelfcast.jobs.serving import ServingTables
from shelfcast.operators import evaluations, forecasts
from shelfcast.operators.feedback import summarize_feedback
from shelfcast.operators.forecasts import NO_FILTER, ForecastFilter
from shelfcast.runtime.scratch import scratch_path
from shelfcast.sources.data_folder import SERVING_SOURCES, DataFolder
from shelfcast.sources.parquet import read_table


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions, shops and categories available for filtering the stored forecasts."""
    return forecasts.filter_options(
        _read_serving_source(spark, data_dir, "predictions")
    )


def filtered_forecasts(
    spark: SparkSession, data_dir: str, selection: ForecastFilter = NO_FILTER
) -> DataFrame:
    """Return the selected current forecasts with dashboard column names, sorted by date."""
    return forecasts.with_dashboard_names(
        _read_filtered_forecasts(spark, data_dir, selection)
    ).orderBy("date")


def forecast_kpis(
    spark: SparkSession, data_dir: str, selection: ForecastFilter = NO_FILTER
) -> DataFrame:
    """Compute the overall KPIs: forecast units, shops covered and mean model MAPE."""
    evaluation_df = _read_serving_source(spark, data_dir, "model_evaluation")
    return forecasts.compute_overall_kpis(
        _read_filtered_forecasts(spark, data_dir, selection), evaluation_df
    )


def forecast_timeline(
    spark: SparkSession, data_dir: str, selection: ForecastFilter = NO_FILTER
) -> DataFrame:
    """Sum forecast units and their interval bounds by forecast date."""
    return forecasts.sum_by_forecast_date(
        _read_filtered_forecasts(spark, data_dir, selection)
    )


def units_by_category(
    spark: SparkSession, data_dir: str, selection: ForecastFilter = NO_FILTER
) -> DataFrame:
    """Rank categories by forecast units."""
    return forecasts.rank_categories(
        _read_filtered_forecasts(spark, data_dir, selection)
    )


def forecast_preview(
    spark: SparkSession,
    data_dir: str,
    selection: ForecastFilter = NO_FILTER,
    size: int = 50,
) -> DataFrame:
    """Return the first rows of a forecast export, formatted for display, with the total count."""
    return forecasts.preview(_read_filtered_forecasts(spark, data_dir, selection), size)


def history_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine actual and forecast units into one monthly time series."""
    data = DataFolder(spark, data_dir)
    return forecasts.history_and_forecast(data.sales, data.current_forecasts)


def export_forecasts(
    spark: SparkSession,
    data_dir: str,
    selection: ForecastFilter = NO_FILTER,
    file_format: str = "csv",
    name: str = "forecasts",
    output: str | None = None,
) -> DataFrame:
    """Export the selected current forecasts and return the rows read back from the files."""
    filtered_df = _read_filtered_forecasts(spark, data_dir, selection)
    output = output or scratch_path(spark, "export")
    return forecast_store.export(filtered_df, output, name, file_format).rows


def evaluation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model metrics by category."""
    return evaluations.evaluation_table(
        _read_serving_source(spark, data_dir, "model_evaluation")
    )


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means of the stored model metrics and the periods they cover."""
    return evaluations.evaluation_summary(
        _read_serving_source(spark, data_dir, "model_evaluation")
    )


def feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user feedback reports by issue type and severity."""
    return summarize_feedback(_read_serving_source(spark, data_dir, "feedback"))


def _read_filtered_forecasts(
    spark: SparkSession, data_dir: str, selection: ForecastFilter
) -> DataFrame:
    return selection.apply(
        forecasts.current_forecasts(
            _read_serving_source(spark, data_dir, "predictions")
        )
    )


def _read_serving_source(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    if (tables := ServingTables(spark, data_dir)).exist():
        return tables.table(table_name)
    return read_table(spark, data_dir, SERVING_SOURCES[table_name])
