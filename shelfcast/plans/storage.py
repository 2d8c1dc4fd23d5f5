"""Load, append to and compact serving and data lake tables."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import timestamp_literal
from shelfcast.functions.ids import cast_ids_to_string
from shelfcast.jobs import feedback, forecast_store
from shelfcast.jobs.lake import Lake
from shelfcast.jobs.serving import ServingTables, empty_sources, read_sources
from shelfcast.operators.constraints import to_serving_catalogs
from shelfcast.operators.feedback import summarize_feedback
from shelfcast.operators.forecasts import current_forecasts, compute_regional_kpis
from shelfcast.runtime import files
from shelfcast.runtime.scratch import scratch_path
from shelfcast.sources.catalogs import write_catalogs
from shelfcast.sources.data_folder import SERVING_SOURCES, DataFolder
from shelfcast.sources.parquet import table_path
from shelfcast.streaming.forecasts import start_loading
from shelfcast.streaming.sinks import StreamTarget, wait_for

# Query spanning the bronze, silver and gold layers. Returns units sold to date, requested keys
# and requested keys with history, by macro region.
REQUESTS_BY_REGION = """
    WITH sold AS (
        SELECT shop_id, sum(monthly_items) AS units FROM silver.monthly_sales GROUP BY shop_id
    ), requested AS (
        SELECT string(k.shop_id) AS shop_id, count(*) AS keys, count(h.item_id) AS with_history
        FROM bronze.test_keys AS k
        LEFT JOIN gold.last_hist_data AS h
            ON string(k.shop_id) = h.shop_id AND string(k.item_id) = h.item_id
        GROUP BY k.shop_id
    )
    SELECT
        macro_region,
        count(*) AS shops,
        coalesce(sum(units), 0) AS units_sold,
        coalesce(sum(keys), 0) AS requested_keys,
        coalesce(sum(with_history), 0) AS keys_with_history
    FROM gold.shops_fe LEFT JOIN sold USING (shop_id) LEFT JOIN requested USING (shop_id)
    GROUP BY macro_region
"""


def load_serving_tables(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Refresh the seven serving tables, enforcing constraints, and return their row counts."""
    tables = ServingTables(spark, output or scratch_path(spark, "serving"))
    return tables.refresh(_read_serving_sources(DataFolder(spark, data_dir)), strict)


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    new_from: dt.datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return dashboard KPIs by date and region, before and after streaming in new forecasts.

    The ``loaded`` stage batch-loads predictions created before ``new_from`` into the serving
    tables, and the ``updated`` stage streams in the rest. If ``new_from`` is omitted, only rows
    with a null ``created_at`` are batch-loaded.
    """
    data = DataFolder(spark, data_dir)
    output = output or scratch_path(spark, "serving")
    tables = ServingTables(spark, output)
    sources = _read_serving_sources(data)
    is_new = _created_since(new_from)

    def compute_stage_kpis(stage: str) -> DataFrame:
        forecasts_df = current_forecasts(tables.table("predictions"))
        kpis_df = compute_regional_kpis(forecasts_df, tables.table("model_evaluation"))
        return kpis_df.select(F.lit(stage).alias("stage"), "*")

    tables.refresh(sources | {"predictions": sources["predictions"].filter(~is_new)})
    initial_kpis_df = compute_stage_kpis("loaded")
    # The refresh overwrote any rows from earlier streams, so start from a new checkpoint.
    target = StreamTarget(output, checkpoints=scratch_path(spark, "stream"))
    wait_for(
        start_loading(data.stream("past_predictions").filter(is_new), None, target)
    )
    return initial_kpis_df.union(compute_stage_kpis("updated"))


def serve_feedback(
    spark: SparkSession,
    data_dir: str,
    new_from: dt.datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Submit new feedback and return the summary, with the previous counts in ``total_before``.

    Reports created before ``new_from`` are preloaded into the serving table, and the rest are
    submitted to it. If ``new_from`` is omitted, only rows with a null ``created_at`` are preloaded.
    """
    data = DataFolder(spark, data_dir)
    is_new = _created_since(new_from)
    tables = ServingTables(spark, output or scratch_path(spark, "serving"))
    catalogs = to_serving_catalogs(data.catalogs)
    feedback_df = data.table("feedback")
    parent_tables = {
        name: cast_ids_to_string(catalogs[name]) for name in ("categories", "items")
    }
    tables.refresh(
        empty_sources(spark) | parent_tables | {"feedback": feedback_df.filter(~is_new)}
    )

    group_keys = ["issue_type", "severity"]
    initial_counts_df = (
        tables.table("feedback")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("total_before"))
    )
    feedback.submit_to_serving(feedback_df.filter(is_new), tables)
    summary_df = (
        summarize_feedback(tables.table("feedback"))
        .join(initial_counts_df, group_keys, "left")
        .fillna(0)
    )
    return summary_df.select(
        *group_keys, "total", "total_before", "total_reports", "issue_types"
    )


def serving_rejections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the serving tables and count rejected rows by table and violated constraint."""
    output = output or scratch_path(spark, "serving")
    load_serving_tables(spark, data_dir, output=output)
    return ServingTables(spark, output).rejections()


def load_lake_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and register the bronze, silver and gold datasets, and return their row counts."""
    lake = Lake(spark, output or scratch_path(spark, "lake"))
    lake.load(DataFolder(spark, data_dir))
    return lake.row_counts()


def adhoc_lake_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = REQUESTS_BY_REGION,
    output: str | None = None,
) -> DataFrame:
    """Run SQL against the bronze, silver and gold databases, loading the lake first if empty."""
    lake = Lake(spark, output or scratch_path(spark, "lake"))
    if lake.is_loaded():
        lake.register()
    else:
        lake.load(DataFolder(spark, data_dir))
    return spark.sql(statement)


def compact_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the appended runs into one current forecast per month, shop and item."""
    output = output or scratch_path(spark, "compacted")
    forecast_store.compact(
        DataFolder(spark, data_dir).table("past_predictions"), output
    )
    return forecast_store.read_compacted(spark, output).drop("prediction_date")


def submit_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store valid feedback submissions and return the outcome of each submission."""
    data = DataFolder(spark, data_dir)
    tables = map(data.table, ("feedback", "items_raw", "item_categories_raw"))
    output = output or scratch_path(spark, "reports")
    return feedback.submit(*tables, files.join(output, "feedback"))


def _read_serving_sources(data: DataFolder) -> dict[str, DataFrame]:
    catalogs_dir = scratch_path(data.spark, "catalogs")
    write_catalogs(data.catalogs, catalogs_dir)
    source_paths = {
        name: table_path(data.folder, table) for name, table in SERVING_SOURCES.items()
    }
    return read_sources(data.spark, catalogs_dir, source_paths)


def _created_since(cutoff: dt.datetime | None) -> Column:
    has_timestamp = F.col("created_at").isNotNull()
    return (
        has_timestamp
        if cutoff is None
        else has_timestamp & (F.col("created_at") >= timestamp_literal(cutoff))
    )
