"""Data preparation steps that build the catalogs and monthly training table from raw sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import GROUP_AVERAGES, LAG_FEATURES, MONTH_KEY, SHOP_ITEM_KEY
from shelfcast.functions.ids import cast_ids_to_string
from shelfcast.operators import catalogs, monthly, reports
from shelfcast.operators.sales import sales_activity
from shelfcast.runtime.scratch import materialize, scratch_path
from shelfcast.sources.data_folder import DataFolder
from shelfcast.sources.parquet import replace_table


def shop_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shop catalog with each shop's region, macro region and sales-volume segment."""
    data = DataFolder(spark, data_dir)
    shops_df = catalogs.add_shop_regions(
        data.table("shops_raw"), data.table("label_rules")
    )
    activity_df = materialize(sales_activity(data.sales, ["shop_id"]), "activity")
    return cast_ids_to_string(catalogs.segment_shops(shops_df, activity_df))


def category_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each category's main category, general category and console from its name."""
    data = DataFolder(spark, data_dir)
    categories_df = data.table("item_categories_raw")
    rules_df = data.table("label_rules")
    return cast_ids_to_string(catalogs.classify_categories(categories_df, rules_df))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate items by name and category, and label each with the time since its first sale."""
    data = DataFolder(spark, data_dir)
    deduplicated_df = catalogs.deduplicate_items(data.table("items_raw"))
    activity_df = materialize(sales_activity(data.sales, ["item_id"]), "activity")
    return cast_ids_to_string(catalogs.add_item_age(deduplicated_df, activity_df))


def augmented_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales with item aliases applied and item, category and shop attributes added."""
    return cast_ids_to_string(DataFolder(spark, data_dir).augmented_sales)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean price and net units per month, shop and item, sorted by string ids and month."""
    return cast_ids_to_string(DataFolder(spark, data_dir).monthly_sales).orderBy(
        *SHOP_ITEM_KEY, "year_month_date"
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units with lags, rolling statistics and trend for each shop-item pair."""
    lagged_df = monthly.add_lag_features(DataFolder(spark, data_dir).monthly_demand)
    return cast_ids_to_string(
        lagged_df.select(*MONTH_KEY, "monthly_items", *LAG_FEATURES)
    )


def group_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, region and segment demand averages for each month, shop and item."""
    monthly_df = DataFolder(spark, data_dir).monthly_sales
    averages_df = monthly.add_group_averages(
        monthly_df, monthly.group_averages(monthly_df)
    )
    return cast_ids_to_string(averages_df.select(*MONTH_KEY, *GROUP_AVERAGES))


def monthly_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the training table, built without removing outliers."""
    features_df = cast_ids_to_string(DataFolder(spark, data_dir).monthly_features)
    return replace_table(
        features_df, output or scratch_path(spark, "features"), "monthly"
    )[0]


def last_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the latest training row per shop-item pair, used as input for scoring."""
    latest_df = cast_ids_to_string(DataFolder(spark, data_dir).last_history)
    return replace_table(
        latest_df, output or scratch_path(spark, "history"), "last_history"
    )[0]


def describe_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column of the training table."""
    numeric_columns = [
        "month",
        "avg_price",
        "monthly_items",
        *LAG_FEATURES,
        *GROUP_AVERAGES,
    ]
    return reports.describe(
        DataFolder(spark, data_dir).monthly_features, numeric_columns
    )
