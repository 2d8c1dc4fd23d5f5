"""Assortment and regional demand reports, and item identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import identity, reports, sketches
from shelfcast.sources.data_folder import DataFolder


def regional_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly units, returns and revenue by macro region and category, year over year."""
    data = DataFolder(spark, data_dir)
    return reports.regional_demand(
        data.sales, data.aliases, data.listed_catalogs, data.sales_tasks
    )


def resolve_item_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one canonical id per product, using both the alias list and matching names."""
    data = DataFolder(spark, data_dir)
    return identity.resolve_identity(data.table("items_raw"), data.aliases)


def merged_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly units by product, resolving aliases transitively to get one continuous series."""
    data = DataFolder(spark, data_dir)
    return identity.product_sales(data.sales, data.aliases, data.sales_tasks)


def approx_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price and quantity percentiles by general category and macro region."""
    data = DataFolder(spark, data_dir)
    return sketches.sales_profile(
        data.listed_catalogs.augment(data.sales, data.aliases)
    )


def approx_assortment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active shops, items and shop-item pairs, per month and overall."""
    data = DataFolder(spark, data_dir)
    return sketches.assortment_counts(data.sales, data.aliases)
