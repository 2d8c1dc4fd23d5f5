"""Data quality: pre-load checks of serving constraints, and audits of raw sales and items."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import audits, constraints
from shelfcast.operators.catalogs import Catalogs
from shelfcast.sources.data_folder import SERVING_SOURCES, DataFolder


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the serving inputs."""
    data = DataFolder(spark, data_dir)
    return constraints.repeated_keys(
        _load_serving_inputs(data, data.catalog_keys, *SERVING_SOURCES)
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item, shop and category keys in the serving inputs with no match in the catalogs."""
    data = DataFolder(spark, data_dir)
    child_tables = [
        name
        for name in SERVING_SOURCES
        if constraints.SERVING_CONSTRAINTS[name].references
    ]
    return constraints.find_foreign_key_violations(
        _load_serving_inputs(data, data.catalog_keys, *child_tables)
    )


def column_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values and maximum-length violations in the serving inputs."""
    data = DataFolder(spark, data_dir)
    return constraints.broken_columns(
        _load_serving_inputs(data, data.catalogs, *SERVING_SOURCES)
    )


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, late-arriving and resent rows for each sales upload."""
    return audits.upload_quality(DataFolder(spark, data_dir).table("sales_raw"))


def unmatched_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shops and items whose sales have no catalog match, with the reason and volume."""
    data = DataFolder(spark, data_dir)
    raw_catalogs = map(data.table, ("items_raw", "item_categories_raw", "shops_raw"))
    return audits.unmatched_sales(data.sales, data.aliases, *raw_catalogs)


def duplicate_item_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alias candidates: items whose names differ only in case, whitespace or punctuation."""
    data = DataFolder(spark, data_dir)
    return audits.near_duplicate_items(data.table("items_raw"), data.aliases)


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aliases that are cyclic, chained or target unknown items, with the affected sales."""
    data = DataFolder(spark, data_dir)
    return audits.find_invalid_aliases(
        data.aliases, data.table("items_raw"), data.sales
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and units across layers, from raw sales to training table."""
    data = DataFolder(spark, data_dir)
    return audits.reconcile_layers(data.table("sales_raw"), data.aliases)


def _load_serving_inputs(
    data: DataFolder, catalogs: Catalogs, *table_names: str
) -> dict[str, DataFrame]:
    sources = {name: data.table(SERVING_SOURCES[name]) for name in table_names}
    return constraints.to_serving_catalogs(catalogs) | sources
