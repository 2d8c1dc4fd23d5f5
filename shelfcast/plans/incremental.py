"""Incrementally merge the latest sales upload into tables built from earlier uploads.

Sales uploaded at or after ``new_from`` are treated as new. It defaults to the latest upload time.

To resume from the ``output`` of a previous run, set ``new_from`` to a timestamp between the
processed and unprocessed uploads. Only the unprocessed uploads are then read.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.ids import cast_ids_to_string
from shelfcast.jobs.refresh import LabelStore, LagFeatureStore, LastHistoryStore
from shelfcast.operators.sales import split_by_upload
from shelfcast.runtime.scratch import scratch_path
from shelfcast.sources.data_folder import DataFolder


def refresh_lag_features(
    spark: SparkSession,
    data_dir: str,
    new_from: dt.datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert lag features for the new upload, marking each row inserted, updated or unchanged."""
    data = DataFolder(spark, data_dir)
    store = LagFeatureStore(spark, output or scratch_path(spark, "lags"))
    return cast_ids_to_string(
        _apply_uploads_in_order(store, data, new_from, data.aliases)
    )


def merge_last_history(
    spark: SparkSession,
    data_dir: str,
    new_from: dt.datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the new upload and return each shop-item pair's latest month and change type."""
    data = DataFolder(spark, data_dir)
    store = LastHistoryStore(spark, output or scratch_path(spark, "states"))
    return cast_ids_to_string(
        _apply_uploads_in_order(store, data, new_from, data.aliases)
    )


def refresh_catalog_labels(
    spark: SparkSession,
    data_dir: str,
    new_from: dt.datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Refresh item ages and shop segments, and return those changed by the new upload."""
    data = DataFolder(spark, data_dir)
    store = LabelStore(spark, output or scratch_path(spark, "labels"))
    raw_catalogs = data.table("items_raw"), data.table("shops_raw")
    return _apply_uploads_in_order(store, data, new_from, *raw_catalogs)


def _apply_uploads_in_order(
    store: LagFeatureStore | LastHistoryStore | LabelStore,
    data: DataFolder,
    new_from: dt.datetime | None,
    *lookup_tables: DataFrame,
) -> DataFrame:
    new_from = new_from or data.latest_upload
    history_df, new_df = split_by_upload(data.sales, new_from)
    upload_id = f"from-{new_from:%Y%m%dT%H%M%S}"
    store.apply("history", history_df, *lookup_tables)
    store.apply(upload_id, new_df, *lookup_tables)
    return store.report(upload_id)
