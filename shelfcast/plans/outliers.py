"""Outlier detection, removal and screening for daily sales."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import OUTLIER_GROUP, OUTLIER_MEASURES, SHOP_ITEM_KEY
from shelfcast.functions.ids import cast_ids_to_string
from shelfcast.jobs.preprocess import remove_outliers
from shelfcast.models.outliers import OutlierDetector, OutlierSettings, find_outliers
from shelfcast.operators.sales import split_by_upload
from shelfcast.runtime import files
from shelfcast.runtime.scratch import scratch_path
from shelfcast.sources.data_folder import DataFolder

_LABELLED_COLUMNS = [
    "date",
    *SHOP_ITEM_KEY,
    *OUTLIER_GROUP,
    *OUTLIER_MEASURES,
    "outlier_label",
]


def outlier_labels(
    spark: SparkSession, data_dir: str, settings: OutlierSettings = OutlierSettings()
) -> DataFrame:
    """Label each valid sale -1 (outlier) or 1 (inlier) by price and quantity within its group."""
    data = DataFolder(spark, data_dir)
    sales_df = data.listed_catalogs.augment(data.sales, data.aliases)
    return cast_ids_to_string(
        find_outliers(sales_df, settings).label(sales_df).select(*_LABELLED_COLUMNS)
    )


def outlier_removal_report(
    spark: SparkSession,
    data_dir: str,
    settings: OutlierSettings = OutlierSettings(),
    output: str | None = None,
) -> DataFrame:
    """Write the sales without outliers and return a removal summary by category and region."""
    sales_df = DataFolder(spark, data_dir).augmented_sales
    output = output or scratch_path(spark, "cleaning")
    return remove_outliers(sales_df, find_outliers(sales_df, settings), output)


def screen_new_upload(
    spark: SparkSession,
    data_dir: str,
    new_from: dt.datetime | None = None,
    settings: OutlierSettings = OutlierSettings(),
    output: str | None = None,
) -> DataFrame:
    """Fit outlier detectors on earlier uploads, save them and use them to label the new sales.

    Sales uploaded at or after ``new_from`` are new. It defaults to the latest upload time.
    """
    data = DataFolder(spark, data_dir)
    new_from = new_from or data.latest_upload
    history_df, new_df = split_by_upload(
        data.listed_catalogs.augment(data.sales, data.aliases), new_from
    )
    model_path = files.join(output or scratch_path(spark, "screening"), "detectors")
    OutlierDetector.fit(history_df, settings).save(model_path)
    outliers = OutlierDetector.load(spark, model_path).screen(new_df)
    return cast_ids_to_string(outliers.label(new_df).select(*_LABELLED_COLUMNS))
