"""Compact and export stored forecasts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.forecasts import (
    current_forecasts_with_version_count,
    has_forecast_key,
    with_dashboard_names,
)
from shelfcast.runtime import files
from shelfcast.runtime.session import run_concurrently
from shelfcast.schemas import BIGINT, DATE, PREDICTIONS, table_schema
from shelfcast.sources.csv import read_csv, write_csv
from shelfcast.sources.parquet import rebalance_for_write
from shelfcast.sources.releases import ReleaseStore

log = logging.getLogger(__name__)

EXPORT_FORMATS = ("csv", "parquet")

_COMPACTED_SCHEMA = table_schema(*PREDICTIONS, versions=BIGINT, prediction_date=DATE)


@dataclass(frozen=True)
class ExportResult:
    """An export's output path, row count and rows as read back from the written files."""

    path: str
    row_count: int
    rows: DataFrame


def compact(predictions_df: DataFrame, target_dir: str) -> None:
    """Deduplicate appended runs to the current forecasts and publish them as a new release.

    Rows missing a date, shop or item go to the release's ``quarantine`` table. Nothing is
    overwritten, so an interrupted run loses no forecasts, and the input may safely include
    predictions read from the active release.
    """
    release_store = ReleaseStore(predictions_df.sparkSession, target_dir)
    draft_dir = release_store.draft()
    current_df = current_forecasts_with_version_count(predictions_df)
    current_df = current_df.withColumn("prediction_date", F.col("date")).select(
        *_COMPACTED_SCHEMA.names
    )
    rebalanced_df = rebalance_for_write(current_df, "prediction_date")
    run_concurrently(
        predictions_df.sparkSession,
        lambda: rebalanced_df.write.partitionBy("prediction_date").parquet(
            files.join(draft_dir, "forecasts")
        ),
        lambda: predictions_df.filter(~has_forecast_key()).write.parquet(
            files.join(draft_dir, "quarantine")
        ),
    )
    release_store.publish(draft_dir)
    log.info("compacted the forecasts into %s", draft_dir)


def read_compacted(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the forecasts from the latest completed compaction."""
    return spark.read.schema(_COMPACTED_SCHEMA).parquet(
        ReleaseStore(spark, target_dir).table("forecasts")
    )


def export(
    forecasts_df: DataFrame, root: str, name: str, file_format: str = "csv"
) -> ExportResult:
    """Write forecasts to ``root/exports/name`` using the dashboard's column names.

    Fails if the name already exists, because that export may have been consumed downstream.
    """
    if file_format not in EXPORT_FORMATS:
        raise ValueError(
            f"can't export as {file_format!r}, only as {' or '.join(EXPORT_FORMATS)}"
        )
    spark = forecasts_df.sparkSession
    path = files.join(root, "exports", files.validate_folder_name(name))
    observation = Observation()
    export_df = with_dashboard_names(forecasts_df).observe(
        observation, F.count("*").alias("rows")
    )
    if file_format == "csv":
        write_csv(export_df, path)
        reloaded_df = read_csv(spark, path, export_df.schema)
    else:
        export_df.write.parquet(path)
        reloaded_df = spark.read.schema(export_df.schema).parquet(path)
    log.info("exported %d forecasts to %s", observation.get["rows"], path)
    return ExportResult(path, observation.get["rows"], reloaded_df)
