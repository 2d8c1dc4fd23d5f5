"""Commands for incremental refresh and streaming jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.cli.options import DATA_OPTION, command, option, read_input, required
from shelfcast.jobs.refresh import LabelStore, LagFeatureStore, LastHistoryStore
from shelfcast.models.bundle import ModelBundle
from shelfcast.operators.sales import valid_sales
from shelfcast.runtime import files
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.data_folder import DataFolder
from shelfcast.sources.parquet import stream_files
from shelfcast.streaming import forecasts, health, sales
from shelfcast.streaming.sinks import StreamTarget, wait_for

_STREAM_OPTIONS = [
    required("--source", "folder that the Parquet files arrive in"),
    required("--target", "folder of the job's tables and checkpoints"),
    option(
        "--interval", 'keep running and look for files this often, such as "1 minute"'
    ),
]


@command(
    "refresh",
    required("--sales", "the raw sales of one upload"),
    required("--upload", "name of the upload; one that was applied is ignored"),
    DATA_OPTION,
    required("--store", "folder of the refreshed tables"),
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge a sales upload into the stored lag features, last history and catalog labels."""
    data = DataFolder(spark, args.data)
    sales_df = valid_sales(read_input(spark, args.sales, schemas.SALES_FILE))
    lag_store = LagFeatureStore(spark, files.join(args.store, "lag_features"))
    history_store = LastHistoryStore(spark, files.join(args.store, "last_history"))
    label_store = LabelStore(spark, files.join(args.store, "catalog_labels"))
    run_concurrently(
        spark,
        lambda: lag_store.apply(args.upload, sales_df, data.aliases),
        lambda: history_store.apply(args.upload, sales_df, data.aliases),
        lambda: label_store.apply(
            args.upload, sales_df, data.table("items_raw"), data.table("shops_raw")
        ),
    )


@command(
    "stream-sales",
    *_STREAM_OPTIONS,
    DATA_OPTION,
    option("--csv", "the files are CSV with headers, not Parquet", action="store_true"),
)
def _stream_sales(spark: SparkSession, args: Namespace) -> None:
    """Stream raw sales into the typed sales, augmented sales and monthly totals tables."""
    data = DataFolder(spark, args.data)
    if args.csv:
        raw_df = sales.stream_sales_csv(spark, args.source)
    else:
        raw_df = _read_source_stream(spark, args, schemas.RAW_SALES)
    wait_for(
        sales.start_augmenting(
            raw_df, data.aliases, data.listed_catalogs, _build_stream_target(args)
        )
        + sales.start_totals(raw_df, data.aliases, _build_stream_target(args))
        + sales.start_ingest(raw_df, _build_stream_target(args))
    )


@command("stream-forecasts", *_STREAM_OPTIONS, DATA_OPTION)
def _stream_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Load incoming predictions for serving, and upsert the latest per month, shop and item."""
    predictions_df = _read_source_stream(spark, args, schemas.PREDICTIONS)
    catalog_keys = DataFolder(spark, args.data).catalog_keys
    wait_for(
        forecasts.start_loading(
            predictions_df, catalog_keys, _build_stream_target(args)
        )
        + forecasts.start_upserting(predictions_df, _build_stream_target(args))
    )


@command(
    "stream-requests",
    *_STREAM_OPTIONS,
    required("--model", "model folder that train wrote"),
)
def _stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of forecast keys with a saved model."""
    keys_df = _read_source_stream(spark, args, schemas.FORECAST_KEYS)
    wait_for(
        forecasts.start_scoring(
            keys_df, ModelBundle.load(spark, args.model), _build_stream_target(args)
        )
    )


@command(
    "stream-health",
    *_STREAM_OPTIONS,
    option("--hours", "length of a period", type=int, default=24),
)
def _stream_health(spark: SparkSession, args: Namespace) -> None:
    """Track availability, latency and errors over sliding windows that advance hourly."""
    events_df = _read_source_stream(spark, args, schemas.SYSTEM_EVENTS)
    wait_for(
        health.start_health_tracking(events_df, _build_stream_target(args), args.hours)
    )


def _read_source_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    return stream_files(spark, args.source, schema)


def _build_stream_target(args: Namespace) -> StreamTarget:
    return StreamTarget(args.target, args.interval)


COMMANDS = [
    _refresh,
    _stream_sales,
    _stream_forecasts,
    _stream_requests,
    _stream_health,
]
