"""Commands for the batch forecasting pipeline, from ingestion to publishing."""

import datetime as dt
from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.cli.options import (
    RESULT_OPTIONS,
    FILTER_OPTIONS,
    command,
    save_or_show,
    option,
    print_report,
    read_input,
    required,
    selection,
)
from shelfcast.jobs import ingest, preprocess, score, train
from shelfcast.jobs.cycle import MonthlyCycle
from shelfcast.jobs.preprocess import RawFiles
from shelfcast.jobs.registry import ModelRegistry
from shelfcast.models.bundle import ModelBundle
from shelfcast.models.outliers import OutlierSettings
from shelfcast.models.settings import HOLDOUT_CUTOFF, PRODUCTION_SETTINGS
from shelfcast.operators.evaluations import MAPE_THRESHOLD, evaluated_models

_OUTPUT_OPTION = required("--output", "folder to write to")
_RAW_INPUT_OPTIONS = [
    required("--input", "folder of the four raw CSV files"),
    option("--sales-file", "name of the sales file or folder", default=RawFiles.sales),
    option("--items-file", "name of the items file", default=RawFiles.items),
    option(
        "--categories-file", "name of the categories file", default=RawFiles.categories
    ),
    option("--shops-file", "name of the shops file", default=RawFiles.shops),
    option("--aliases", "CSV or Parquet table of item_id and target_id"),
    option("--rules", "CSV or Parquet table of rule_set, from_label and to_label"),
    option(
        "--contamination",
        "share of outliers",
        type=float,
        default=OutlierSettings.contamination,
    ),
    option(
        "--seed",
        "seed of the outlier detectors",
        type=int,
        default=OutlierSettings.seed,
    ),
]
_MONTHLY_OPTION = required("--monthly", "the monthly training table")
_PARAMETERS_OPTION = option("--parameters", "JSON file of model parameters")
_THRESHOLD_OPTION = option(
    "--threshold", "MAPE to stay below", type=float, default=MAPE_THRESHOLD
)
_KEYS_OPTION = required("--keys", "CSV file or folder of id, shop_id and item_id")
_STORE_OPTION = required("--store", "folder of the published runs")
_MODEL_OPTIONS = [
    required("--model", "model folder that train wrote"),
    option("--history", "a last-history table to use instead of the model folder's"),
    option("--catalogs", "a catalogs folder to use instead of the model folder's"),
    option("--month", "month feature, if not the month after the history", type=int),
]


@command(
    "ingest", required("--source", "CSV file or folder of raw sales"), _OUTPUT_OPTION
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse raw sales into typed columns and quarantine invalid rows."""
    print_report(**asdict(ingest.ingest_sales(spark, args.source, args.output)))


@command("preprocess", *_RAW_INPUT_OPTIONS, _OUTPUT_OPTION)
def _preprocess(spark: SparkSession, args: Namespace) -> None:
    """Build the catalogs, the cleaned sales and the monthly training table."""
    outlier_settings = OutlierSettings(args.contamination, args.seed)
    report = preprocess.preprocess(
        spark, *_load_raw_inputs(spark, args), args.output, outlier_settings
    )
    print_report(**asdict(report))


@command(
    "train",
    _MONTHLY_OPTION,
    required("--catalogs", "the catalogs folder"),
    _OUTPUT_OPTION,
    _PARAMETERS_OPTION,
    option(
        "--cutoff",
        "last training month",
        type=dt.date.fromisoformat,
        default=HOLDOUT_CUTOFF,
    ),
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the demand model on a holdout set, refit it on all months and save it."""
    report = train.train(
        spark,
        args.monthly,
        args.catalogs,
        args.output,
        args.parameters,
        cutoff=args.cutoff,
    )
    print_report(**asdict(report))


@command(
    "tune",
    _MONTHLY_OPTION,
    required("--output", "JSON file to write the chosen parameters to"),
    _PARAMETERS_OPTION,
    option("--depths", "tree depths to try", nargs="+", type=int, default=[5, 9]),
    option(
        "--rates", "learning rates to try", nargs="+", type=float, default=[0.05, 0.1]
    ),
    option(
        "--month",
        "validation month",
        type=dt.date.fromisoformat,
        default=HOLDOUT_CUTOFF,
    ),
)
def _tune(spark: SparkSession, args: Namespace) -> None:
    """Tune the tree depth and learning rate on a validation month."""
    monthly_df = read_input(spark, args.monthly, schemas.MONTHLY_FEATURES)
    base_settings = train.read_parameters(spark, args.parameters, PRODUCTION_SETTINGS)
    train.tune(
        monthly_df, args.output, base_settings, args.depths, args.rates, args.month
    ).show()


@command("score", _KEYS_OPTION, *_MODEL_OPTIONS, _OUTPUT_OPTION)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the requested keys with a saved model and write the forecasts as CSV."""
    score.score_keys(
        spark, args.keys, _load_model_bundle(spark, args), args.output, args.month
    )


@command(
    "publish",
    _KEYS_OPTION,
    *_MODEL_OPTIONS,
    _STORE_OPTION,
    option("--run-id", "name of the run; give it again to finish a stopped run"),
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Score the requested keys with prediction intervals, and append the run to the store."""
    keys_df = score.read_keys(spark, args.keys)
    forecasts_df = score.publish(
        keys_df, _load_model_bundle(spark, args), args.store, args.run_id, args.month
    )
    print_report(forecasts=forecasts_df.count())


@command(
    "request",
    _KEYS_OPTION,
    *_MODEL_OPTIONS,
    _STORE_OPTION,
    *FILTER_OPTIONS,
    *RESULT_OPTIONS,
)
def _request(spark: SparkSession, args: Namespace) -> None:
    """Score all keys, store the forecasts and show them filtered by region, shop and category."""
    keys_df = score.read_keys(spark, args.keys)
    bundle = _load_model_bundle(spark, args)
    save_or_show(
        score.answer_request(keys_df, bundle, args.store, selection(args), args.month),
        args,
    )


@command(
    "promote",
    required("--evaluations", "table of the models' evaluations"),
    required("--registry", "folder of the model register"),
    _THRESHOLD_OPTION,
)
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Approve or reject the evaluated models by their MAPE."""
    registry = ModelRegistry(spark, args.registry)
    evaluations_df = read_input(spark, args.evaluations, schemas.EVALUATIONS)
    registry.submit(evaluated_models(evaluations_df), args.threshold)
    print_report(current_model_id=registry.current_model_id())


@command(
    "cycle",
    *_RAW_INPUT_OPTIONS,
    _KEYS_OPTION,
    required("--root", "folder that all cycles share"),
    required("--run-id", "name of this cycle; give it again to resume"),
    _PARAMETERS_OPTION,
    _THRESHOLD_OPTION,
    option(
        "--cutoff",
        "last training month, if not the last but one",
        type=dt.date.fromisoformat,
    ),
)
def _cycle(spark: SparkSession, args: Namespace) -> None:
    """Run the monthly cycle from raw files to served forecasts."""
    cycle = MonthlyCycle(
        spark,
        args.root,
        args.run_id,
        *_load_raw_inputs(spark, args),
        keys_path=args.keys,
        model_settings=train.read_parameters(
            spark, args.parameters, PRODUCTION_SETTINGS
        ),
        outlier_settings=OutlierSettings(args.contamination, args.seed),
        threshold=args.threshold,
        cutoff=args.cutoff,
    )
    print_report(**asdict(cycle.run()))


def _load_raw_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[RawFiles, DataFrame, DataFrame]:
    file_names = args.sales_file, args.items_file, args.categories_file, args.shops_file
    return (
        RawFiles(args.input, *file_names),
        read_input(spark, args.aliases, schemas.ITEM_ALIASES),
        read_input(spark, args.rules, schemas.LABEL_RULES),
    )


def _load_model_bundle(spark: SparkSession, args: Namespace) -> ModelBundle:
    return ModelBundle.load(spark, args.model, args.history, args.catalogs)


COMMANDS = [
    _ingest,
    _preprocess,
    _train,
    _tune,
    _score,
    _publish,
    _request,
    _promote,
    _cycle,
]
