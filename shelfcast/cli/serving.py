"""Commands that load, export and query the serving layer."""

import importlib
import inspect
import pkgutil
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast import plans, schemas
from shelfcast.cli.options import (
    DATA_OPTION,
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
from shelfcast.jobs import feedback, forecast_store
from shelfcast.jobs.lake import Lake
from shelfcast.jobs.serving import ServingTables, read_sources
from shelfcast.operators.forecasts import current_forecasts
from shelfcast.sources.data_folder import DataFolder

_LAKE_ROOT_OPTION = required("--root", "root folder of the lake")
_SERVING_TARGET_OPTION = required("--target", "folder of the serving tables")
_PREDICTIONS_OPTION = required("--predictions", "the stored predictions")


@command(
    "load-serving",
    required("--source", "folder with one Parquet table per serving table"),
    _SERVING_TARGET_OPTION,
    option(
        "--lake",
        "the source is a lake's root; load its gold layer",
        action="store_true",
    ),
    option("--strict", "abort on any repeated or invalid row", action="store_true"),
)
def _load_serving(spark: SparkSession, args: Namespace) -> None:
    """Replace all seven serving tables together, enforcing their constraints."""
    source_overrides = Lake(spark, args.source).serving_sources() if args.lake else None
    source_tables = read_sources(spark, args.source, source_overrides)
    ServingTables(spark, args.target).refresh(source_tables, args.strict).show()


@command("load-lake", DATA_OPTION, _LAKE_ROOT_OPTION)
def _load_lake(spark: SparkSession, args: Namespace) -> None:
    """Write and register the bronze, silver and gold datasets."""
    lake = Lake(spark, args.root)
    lake.load(DataFolder(spark, args.data))
    lake.row_counts().show()


@command(
    "sql",
    _LAKE_ROOT_OPTION,
    option("statement", "SQL over bronze, silver and gold"),
    *RESULT_OPTIONS,
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against a previously loaded data lake."""
    Lake(spark, args.root).register()
    save_or_show(spark.sql(args.statement), args)


@command(
    "compact",
    _PREDICTIONS_OPTION,
    required("--target", "folder of the compacted store"),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the appended runs to the current forecast per month, shop and item."""
    forecast_store.compact(
        read_input(spark, args.predictions, schemas.PREDICTIONS), args.target
    )


@command(
    "export",
    _PREDICTIONS_OPTION,
    required("--root", "folder that holds exports/"),
    required("--name", "name of the export"),
    option(
        "--format", "file format", choices=forecast_store.EXPORT_FORMATS, default="csv"
    ),
    *FILTER_OPTIONS,
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the current forecasts."""
    current_df = current_forecasts(
        read_input(spark, args.predictions, schemas.PREDICTIONS)
    )
    result = forecast_store.export(
        selection(args).apply(current_df), args.root, args.name, args.format
    )
    print_report(path=result.path, rows=result.row_count)


@command(
    "feedback",
    required("--submissions", "table of submitted reports"),
    _SERVING_TARGET_OPTION,
)
def _feedback(spark: SparkSession, args: Namespace) -> None:
    """Validate feedback submissions and append the valid ones to the serving feedback table."""
    submissions_df = read_input(spark, args.submissions, schemas.FEEDBACK)
    outcomes_df = feedback.submit_to_serving(
        submissions_df, ServingTables(spark, args.target)
    )
    outcomes_df.groupBy("outcome").count().show()


def _find_query(name: str) -> Callable[..., DataFrame]:
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for func_name, func in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                func.__module__ == module.__name__ and not func_name.startswith("_")
            )
            if (
                is_public_definition
                and "data_dir" in inspect.signature(func).parameters
            ):
                queries[func_name] = func
    if name not in queries:
        raise ArgumentTypeError(f"{name} is not one of {', '.join(sorted(queries))}")
    return queries[name]


@command(
    "query",
    option(
        "query", "a query of shelfcast.plans, such as forecast_kpis", type=_find_query
    ),
    DATA_OPTION,
    option("--hours", "span of the health queries", type=int),
    *FILTER_OPTIONS,
    *RESULT_OPTIONS,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder, or a dashboard query on serving tables."""
    query_kwargs = {} if args.hours is None else {"hours": args.hours}
    has_filters = args.regions or args.shops or args.categories
    if has_filters or "selection" in inspect.signature(args.query).parameters:
        query_kwargs["selection"] = selection(args)
    save_or_show(args.query(spark, args.data, **query_kwargs), args)


COMMANDS = [_load_serving, _load_lake, _sql, _compact, _export, _feedback, _query]
