"""Helpers for declaring CLI commands and their shared options."""

import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.operators.forecasts import ForecastFilter
from shelfcast.sources.csv import read_csv
from shelfcast.sources.parquet import empty_table, read_conformed

Handler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Option:
    """Arguments for a single ``add_argument`` call."""

    flag: str
    settings: dict[str, Any]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. The docstring of ``run`` is used as its help text."""

    name: str
    options: Sequence[Option]
    run: Handler


def option(flag: str, description: str, **kwargs: Any) -> Option:
    """Declare an optional or positional argument."""
    if kwargs.get("default") not in (None, ()):
        description += " (default: %(default)s)"
    return Option(flag, {"help": description, **kwargs})


def required(flag: str, description: str) -> Option:
    """Declare a required argument."""
    return option(flag, description, required=True)


def command(name: str, *options: Option) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a ``(spark, args)`` handler in a ``Command``."""
    return lambda handler: Command(name, options, handler)


DATA_OPTION = required("--data", "folder of the input tables")
FILTER_OPTIONS = [
    option("--regions", "keep only these macro regions", nargs="*", default=()),
    option("--shops", "keep only these shop ids", nargs="*", type=int, default=()),
    option(
        "--categories", "keep only these category ids", nargs="*", type=int, default=()
    ),
]
RESULT_OPTIONS = [
    option(
        "--save",
        "write the whole result as Parquet to this new path instead of showing it",
    ),
    option("--show", "rows to show", type=int, default=50),
]


def selection(args: Namespace) -> ForecastFilter:
    """Build a forecast filter from the parsed ``FILTER_OPTIONS``."""
    return ForecastFilter(args.regions, args.shops, args.categories)


def save_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the DataFrame as Parquet or show it, according to the parsed ``RESULT_OPTIONS``."""
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show, truncate=False)


def read_input(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """Read a ``.csv`` path as CSV and any other as Parquet. Return an empty DataFrame for None."""
    if path is None:
        return empty_table(spark, schema)
    reader = read_csv if path.rstrip("/").lower().endswith(".csv") else read_conformed
    return reader(spark, path, schema)


def print_report(**metrics: Any) -> None:
    """Print job metrics as a single JSON line for the scheduler to consume."""
    print(json.dumps(metrics, default=str))
