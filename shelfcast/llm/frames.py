"""Helpers for adding columns to arbitrary DataFrames without name collisions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a lookup table and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching lookup row as a struct, or null if there is no match.
    ``join_keys`` maps each lookup key column to an expression on ``df``. The join is null-safe.
    """
    temp_col = unique_column_name(df, "found")
    lookup_row = F.col(temp_col)
    join_conditions = [
        value.eqNullSafe(lookup_row[key]) for key, value in join_keys.items()
    ]
    joined_df = df.join(
        lookup_df.select(F.struct("*").alias(temp_col)), join_conditions, "left"
    )
    return joined_df.withColumns(build_columns(lookup_row)).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a nested lambda uses it."""
    return F.transform(F.array(value), body)[0]
