"""Measure feature drift between a model's training data and its inference data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.quantiles import values_at
from shelfcast.runtime.scratch import materialize

_NUM_BINS = 10
_DECIMALS = 6
# Lower bound on a bin's fraction of rows, so that an empty bin doesn't make the PSI infinite.
_MIN_BIN_FRACTION = 0.0001
_SIDES = ["expected", "observed"]


def population_stability(
    expected: DataFrame,
    observed: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute each feature's population stability index ``psi`` and number of non-empty ``bins``.

    Numeric features are binned at the exact deciles of ``expected``; categorical features get one
    bin per value. Nulls get their own bin. A PSI above 0.25 is commonly considered significant
    drift. If either input is empty, the result is empty.
    """
    tagged_dfs = [
        df.select(
            *numeric_cols,
            *categorical_cols,
            *(F.lit(int(name == side)).alias(name) for name in _SIDES),
        )
        for side, df in zip(_SIDES, (expected, observed))
    ]
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    feature_structs = [
        _feature_struct(name, F.col(name), null_string) for name in numeric_cols
    ]
    feature_structs += [
        _feature_struct(name, null_double, F.col(name)) for name in categorical_cols
    ]
    values = (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .select(F.inline(F.array(*feature_structs)), *_SIDES)
    )
    values = _sum_counts(values, "number", "text").withColumn(
        "number", F.round("number", _DECIMALS)
    )
    values = materialize(values, "feature-values")

    bin_edges = values_at(
        values.filter(F.col("expected") > 0),
        ["feature"],
        F.col("number"),
        _decile_positions,
        "expected",
    )
    edges_below = F.filter(
        F.array(*bin_edges.columns[1:]), lambda edge: edge < F.col("number")
    )
    binned = values.join(F.broadcast(bin_edges), "feature", "left").withColumn(
        "bin", F.when(F.col("number").isNotNull(), F.size(edges_below))
    )

    totals = {
        f"all_{side}": F.sum(side).over(Window.partitionBy("feature"))
        for side in _SIDES
    }
    bin_counts = (
        _sum_counts(binned, "bin", "text")
        .withColumns(totals)
        .filter(F.least(*totals) > 0)
    )
    expected_frac, observed_frac = (
        F.greatest(F.col(s) / F.col(f"all_{s}"), F.lit(_MIN_BIN_FRACTION))
        for s in _SIDES
    )
    return bin_counts.groupBy("feature").agg(
        F.count("*").alias("bins"),
        F.sum(
            (observed_frac - expected_frac) * F.log(observed_frac / expected_frac)
        ).alias("psi"),
    )


def _feature_struct(feature: str, number: Column, text: Column) -> Column:
    return F.struct(
        F.lit(feature).alias("feature"), number.alias("number"), text.alias("text")
    )


def _sum_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy("feature", *group_cols).agg(
        *(F.sum(side).alias(side) for side in _SIDES)
    )


def _decile_positions(total: Column) -> dict[str, Column]:
    return {f"cut_{n}": F.ceil(total * n / _NUM_BINS) - 1 for n in range(1, _NUM_BINS)}
