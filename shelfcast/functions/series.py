"""Lag, rolling-window and trend features for a monthly time series."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row offsets needed to compute the lag features.
LAG_OFFSETS = (1, 2, 3, 4, 5, 6, 12)


def lag_columns(lag_sql: Callable[[int], str]) -> dict[str, Column]:
    """Build the seven lag features. ``lag_sql(n)`` is SQL for the value n rows back, or null.

    Training reads lagged values from a window and multi-month forecasting reads them from an array.
    Both use this function to avoid training/serving skew. A feature defaults to 0 if any row it
    needs is missing.
    """
    recent_lags = [lag_sql(offset) for offset in range(1, 7)]
    feature_exprs = {
        "monthly_items_lag_1": lag_sql(1),
        "monthly_items_lag_12": lag_sql(12),
        "rolling_mean_3": _mean_sql(recent_lags[:3]),
        "rolling_mean_6": _mean_sql(recent_lags),
        "rolling_std_3": _sample_stddev_sql(recent_lags[:3]),
        "rolling_std_6": _sample_stddev_sql(recent_lags),
        "trend_3": f"{lag_sql(1)} - {lag_sql(3)}",
    }
    return {
        name: F.expr(f"coalesce({expr}, 0D)") for name, expr in feature_exprs.items()
    }


def _mean_sql(exprs: list[str]) -> str:
    return f"({' + '.join(exprs)}) / {len(exprs)}"


def _sample_stddev_sql(exprs: list[str]) -> str:
    # Shift by the first value to avoid catastrophic cancellation; constant series give exactly 0.
    count = len(exprs)
    deltas = [f"({expr} - {exprs[0]})" for expr in exprs[1:]]
    sum_of_squares = " + ".join(f"{delta} * {delta}" for delta in deltas)
    sum_of_deltas = " + ".join(deltas)
    return f"sqrt(({count} * ({sum_of_squares}) - ({sum_of_deltas}) * ({sum_of_deltas})) / {count * (count - 1)})"
