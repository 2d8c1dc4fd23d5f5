"""Finite-value checks and order-independent aggregates.

Floating-point addition is inexact, so a mean price of exactly 9.995 may round up or down depending
on how Spark partitions the rows. Amounts are therefore summed in fixed-point units (*ticks*) of
0.0001. Prices, counts and forecasts are integer multiples of a tick, and doubles add integers
exactly up to 2**53. Amounts with more decimals and larger sums fall back to ordinary double
precision. A decimal type would truncate or overflow in those cases, and is much more expensive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_UNIT = 10_000.0
TICKS_PER_CENT = 100.0


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite values and false for null, NaN and infinity."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value) < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def to_ticks(amount: Column | str) -> Column:
    """Convert an amount to ticks. Amounts with at most four decimals yield a whole number."""
    amount = as_column(amount)
    scaled = amount * TICKS_PER_UNIT
    rounded = F.rint(scaled)
    return F.when(rounded / TICKS_PER_UNIT == amount, rounded).otherwise(scaled)


def from_ticks(ticks: Column | str) -> Column:
    """Convert ticks back to an amount."""
    return as_column(ticks) / TICKS_PER_UNIT


def stable_sum(amount: Column | str) -> Column:
    """Sum the amounts, accumulating in ticks so the result is independent of row order."""
    return from_ticks(F.sum(to_ticks(amount)))


def stable_mean(amount: Column | str) -> Column:
    """Average the amounts, accumulating in ticks so the result is independent of row order."""
    return from_ticks(F.avg(to_ticks(amount)))


def round_to_two_decimals(ticks: Column | str, divisor: Column | None = None) -> Column:
    """Convert ``ticks / divisor`` to an amount with two decimals, rounding half away from zero."""
    cents = as_column(ticks) / (
        TICKS_PER_CENT if divisor is None else divisor * TICKS_PER_CENT
    )
    nearest = F.rint(cents)
    rounded = F.when(
        F.abs(cents - nearest) == 0.5, cents + F.signum(cents) / 2
    ).otherwise(nearest)
    # Adding zero normalizes -0.0 to 0.0.
    return rounded / 100 + 0.0
