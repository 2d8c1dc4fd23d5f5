"""Expressions that assign labels from ordered conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum days since the first sale for each age bucket: 1.5, 1 and 0.5 years of 365.25 days.
ITEM_AGE_MIN_DAYS = {
    "1.5+ years": 548,
    "1–1.5 years": 366,
    "0.5–1 year": 183,
    "< 0.5 year": 0,
}
NO_SALES = "no_sales"

# Inclusive upper bound of each shop segment, as a quantile of total units sold per shop.
SEGMENT_QUANTILES = {"Low": 0.25, "Medium-low": 0.5, "Medium": 0.75, "High": 0.9}
TOP_SEGMENT = "Premium"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, else ``default``. Null counts as false."""
    candidates = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*candidates, F.lit(default).cast("string"))


def item_age(days_on_sale: Column) -> Column:
    """Bucket the days since an item's first sale. Null (never sold) maps to ``NO_SALES``."""
    return first_matching_label(
        {
            label: days_on_sale >= min_days
            for label, min_days in ITEM_AGE_MIN_DAYS.items()
        },
        NO_SALES,
    )


def shop_segment(units: Column, thresholds: Column) -> Column:
    """Segment a shop by total units, given the array of thresholds at ``SEGMENT_QUANTILES``."""
    conditions = {
        segment: units <= thresholds[index]
        for index, segment in enumerate(SEGMENT_QUANTILES)
    }
    return first_matching_label(conditions, TOP_SEGMENT)
