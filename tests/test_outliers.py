"""Tests for isolation forest outlier detection, from single trees to labelled sales."""

import math

import numpy as np
import pytest
from hypothesis import settings

from shelfcast.columns import OUTLIER_GROUP
from shelfcast.plans import outliers as plans
from tests.awkward_data import utc
from tests.helpers import frame

SALES_SCHEMA = "general_category string, macro_region string, item_price double, item_cnt_day double"
INJECTED_OUTLIERS = [(None, "A", 5_000.0, 1.0), (None, "A", 5_100.0, 1.0)]
# The only row in its group with a different count, so only trees that sampled it can isolate it.
BULK_SALE_OUTLIER = (None, "A", 100.0, 80.0)


@pytest.fixture(scope="module")
def rows():
    """Build four groups: one with outliers, one too small to score, one constant and one hot key."""
    rng = np.random.default_rng(0)
    inliers = [(None, "A", float(price), 1.0) for price in rng.normal(100, 5, 497)]
    small_group = [("tiny", None, 10.0**power, 1.0) for power in range(9)]
    constant_group = [("flat", None, 7.0, 1.0)] * 50
    prices = rng.lognormal(3, 1, 40_000).round(1)
    counts = rng.geometric(0.8, 40_000)
    hot_key_group = [
        ("hot", "B", float(price), float(count)) for price, count in zip(prices, counts)
    ]
    return [
        *inliers,
        *INJECTED_OUTLIERS,
        BULK_SALE_OUTLIER,
        *small_group,
        *constant_group,
        *hot_key_group,
    ]


def average_path_length(n_samples):
    """Return the mean path length in a fully grown tree over ``n_samples`` rows."""
    if n_samples <= 2:
        return n_samples - 1
    return (
        2 * (math.log(n_samples - 1) + np.euler_gamma) - 2 * (n_samples - 1) / n_samples
    )


def path_lengths(sample, points, rng, depth=0):
    """Return each point's path length in an isolation tree built recursively from ``sample``."""
    varying_features = np.flatnonzero(np.ptp(sample, axis=0))
    if depth == 8 or not len(varying_features):
        return depth + average_path_length(len(sample))
    feature = rng.choice(varying_features)
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    lengths = np.empty(len(points))
    for op in (np.greater, np.less_equal):
        sample_mask = op(sample[:, feature], threshold)
        point_mask = op(points[:, feature], threshold)
        lengths[point_mask] = path_lengths(
            sample[sample_mask], points[point_mask], rng, depth + 1
        )
    return lengths


def test_flags_majority_of_extreme_new_sales_as_outliers(spark, medium_dir):
    cutoff = utc(2015, 9, 1)
    labelled = plans.screen_new_upload(spark, medium_dir, cutoff).toPandas()
    p95_price = labelled.groupby(OUTLIER_GROUP, dropna=False).item_price.transform(
        "quantile", 0.95
    )
    extreme_sales = labelled[
        (labelled.item_cnt_day >= 25) | (labelled.item_price > 20 * p95_price)
    ]
    assert len(extreme_sales) >= 10
    assert (extreme_sales.outlier_label == -1).mean() >= 0.7
