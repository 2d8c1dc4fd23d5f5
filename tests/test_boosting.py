"""Tests for gradient-boosted tree settings."""

import math
from dataclasses import replace

import numpy as np
import pytest
from shelfcast.models.settings import PRODUCTION_SETTINGS, SQUARED, ModelSettings
from tests.helpers import frame

UNREGULARIZED_SETTINGS = ModelSettings(
    row_share=1.0, feature_share=1.0, min_gain=0.0, min_child_weight=0.0, l1=0.0, l2=0.0
)
STUMP_SETTINGS = replace(
    UNREGULARIZED_SETTINGS,
    n_estimators=1,
    max_depth=1,
    learning_rate=0.5,
    objective=SQUARED,
)


def make_training_df(spark, rows):
    keyed_rows = [(key, *row) for key, row in enumerate(rows)]
    return frame(spark, keyed_rows, "key int, kind int, x double, label double")


def test_parses_hyperparameters_from_strings():
    updated = PRODUCTION_SETTINGS.updated(
        {"n_estimators": "12", "learning_rate": "0.1"}
    )
    assert updated == replace(PRODUCTION_SETTINGS, n_estimators=12, learning_rate=0.1)


@pytest.mark.parametrize(
    "wrong",
    [
        {"depth": 3},
        {"objective": "poisson"},
        {"n_estimators": 0},
        {"variance_power": 2},
        {"l1": -1},
    ],
    ids=str,
)
def test_rejects_invalid_hyperparameters(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        PRODUCTION_SETTINGS.updated(wrong)
