"""Hyperparameters of the demand model."""

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

TWEEDIE = "tweedie"
SQUARED = "squared"

# The last training month when evaluating a model; later months form the holdout set.
HOLDOUT_CUTOFF = dt.date(2015, 9, 1)


@dataclass(frozen=True)
class ModelSettings:
    """Gradient boosting hyperparameters. Field names match the keys of a parameter file.

    A split requires a gain of ``min_gain`` and a hessian of ``min_child_weight`` in each child.
    ``l1`` shrinks a node's gradient towards zero and ``l2`` is added to its hessian. Rows and
    features are subsampled per tree. ``rows_per_task`` doesn't affect the fitted trees.
    """

    n_estimators: int = 400
    learning_rate: float = 0.05
    max_depth: int = 9
    random_state: int = 42
    objective: str = TWEEDIE
    variance_power: float = 1.3
    min_gain: float = 1.0
    min_child_weight: float = 20.0
    l1: float = 0.5
    l2: float = 1.5
    row_share: float = 0.8
    feature_share: float = 0.8
    max_bins: int = 64
    concurrent_trees: int = 10
    rows_per_task: int = 2_000_000

    def __post_init__(self) -> None:
        if self.objective not in (TWEEDIE, SQUARED):
            raise ValueError(
                f"objective must be {TWEEDIE} or {SQUARED}, not {self.objective}"
            )
        if not 1 < self.variance_power < 2:
            raise ValueError(
                f"variance_power must be between 1 and 2, not {self.variance_power}"
            )
        self._require("from 1 to 30", lambda value: 1 <= value <= 30, "max_depth")
        count_params = ("n_estimators", "max_bins", "concurrent_trees", "rows_per_task")
        self._require("at least 1", lambda value: value >= 1, *count_params)
        fraction_params = ("learning_rate", "row_share", "feature_share")
        self._require("in (0, 1]", lambda value: 0 < value <= 1, *fraction_params)
        non_negative_params = (
            "random_state",
            "min_gain",
            "min_child_weight",
            "l1",
            "l2",
        )
        self._require("at least 0", lambda value: value >= 0, *non_negative_params)

    def updated(self, overrides: Mapping[str, Any]) -> "ModelSettings":
        """Return a copy with overrides applied. Parse numeric strings and reject unknown names."""
        field_types = {field.name: field.type for field in fields(self)}
        if unknown := sorted(set(overrides) - set(field_types)):
            raise ValueError(f"unknown model parameters: {', '.join(unknown)}")
        return replace(
            self,
            **{name: field_types[name](value) for name, value in overrides.items()},
        )

    def _require(
        self, requirement: str, predicate: Callable[[float], bool], *names: str
    ) -> None:
        for name in names:
            if not predicate(value := getattr(self, name)):
                raise ValueError(f"{name} must be {requirement}, not {value}")


# Default settings for the train command and all queries.
PRODUCTION_SETTINGS = ModelSettings()
