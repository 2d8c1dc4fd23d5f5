"""Weak supervision: train a classifier from the votes of noisy labeling functions."""

from dataclasses import dataclass

import numpy as np

NUM_FEATURE_BUCKETS = 2**16

# Prior probability of each vote (-1, 0, 1) for negative and positive examples.
_VOTE_PRIORS = np.array([[0.33, 0.65, 0.02], [0.03, 0.57, 0.40]])
_POSITIVE_CLASS_PRIOR = 0.3
# The prior's weight is a fixed pseudo-count plus a fraction of the observed examples. Without the
# fraction, all-positive data would be split into two clusters by style, with one labeled negative.
_PRIOR_CASES, _PRIOR_SHARE = 20, 0.25


@dataclass(frozen=True)
class LabelModel:
    """Models votes as conditionally independent given the true label (Dawid and Skene, 1979).

    ``vote_odds[labeling_function, true_label, vote + 1]`` is the probability of a vote.
    """

    true_share: float
    vote_odds: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, num_iterations: int = 200
    ) -> "LabelModel":
        """Fit with expectation-maximisation, weighting each row of votes by ``counts``."""
        one_hot_votes = np.eye(3)[votes + 1]
        prior_weight = _PRIOR_CASES + _PRIOR_SHARE * counts.sum()
        model = cls(
            _POSITIVE_CLASS_PRIOR, np.tile(_VOTE_PRIORS, (votes.shape[1], 1, 1))
        )
        for _ in range(num_iterations):
            positives = counts * model.posterior(votes)
            vote_counts = np.einsum(
                "tc,clv->ltv", np.stack([counts - positives, positives]), one_hot_votes
            )
            vote_counts += prior_weight * _VOTE_PRIORS
            positive_rate = (positives.sum() + prior_weight * _POSITIVE_CLASS_PRIOR) / (
                counts.sum() + prior_weight
            )
            model = cls(
                positive_rate, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        log_likelihood_ratios = np.log(self.vote_odds[:, 1] / self.vote_odds[:, 0])
        total_log_ratio = log_likelihood_ratios[
            np.arange(votes.shape[1]), votes + 1
        ].sum(axis=1)
        return _sigmoid(
            total_log_ratio + np.log(self.true_share / (1 - self.true_share))
        )

    @property
    def reliabilities(self) -> np.ndarray:
        """The estimated accuracy of each labeling function, excluding abstentions."""
        joint = self.vote_odds * np.array([[1 - self.true_share], [self.true_share]])
        return (joint[:, 0, 0] + joint[:, 1, 2]) / joint[:, :, [0, 2]].sum(axis=(1, 2))


@dataclass(frozen=True)
class HashedLogistic:
    """Logistic regression with feature hashing and a fixed number of features per example."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        l2_penalty: float = 0.05,
        num_iterations: int = 300,
    ) -> "HashedLogistic":
        """Minimise L2-regularised log loss with AdaGrad, using soft targets between 0 and 1."""
        model = cls(np.zeros(NUM_FEATURE_BUCKETS))
        grad_sq_sum = np.ones(NUM_FEATURE_BUCKETS)
        for _ in range(num_iterations):
            errors = np.repeat(model.probability(features) - targets, features.shape[1])
            grad = (
                np.bincount(features.ravel(), errors, NUM_FEATURE_BUCKETS)
                + l2_penalty * model.weights
            )
            grad_sq_sum += grad**2
            model = cls(model.weights - 0.5 * grad / np.sqrt(grad_sq_sum))
        return model

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for the features along the last axis."""
        return _sigmoid(self.weights[features].sum(axis=-1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
