"""SetSketch (Ertl, VLDB 2021): compact, mergeable sketches for estimating set similarity.

Each register holds the minimum of an exponentially distributed hash over a set's elements,
quantised to a geometric scale. The probability that two sets match in a register approximates their
Jaccard similarity, so bands of registers can be used for locality-sensitive hashing (LSH).
"""

import numpy as np

from shelfcast.llm.texts import GOLDEN_GAMMA, iter_chunks, mix64, lengths_to_offsets

REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")

# The paper's base and rate for two-byte registers; they cover sets of up to 10^18 elements.
_BASE, _RATE = 1.001, 20.0
_POINTS_TO_FILL = 8 * REGISTERS
_MAX_POINTS_PER_CHUNK = 400_000


def compute_set_sketches(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set. Sets are consecutive slices of 64-bit ``elements``."""
    offsets = lengths_to_offsets(sizes)
    minima = np.concatenate(
        [
            _compute_register_minima(
                elements[offsets[chunk.start] : offsets[chunk.stop]], sizes[chunk]
            )
            for chunk in iter_chunks(sizes + _POINTS_TO_FILL, _MAX_POINTS_PER_CHUNK)
        ]
    )
    levels = np.floor(1 - np.log(minima / (_RATE * REGISTERS)) / np.log(_BASE))
    return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(registers: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(registers, other)


class JointEstimate:
    """Likelihood model for the Jaccard similarity between one sketch and each of several others."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._above = np.count_nonzero(registers > other_registers, axis=1)
        self._below = np.count_nonzero(registers < other_registers, axis=1)
        self._own = size / (size + other_sizes)
        self._their = other_sizes / (size + other_sizes)
        self._highest = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)

    def likeliest(self) -> np.ndarray:
        """Return maximum-likelihood estimates, using the closed form valid for a base near 1."""
        frac_a, frac_b = self._own, self._their
        term_a = frac_a**2 * (REGISTERS - self._above)
        term_b = frac_b**2 * (REGISTERS - self._below)
        root = np.sqrt(
            (term_a - term_b) ** 2
            + 4 * self._above * self._below * (frac_a * frac_b) ** 2
        )
        return ((term_a + term_b - root) / (2 * REGISTERS * frac_a * frac_b)).clip(
            0, self._highest
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the register comparisons.

        A register is higher in one sketch if its minimum came from an element unique to that set.
        """
        outcomes = (
            (self._above, self._own - self._their * similarity),
            (self._below, self._their - self._own * similarity),
            (REGISTERS - self._above - self._below, similarity),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def may_reach(self, threshold: float, max_miss_rate: float) -> np.ndarray:
        """Flag pairs that may reach ``threshold``, using a likelihood-ratio test.

        The false negative rate is at most ``max_miss_rate``.
        """
        estimate = self.likeliest()
        is_plausible = self.log_likelihood(threshold) - self.log_likelihood(
            estimate
        ) > np.log(max_miss_rate)
        return (self._highest >= threshold) & (is_plausible | (estimate >= threshold))


def band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate is at most ``max_miss_rate``."""
    widths = range(1, REGISTERS + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (REGISTERS // w) <= max_miss_rate),
        default=1,
    )


def _compute_register_minima(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the minimum hash value in each register of each set.

    Each element generates ascending, exponentially spaced points assigned to random registers, so
    its first point in each register is an independent exponential hash. Generation stops once an
    element's points exceed all minima of its set, which takes a single point in a large set.
    """
    minima = np.full((len(sizes), REGISTERS), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_points = np.zeros(len(elements))
    num_points = 0
    while len(elements):
        counters = np.arange(
            num_points + 1, max(2 * num_points, 1) + 1, dtype=np.uint64
        )
        hashes = mix64(elements + GOLDEN_GAMMA * counters[:, None])
        points = last_points - np.log(
            ((hashes >> 11).view(np.int64) + 0.5) / 2**53
        ).cumsum(axis=0)
        register_idx = set_ids * REGISTERS + (hashes & (REGISTERS - 1)).view(np.int64)
        np.minimum.at(minima.ravel(), register_idx.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1, is_active]
        num_points += len(counters)
    return minima
