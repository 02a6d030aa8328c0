"""SetSketch (Ertl, VLDB 2021): MinHash with minima quantized to exponentially spaced 16-bit values.

Each register stores the minimum of the exponential samples that the set's elements draw for it, encoded as a negative
base-`BASE` logarithm. The register-wise maximum of two sketches is the sketch of the union, and the probability that
two registers match is at least the sets' Jaccard index.
"""

from __future__ import annotations

import numpy as np

from waymark.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices

NUM_REGISTERS = 256
BASE = 1.001
RATE = 20
REGISTER_DTYPE = np.dtype("<u2")


def sketch_sets(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit elements. An empty set yields all zeros.

    Each element generates increasing points with exponential spacing, each assigned to a pseudorandom register, and
    stops once it can no longer lower any of its set's minima. Large sets therefore cost about one draw per element.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = parent_indices(sizes)
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws + 1, max(2 * num_draws, 1) + 1, dtype=np.uint64
        )
        random_bits = mix64(elements + GOLDEN_GAMMA * draw_indices[:, None])
        points = last_points - np.cumsum(
            np.log(((random_bits >> np.uint64(12)) + 0.5) / 2**52), axis=0
        )
        register_indices = set_ids * NUM_REGISTERS + (
            random_bits & np.uint64(NUM_REGISTERS - 1)
        ).astype(np.int64)
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_draws = int(draw_indices[-1])
    exponents = np.floor(1 - np.log(minima / (NUM_REGISTERS * RATE)) / np.log(BASE))
    return np.clip(exponents, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


class JointLikelihood:
    """Likelihood function of the Jaccard index for pairs of sketches of non-empty sets with known cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._outcomes = [
            (left > right).sum(axis=1),
            (left < right).sum(axis=1),
            (left == right).sum(axis=1),
        ]
        self._share = left_sizes / (left_sizes + right_sizes)
        self._highest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_likelihood(self, jaccard: np.ndarray) -> np.ndarray:
        """Return the log-likelihood, up to a constant, of the observed greater, smaller and equal register counts."""
        only_left = self._share - (1 - self._share) * jaccard
        only_right = 1 - self._share - self._share * jaccard
        p_greater, p_smaller = (
            -np.log1p(-fraction * (1 - 1 / BASE)) / np.log(BASE)
            for fraction in (only_left, only_right)
        )
        probabilities = np.maximum(
            [p_greater, p_smaller, 1 - p_greater - p_smaller], np.finfo(float).tiny
        )
        return (self._outcomes * np.log(probabilities)).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood Jaccard index, by ternary search on the concave log-likelihood."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(30):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(mid_low) < self.log_likelihood(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return (low + high) / 2

    def may_reach(self, threshold: float, min_likelihood_ratio: float) -> np.ndarray:
        """Test whether any Jaccard index >= `threshold` has at least `min_likelihood_ratio` of the peak likelihood."""
        mle = self.estimate()
        return self.log_likelihood(np.maximum(mle, threshold)) - self.log_likelihood(
            mle
        ) >= np.log(min_likelihood_ratio)
