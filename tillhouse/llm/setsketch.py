"""SetSketch (Ertl, 2021): a mergeable set sketch with one byte per register.

Each element generates an exponentially distributed value for every register, and each register
stores the truncated logarithm of its minimum. As in HyperLogLog, sketches merge by element-wise
maximum. As in MinHash, the fraction of equal registers approximates the Jaccard similarity.
"""

import math

import numpy as np

from tillhouse.llm.batches import sizes_to_segment_ids, splitmix64_mix

NUM_REGISTERS = 256
# With this base and rate, one-byte registers cover cardinalities from 1 to 100 million.
BASE = 1.14
RATE = 20.0

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_POINTS_PER_ROUND = 1 << 16


def sketch(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of registers per set in the concatenated `hashes`. Empty sets get all zeros.

    Each element generates ascending values with exponential spacing and assigns each to a random
    register. It stops once its value cannot lower any minimum, which happens early in large sets.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = sizes_to_segment_ids(sizes)
    last_values = np.zeros(len(hashes))
    num_generated = 0
    while len(hashes):
        stride = int(np.clip(_POINTS_PER_ROUND // len(hashes), 1, NUM_REGISTERS))
        counters = (
            np.arange(num_generated, num_generated + stride, dtype=np.uint64)
            * _GOLDEN_GAMMA
        )
        bits = splitmix64_mix(hashes[:, None] + counters)
        uniform = ((bits >> np.uint64(12)).view(np.int64) + 0.5) / 2**52
        values = last_values[:, None] - np.cumsum(np.log(uniform), axis=1) / (
            RATE * NUM_REGISTERS
        )
        flat_idx = set_ids[:, None] * NUM_REGISTERS + (
            bits.view(np.int64) & (NUM_REGISTERS - 1)
        )
        np.minimum.at(minima.ravel(), flat_idx.ravel(), values.ravel())

        active = values[:, -1] < minima.max(axis=1)[set_ids]
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_values = values[active, -1]
        num_generated += stride
    return np.clip(np.floor(1 - np.log(minima) / math.log(BASE)), 0, 255).astype(
        np.uint8
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sketched sets."""
    return np.maximum(left, right)


def choose_band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the widest LSH band that meets the false negative rate limit at `similarity`."""
    miss_rates = {
        n: (1 - similarity**n) ** (NUM_REGISTERS // n)
        for n in range(1, NUM_REGISTERS + 1)
    }
    return max(
        (width for width, rate in miss_rates.items() if rate <= max_miss_rate),
        default=1,
    )


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of pairs of sketches with known set cardinalities.

    Computes the joint maximum-likelihood estimate from the counts of higher, lower and equal
    registers. The log-likelihood is concave, so it is maximised by bisection on its derivative.
    """
    num_higher = (left > right).sum(axis=-1)
    num_lower = (left < right).sum(axis=-1)
    num_equal = NUM_REGISTERS - num_higher - num_lower
    left_frac, right_frac = (
        sizes / (left_sizes + right_sizes) for sizes in (left_sizes, right_sizes)
    )

    def compute_prob_and_slope(
        frac: np.ndarray, other_frac: np.ndarray, similarity: np.ndarray
    ) -> tuple:
        """Return P(this sketch's register is higher) and its scaled decline with similarity."""
        log_arg = 1 - (frac - other_frac * similarity) * (1 - 1 / BASE)
        return -np.log(log_arg) / math.log(BASE), other_frac / log_arg

    low = np.zeros(left_frac.shape)
    high = np.minimum(left_frac / right_frac, right_frac / left_frac)
    for _ in range(10):
        mid = (low + high) / 2
        p_higher, higher_slope = compute_prob_and_slope(left_frac, right_frac, mid)
        p_lower, lower_slope = compute_prob_and_slope(right_frac, left_frac, mid)
        equal_term = num_equal * (higher_slope + lower_slope) / (1 - p_higher - p_lower)
        increasing = (
            equal_term
            > num_higher * higher_slope / p_higher + num_lower * lower_slope / p_lower
        )
        low = np.where(increasing, mid, low)
        high = np.where(increasing, high, mid)
    return (low + high) / 2
