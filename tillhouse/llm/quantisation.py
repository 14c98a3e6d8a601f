"""Encode vectors as binary codes using iterative quantisation (Gong and Lazebnik, 2011).

A learned rotation moves the centred vectors as close as possible to the vertices of a hypercube.
Their signs then give bits that are balanced and robust to small perturbations. A code concatenates
the bits of several rotations and is split into one key per hash table for multi-index hashing
(Norouzi, Punjani and Fleet, 2012).
"""

import math
from dataclasses import dataclass

import numpy as np

ROTATION_BITS = 64
ROWS_PER_BUCKET = 64
_ITERATIONS = 30
# If the bit flip rate would require more tables than this, keys are shortened instead.
_MAX_HASH_TABLES = 128
# Zero vectors averaged into the centre, so that centring never splits a very small sample apart.
_CENTRE_PRIOR = 100
# The Hamming radius is this many standard deviations above the expected distance at the threshold.
_TOLERANCE = 4
# Minimum number of nearby sample vectors for a region to count as dense.
_DENSITY_THRESHOLD = 8


@dataclass(frozen=True)
class Quantiser:
    """Hashes unit vectors to keys. Candidate pairs share a key and are within Hamming `radius`."""

    centre: np.ndarray
    directions: np.ndarray
    key_bits: int
    radius: int

    @property
    def tables(self) -> int:
        return self.directions.shape[1] // self.key_bits

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one key per hash table for each vector."""
        signs = (unit_vectors - self.centre) @ self.directions > 0
        bits = signs.reshape(len(unit_vectors), self.tables, self.key_bits)
        return (bits @ (1 << np.arange(self.key_bits))).astype(np.uint32)

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_rows: int, cosine: float, recall: float, seed: int
    ) -> "Quantiser":
        """Size the index for `num_rows` vectors and learn its rotations from a `sample` of them.

        Key length grows with the row count to keep bucket sizes stable. The number of tables is
        chosen to reach the target `recall` for pairs exactly at the `cosine` threshold.
        """
        rng = np.random.default_rng(seed)
        centre = sample.sum(axis=0) / (len(sample) + _CENTRE_PRIOR)
        holdout, train = np.split(sample, [len(sample) // 4])
        rotations = [learn_rotation(train - centre, rng)]
        flip_rate = _estimate_bit_flip_rate(holdout, centre, rotations[0], cosine, rng)

        def required_tables(key_bits: int) -> int:
            return math.ceil(
                math.log1p(-recall) / math.log1p(-((1 - flip_rate) ** key_bits))
            )

        key_bits = int(
            np.clip(round(math.log2(max(num_rows, 1) / ROWS_PER_BUCKET)), 4, 32)
        )
        while key_bits > 1 and required_tables(key_bits) > _MAX_HASH_TABLES:
            key_bits -= 1

        bits = required_tables(key_bits) * key_bits
        while len(rotations) * rotations[0].shape[1] < bits:
            rotations.append(learn_rotation(train - centre, rng))
        # In low dimensions, extra rotations repeat earlier ones and add no independent bits.
        std_dev = bits * math.sqrt(
            flip_rate * (1 - flip_rate) / min(bits, 2 * sample.shape[1])
        )
        radius = math.ceil(bits * flip_rate + _TOLERANCE * std_dev)
        return cls(centre, np.hstack(rotations)[:, :bits], key_bits, radius)


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn orthonormal directions in the PCA subspace that minimise quantisation error.

    Starts from a random rotation, then alternates between assigning points to their nearest
    hypercube vertices and solving for the best-fitting rotation (orthogonal Procrustes).
    """
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -ROTATION_BITS:]
    projected = centred @ components
    num_dims = components.shape[1]
    rotation = np.linalg.qr(rng.normal(size=(num_dims, num_dims))).Q
    for _ in range(_ITERATIONS if len(projected) else 0):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return components @ rotation


def find_dense_centres(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return unit-length centroids of dense neighbourhoods within `min_cosine`, densest first."""
    adjacency = np.array([sample @ vector >= min_cosine for vector in sample], bool)
    adjacency = adjacency.reshape(len(sample), len(sample))
    centres = []
    neighbour_counts = adjacency.sum(axis=1)
    while neighbour_counts.max(initial=0) >= _DENSITY_THRESHOLD:
        members = np.flatnonzero(adjacency[neighbour_counts.argmax()])
        centres.append(sample[members].sum(axis=0))
        neighbour_counts -= adjacency[:, members].sum(axis=1)
        adjacency[:, members] = False
    return normalise_vectors(np.reshape(centres, (-1, sample.shape[1])))


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _estimate_bit_flip_rate(
    holdout: np.ndarray,
    centre: np.ndarray,
    rotation: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> float:
    """Estimate the fraction of bits that differ between two vectors with similarity `cosine`.

    Takes the larger of two estimates. The analytic one uses the angle between the vectors relative
    to the centre. The empirical one perturbs held-out vectors in directions in which the data vary.
    """
    if not len(holdout):
        return max(math.acos(cosine) / math.pi, 0.01)
    half_chord = math.sqrt((1 - cosine) / 2)
    distances = np.maximum(np.linalg.norm(holdout - centre, axis=1), half_chord)
    analytic_rate = 2 * np.arcsin(half_chord / distances).mean() / math.pi

    noise = rng.permutation(holdout) - rng.permutation(holdout)
    orthogonal = normalise_vectors(
        noise - holdout * (noise * holdout).sum(axis=1, keepdims=True)
    )
    perturbed = cosine * holdout + math.sqrt(1 - cosine**2) * orthogonal
    flipped = ((holdout - centre) @ rotation > 0) != (
        (perturbed - centre) @ rotation > 0
    )
    return float(np.clip(max(analytic_rate, flipped.mean()), 0.01, 0.5))
