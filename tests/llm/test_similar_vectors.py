import math

import numpy as np
import pytest

from tests.llm.support import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import to_sorted_lines
from tillhouse.llm import similar_vectors
from tillhouse.llm.quantisation import Quantiser, learn_rotation, normalise_vectors
from tillhouse.llm.similar_vectors import find_similar_vectors


def rotate_vectors(
    vectors: np.ndarray, cosines, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_learned_rotation_balances_bits_with_lower_quantisation_error_than_random():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 16)) * np.geomspace(1, 0.1, 16)
    learned = learn_rotation(points, rng)
    baseline = np.linalg.qr(rng.normal(size=(16, 16))).Q
    assert learned.T @ learned == pytest.approx(np.eye(16), abs=1e-9)
    assert (
        np.abs(points @ learned).sum()
        > np.abs(points @ baseline).sum()
        > np.abs(points).sum()
    )
    assert (points @ learned > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    ("dimensions", "offset", "rows"),
    [(8, 0, 10**4), (64, 0, 10**9), (64, 1, 10**5), (200, 0, 10**5)],
)
def test_retrieves_pairs_at_similarity_threshold_across_dataset_sizes(
    dimensions, offset, rows
):
    rng = np.random.default_rng(2)
    sample, holdout = (
        normalise_vectors(rng.normal(offset, 1, (1000, dimensions))) for _ in "su"
    )
    quantiser = Quantiser.fit(sample, rows, cosine=0.95, recall=0.99, seed=0)
    neighbours = rotate_vectors(holdout, 0.95, rng)
    hamming_distances = np.bitwise_count(
        quantiser.keys(holdout) ^ quantiser.keys(neighbours)
    )
    retrieved = (hamming_distances == 0).any(axis=1) & (
        hamming_distances.sum(axis=1) <= quantiser.radius
    )
    assert retrieved.mean() > 0.95


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("recall", [0.99, 1 - 1e-9])
def test_links_and_components_match_brute_force(spark, monkeypatch, recall):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    base = normalise_vectors(rng.normal(size=(300, 32)))
    neighbours = rotate_vectors(base, rng.uniform(0.93, 0.98, 300), rng)
    dense_cluster = rotate_vectors(base[[0] * 350], rng.uniform(0.96, 1, 350), rng)
    vectors = np.vstack(
        [
            base,
            neighbours,
            rotate_vectors(neighbours[:50], 0.96, rng),
            dense_cluster,
            base[:9] * 3,
        ]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[::40]])).astype(np.float32)

    unit_vectors = normalise_vectors(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = np.array(
        reference_connected_components(len(unit_vectors), np.argwhere(adjacency))
    )

    embeddings = table(spark, "embeddings", enumerate(vectors.tolist()))
    actual = (
        find_similar_vectors(embeddings, recall=recall).orderBy("vec_id").toPandas()
    )
    is_low_degree = adjacency.sum(axis=1) < 5
    assert (actual.n_links <= adjacency.sum(axis=1)).all()
    assert (components[actual.component_id] == components).all()
    assert actual.n_links[is_low_degree].sum() >= 0.97 * adjacency[is_low_degree].sum()
    if recall > 0.99:
        assert actual.n_links.tolist() == adjacency.sum(axis=1).tolist()
        assert actual.component_id.tolist() == components.tolist()


def test_handles_edge_case_and_duplicate_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 10),
        (1, [1, 2]),
        (1, [1, 2]),
        (None, [1e38, 2e38]),
    ]
    rows += [(2, [1e-44, 2e-44]), (3, [-1, -2]), (4, [1, 2, 0]), (5, [1, 2, 0.1])]
    embeddings = with_conflicting_columns(table(spark, "embeddings", rows))
    assert to_sorted_lines(find_similar_vectors(embeddings)) == [
        *["1 3 1 True"] * 2,
        *(f"{n} 0 {n} True" for n in range(10, 20)),
        "2 3 1 False",
        *(f"{n} 0 {n} True" for n in range(20, 24)),
        "3 0 3 True",
        "4 1 4 True",
        "5 1 4 False",
        "None 3 1 False",
    ]
