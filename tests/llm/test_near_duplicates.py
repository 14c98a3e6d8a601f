"""Tests for near-duplicate detection. All texts and their edited variants are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_shingles,
    brute_force_similar_pairs,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import to_sorted_lines, create_df
from tillhouse.llm import near_duplicates
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.setsketch import NUM_REGISTERS, estimate_similarity, merge, sketch
from tillhouse.llm.shingles import count_shared_shingles
from tillhouse.llm.tiles import assign_tiles


def elements(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.integers(2**64, size=count, dtype=np.uint64)


def sketches(*sets: np.ndarray) -> np.ndarray:
    return sketch(np.concatenate(sets), np.array([len(s) for s in sets]))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_merged_sketches_equal_sketch_of_union():
    rng = np.random.default_rng(13)
    first = elements(rng, 3)
    second = elements(rng, 5000)
    partials, (union_sketch,) = sketches(first, first[:0], second), sketches(
        np.append(second, first)
    )
    assert (merge(partials[0], partials[2]) == union_sketch).all() and not partials[
        1
    ].any()
    assert 0 < partials[0].min() and union_sketch.max() < 255


@pytest.mark.parametrize(
    ("shared", "own", "other"), [(17, 1, 2), (600, 0, 400), (300, 350, 350)]
)
def test_joint_estimator_is_unbiased_and_outperforms_register_matching(
    shared, own, other
):
    rng = np.random.default_rng(14)
    unions = [elements(rng, shared + own + other) for _ in range(300)]
    left_sketches = sketches(*(union[: own + shared] for union in unions))
    right_sketches = sketches(*(union[own:] for union in unions))
    sizes = np.full(300, shared + own), np.full(300, shared + other)
    estimates = estimate_similarity(left_sketches, right_sketches, *sizes)
    jaccard = shared / (shared + own + other)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.006)
    assert estimates.std() < 1.1 * np.sqrt(jaccard * (1 - jaccard) / NUM_REGISTERS)


def test_overlaps_are_exact_for_empty_small_and_large_sets():
    rng = np.random.default_rng(17)
    sets = [rng.permutation(20_000)[:size] for size in (0, 5, 15_000, 9_000, 300, 0)]
    actual = count_shared_shingles(
        np.concatenate(sets), np.array([len(s) for s in sets]), left=3
    )
    assert actual.tolist() == [
        [len(np.intersect1d(a, b)) for b in sets[3:]] for a in sets[:3]
    ]


def test_tiles_cover_each_cross_clique_pair_exactly_once(spark):
    rows = [(size, n, min(n, 25), 0.1) for size in (1, 8, 70) for n in range(size)]
    members_df = create_df(
        spark, "group int, node int, clique int, weight double", rows
    )
    tiles = defaultdict(list)
    for assignment in assign_tiles(members_df).collect():
        tiles[assignment.group, assignment.low, assignment.high].append(assignment)
    pair_counts = Counter(
        (group, *sorted([a.node, b.node]))
        for (group, low, high), assignments in tiles.items()
        for a, b in combinations(assignments, 2)
        if {a.block, b.block} == {low, high} and a.clique != b.clique
    )
    assert pair_counts == Counter(
        (a[0], a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and a[2] != b[2]
    )


def test_tile_assignment_scales_linearly_for_one_large_clique(spark):
    members_df = spark.range(100_000).selectExpr(
        "id DIV 100000 AS group",
        "id AS node",
        "least(id, 5) AS clique",
        "0.01 AS weight",
    )
    tile_sizes_df = assign_tiles(members_df).groupBy("low", "high").count()
    num_assignments, max_tile_size = tile_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert num_assignments < 110_000 and max_tile_size < 160


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    ("words", "percent", "block_rows"), [(3, 85, 40), (5, 80, 512)]
)
def test_components_match_brute_force(spark, monkeypatch, words, percent, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    rng = random.Random(15)
    original = generate_text(rng, 120)
    prefix = generate_text(rng, 80)
    long_text = generate_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "ONE",
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    texts += [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)]
    texts += [f"{prefix} {generate_text(rng, rng.randint(1, 40))}" for _ in range(70)]
    edit_chain = [generate_text(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    threshold_pair = [
        " ".join(map(str, range(size + words - 1))) for size in (100, percent)
    ]
    texts += (
        edit_chain
        + threshold_pair
        + [" ".join(f"x{n}" for n in range(size)) for size in (100, 75)]
    )
    rng.shuffle(texts)

    shingle_sets = [get_shingles(text, words) for text in texts]
    components = reference_connected_components(
        len(shingle_sets), brute_force_similar_pairs(shingle_sets, percent)
    )
    result_df = find_near_duplicates(
        documents(spark, texts), words, percent / 100
    ).drop("key")
    assert sorted(result_df.collect()) == [
        (n, len(shingle_sets[n]), component, n == component)
        for n, component in enumerate(components)
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (4, "A  B"),
        (4, "a b"),
        *[(7, "c")] * 2,
        (None, "d"),
        (1, ""),
        (2, ""),
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(table(spark, "documents", rows))
    )
    assert to_sorted_lines(result_df, "doc_id", "component_id", "kept") == [
        "1 1 True",
        "2 2 True",
        "4 4 False",
        "4 4 True",
        *["7 7 True"] * 2,
        "None 4 False",
        "None None True",
    ]
