"""Tests for the class-based language model and exchange clustering, on synthetic sentences."""

import math
import random
from collections import Counter
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    run_reference_sql,
    table,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm import class_model, exchange
from tillhouse.llm.class_model import (
    SUFFIX_LENGTH,
    MIN_UNIT_COUNT,
    fit_class_model,
    score_texts,
)
from tillhouse.llm.exchange import (
    BOUNDARY,
    PAIR_COUNTS_SCHEMA,
    BlockLayout,
    exchange_classes,
)

PARTS_OF_SPEECH = [
    ["the", "a", "this"],
    ["cat", "dog", "hen", "fox"],
    ["sees", "likes", "bites"],
]
NUM_CLASSES = 4


def generate_sentences(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * count)


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(4)
    edge_cases = EDGE_CASE_TEXTS + ["x" * 999] * 2
    return [generate_sentences(rng, rng.randint(1, 9)) for _ in range(60)] + edge_cases


@pytest.fixture(scope="module")
def model(spark, training):
    # Broadcast only a few word counts so that most go through the join.
    return fit_class_model(documents(spark, training), NUM_CLASSES, common_words=4)


@pytest.fixture(scope="module")
def scored(spark, training, model):
    unseen = [
        "THE cat sees",
        "cat the sees",
        "unseen words x",
        generate_sentences(random.Random(5), 50_000),
    ]
    rows = [*enumerate(training + unseen), (None, "a hen"), (None, "a hen")]
    docs = table(spark, "documents", rows).withColumns(
        {
            "held_out": ~(col("doc_id") < len(training)).eqNullSafe(True),
            "given": col("text"),
        }
    )
    return docs.toArrow(), score_texts(with_conflicting_columns(docs), model).collect()


@pytest.fixture(scope="module")
def classes_of(model) -> Callable[[list], list[int]]:
    word_classes = dict(model.vocabulary.select("word", "class").collect())
    suffix_classes = dict(model.endings.select("ending", "class").collect())
    return lambda words: [
        word_classes.get(
            word, suffix_classes.get(word[-SUFFIX_LENGTH:], model.other_class)
        )
        for word in pa.array(words, pa.string()).to_pylist()
    ]


@pytest.mark.parametrize("blocks", [1, 5])
def test_clustering_reaches_local_optimum(spark, blocks):
    tokens = np.array(
        [BOUNDARY, *np.random.default_rng(6).zipf(1.3, 900) % 14, BOUNDARY]
    )
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (tokens[:-1], tokens[1:]), 1)

    def aggregate_by_class(assignments: np.ndarray) -> np.ndarray:
        one_hot = np.eye(4)[assignments]
        return one_hot.T @ bigrams @ one_hot

    def score_clustering(assignments: np.ndarray) -> float:
        counts = aggregate_by_class(assignments)
        bigram_terms, unigram_terms = (
            n * np.log(np.maximum(n, 1)) for n in (counts, counts.sum(axis=1))
        )
        return bigram_terms.sum() - 2 * unigram_terms.sum()

    layout = BlockLayout(14, blocks)
    pair_counts = pa.Table.from_batches(layout.count_pairs(tokens[:-1], tokens[1:]))
    classes_df, transitions = exchange_classes(
        spark.createDataFrame(pair_counts, PAIR_COUNTS_SCHEMA), layout, 3
    )
    actual = np.array([row["class"] for row in sorted(classes_df.collect())])
    assert (transitions == aggregate_by_class(actual)).all()
    for unit in range(1, 14):
        for target in (1, 2, 3):
            candidate = np.where(np.arange(14) == unit, target, actual)
            assert score_clustering(candidate) <= score_clustering(actual) + 1e-6


@pytest.mark.parametrize("words", [40, 50_000])
def test_pruning_reduces_work_without_changing_moves(monkeypatch, words):
    rng = np.random.default_rng(9)
    layout = BlockLayout(401, 1)
    size = NUM_CLASSES + 1
    units = (
        1 + np.arange(words) % NUM_CLASSES + NUM_CLASSES * rng.integers(100, size=words)
    )
    tokens = np.array([BOUNDARY, *units, units[-1], BOUNDARY])
    rows = exchange._aggregate_block(
        pa.Table.from_batches(layout.count_pairs(tokens[:-1], tokens[1:])), layout
    )
    messages = exchange._build_messages(
        rows.to_pylist()[0], np.minimum(np.arange(401), NUM_CLASSES), layout
    )
    original_best_classes = exchange._best_classes
    eval_counts = []

    def best_classes_spy(current_classes, *args):
        eval_counts[-1] += len(current_classes)
        return original_best_classes(current_classes, *args)

    def run_sweeps() -> list[list[int]]:
        eval_counts.append(0)
        block = exchange._Block(rows, messages, layout)
        history = []
        for _ in range(10):
            cells, counts = block.class_pairs(size).columns
            block.sweep(np.bincount(cells, counts, size * size).reshape(size, size))
            history.append(block.own.tolist())
        return history

    monkeypatch.setattr(exchange, "_best_classes", best_classes_spy)
    pruned_history = run_sweeps()
    monkeypatch.setattr(
        exchange, "_may_move", lambda classes, *_: np.full(len(classes), True)
    )
    assert pruned_history == run_sweeps() and eval_counts[0] < eval_counts[1] / 2


def count_class_bigrams(
    tokens: np.ndarray, assignments: np.ndarray, size: int
) -> np.ndarray:
    classes = assignments[tokens]
    return (
        np.bincount(classes[:-1] * size + classes[1:], minlength=size**2).reshape(
            size, size
        )
        * 1.0
    )


def log_likelihood(counts: np.ndarray) -> float:
    bigram_terms, unigram_terms = (
        n * np.log(np.maximum(n, 1)) for n in (counts, counts.sum(axis=1))
    )
    return bigram_terms.sum() - 2 * unigram_terms.sum()


def test_conflicting_blocks_read_pairs_only_to_propose_new_moves(spark, monkeypatch):
    num_units = 81
    size = 6
    layout = BlockLayout(81, 6)
    tokens = np.array(
        [BOUNDARY, *np.random.default_rng(3).zipf(1.1, 4000) % num_units, BOUNDARY]
    )
    expected = np.minimum(np.arange(num_units), size - 1)
    proposal_sizes = []

    def score_clustering(assignments: np.ndarray) -> float:
        return log_likelihood(count_class_bigrams(tokens, assignments, size))

    def reference_sweep(block_ids: range, is_new_proposal: bool = True) -> bool:
        proposal_sizes.extend([len(block_ids)] * is_new_proposal)
        merged = expected.copy()
        for block_units in map(layout.units_of, block_ids):
            block_best = expected
            for unit in block_units[block_units != BOUNDARY]:
                candidates = (
                    np.where(np.arange(num_units) == unit, target, block_best)
                    for target in range(1, size)
                )
                block_best = max(block_best, *candidates, key=score_clustering)
            merged[block_units] = block_best[block_units]
        if score_clustering(merged) > score_clustering(expected):
            expected[:] = merged
            return True
        if len(block_ids) == 1 or (merged == expected).all():
            return False
        return reference_sweep(block_ids[::2], is_new_proposal=False) | reference_sweep(
            block_ids[1::2]
        )

    while reference_sweep(range(layout.blocks)):
        pass
    assert min(proposal_sizes) < layout.blocks / 2

    reads = spark.sparkContext.accumulator(0)
    original_over_blocks = exchange._Clustering._over_blocks

    def over_blocks_spy(clustering, blocks, func, schema):
        return original_over_blocks(
            clustering, blocks, lambda block: reads.add(1) or func(block), schema
        )

    monkeypatch.setattr(exchange._Clustering, "_over_blocks", over_blocks_spy)
    pair_counts = pa.Table.from_batches(layout.count_pairs(tokens[:-1], tokens[1:]))
    classes_df, transitions = exchange_classes(
        spark.createDataFrame(pair_counts, PAIR_COUNTS_SCHEMA), layout, size - 1
    )
    assert [row["class"] for row in sorted(classes_df.collect())] == expected.tolist()
    assert (transitions == count_class_bigrams(tokens, expected, size)).all()
    # Each block is also read once for the initial counts and once for the result.
    assert reads.value == sum(proposal_sizes) + 2 * layout.blocks


@pytest.mark.parametrize("repeats", [1, 10**7])
def test_single_precision_bounds_never_prune_best_class(repeats):
    rng = np.random.default_rng(2)
    num_units = 300
    size = 9
    # Three unit types mostly alternate. Each has two candidate classes, and one class is empty.
    tokens = np.cumsum(rng.random(20_000) < 0.9) % 3 + 3 * (rng.zipf(1.2, 20_000) % 100)
    tokens = np.append(tokens, tokens[0])
    assignments = 1 + (np.arange(num_units) + (rng.random(num_units) < 0.1)) % 6
    bigrams = repeats * count_class_bigrams(tokens, np.arange(num_units), num_units)
    one_hot = np.eye(size)[assignments]
    counts = one_hot.T @ bigrams @ one_hot
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    unit_contexts = np.column_stack(
        [off_diagonal @ one_hot, off_diagonal.T @ one_hot, bigrams.diagonal()]
    )
    class_contexts = np.column_stack([counts, counts.T, counts.diagonal()])
    candidate_mask = exchange._may_move(assignments, unit_contexts, class_contexts).T
    best = exchange._best_classes(
        assignments, unit_contexts, class_contexts, np.full((num_units, size), True)
    )
    assert (
        candidate_mask[np.arange(num_units), best] | (best == assignments)
    ).all() and candidate_mask.mean() < 0.9


def test_words_are_joined_once_per_chunk_and_chunking_preserves_scores(
    spark, training, monkeypatch
):
    join_counts = []
    original_join_words = class_model.join_words

    def join_words_spy(*args):
        join_counts.append((joined_df := original_join_words(*args)).count())
        return joined_df

    def fit_and_score() -> np.ndarray:
        docs = documents(spark, training).coalesce(1).sortWithinPartitions("doc_id")
        scored_df = score_texts(
            docs, fit_class_model(docs, NUM_CLASSES, common_words=0)
        )
        return np.array(
            sorted(
                scored_df.select("doc_id", "n_known", "base_score", "score").collect()
            )
        )

    monkeypatch.setattr(class_model, "join_words", join_words_spy)
    single_chunk_scores = fit_and_score()
    assert (
        join_counts
        == [len({word for text in training for word in split_words(text)})] * 2
    )
    monkeypatch.setattr(class_model, "CHUNK_BYTES", 600)
    monkeypatch.setattr(class_model, "_PAIRS_AT_ONCE", 7)
    assert fit_and_score() == pytest.approx(single_chunk_scores, rel=1e-12)
    assert join_counts[2] == join_counts[3] > join_counts[0]


def test_classes_match_parts_of_speech(classes_of):
    class_sets = [set(classes_of(words)) for words in PARTS_OF_SPEECH]
    assert [len(classes) for classes in class_sets] == [1, 1, 1] and len(
        set.union(*class_sets)
    ) == 3


@pytest.mark.parametrize("by_ending", [False, True])
def test_thousands_of_frequent_words_or_suffixes_are_clustered_by_context(
    spark, by_ending
):
    def make_word(number: int, occurrence: int) -> str:
        return f"{occurrence}-{number:03x}" if by_ending else f"{number}ing"

    # Even numbers start a text and odd numbers end it; this cannot be inferred from spelling.
    templates = ["{} left", "right {}"]
    numbers = range(3000)
    texts = [
        templates[n % 2].format(make_word(n, i))
        for n in numbers
        for i in range(MIN_UNIT_COUNT)
    ]
    model = fit_class_model(documents(spark, texts), NUM_CLASSES)
    eval_texts = [
        template.format(make_word(n, MIN_UNIT_COUNT))
        for n in numbers
        for template in templates
    ]
    scores = (
        score_texts(documents(spark, eval_texts), model)
        .orderBy("doc_id")
        .toArrow()["score"]
    )
    assert scores.to_numpy().reshape(-1, 2).argmax(axis=1).tolist() == [
        n % 2 for n in numbers
    ]


def test_number_of_broadcast_words_does_not_affect_classes(spark, training, model):
    broadcast_model = fit_class_model(documents(spark, training), NUM_CLASSES)
    assert sorted(broadcast_model.vocabulary.collect()) == sorted(
        model.vocabulary.collect()
    )
    assert (broadcast_model.tables.log_steps == model.tables.log_steps).all()


def test_scores_match_reference_implementation(training, classes_of, scored):
    word_counts = Counter(word for text in training for word in split_words(text))
    class_counts = Counter()
    class_sizes = Counter()
    transitions = Counter()
    for word, class_id in zip(word_counts, classes_of(list(word_counts)), strict=True):
        class_counts[class_id] += word_counts[word]
        class_sizes[class_id] += 1
    for text in training:
        transitions.update(
            pairwise([BOUNDARY, *classes_of(split_words(text)), BOUNDARY])
        )
    class_counts[BOUNDARY] = len(training)

    for row in scored[1]:
        words = split_words(row.given)
        class_ids = classes_of(words)
        probabilities = [
            (transitions[a, b] + 1) / (class_counts[a] + NUM_CLASSES + 1)
            for a, b in pairwise([BOUNDARY, *class_ids, BOUNDARY])
        ] + [
            (word_counts[w] + 1) / (class_counts[c] + class_sizes[c] + 1)
            for w, c in zip(words, class_ids)
        ]
        assert row.score == pytest.approx(sum(map(math.log10, probabilities)))
        assert row.perplexity == pytest.approx(10 ** (-row.score / (len(words) + 1)))


def test_word_order_affects_only_class_model_score(scored):
    rows_by_text = {row.given: row for row in scored[1]}
    ordered = rows_by_text["THE cat sees"]
    reordered = rows_by_text["cat the sees"]
    assert ordered.base_score == pytest.approx(reordered.base_score)
    assert ordered.score > ordered.base_score > reordered.score


def test_unigram_scores_match_reference_sql(scored):
    docs, rows = scored
    expected = sorted(
        run_reference_sql("unigram_scores", docs), key=lambda row: row[0] or -1
    )
    actual = sorted(rows, key=lambda row: row.doc_id or -1)
    assert Counter(row[:4] for row in expected) == Counter(
        (row.doc_id, row.held_out, row.n_tokens, row.n_known) for row in actual
    )
    assert {row.doc_id: row.base_score for row in actual} == pytest.approx(
        {row[0]: row[5] for row in expected}
    )


def test_model_fitted_on_empty_input_can_score(spark):
    model = fit_class_model(documents(spark, []))
    (row,) = score_texts(documents(spark, ["a b"]).select("text"), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -10 < row.score < 0
