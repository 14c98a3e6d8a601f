"""Tests for document quality scoring. All text, including spam, is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import bag
from tillhouse.llm.attention import forward, gradients, init_weights
from tillhouse.llm.documents import sample_labelled_documents
from tillhouse.llm.passages import PASSAGE_CHARS, extract_passage_features
from tillhouse.llm.quality import fit_quality_model, score_quality

SPAM_TEXT = " BUY!! NOW $$$ 100% |" * 30


def generate_low_quality_text(rng: random.Random) -> str:
    return (
        generate_text(rng, rng.randint(0, 300))
        + SPAM_TEXT
        + generate_text(rng, rng.randint(0, 300))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 20 + 4 * n) if n % 3 else generate_low_quality_text(rng)
        for n in range(150)
    ]
    labels = table(spark, "labels", [(n, int(n % 3 > 0)) for n in range(150)])
    return fit_quality_model(with_conflicting_columns(documents(spark, texts)), labels)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {n: rng.normal(0, 0.4, w.shape) for n, w in init_weights(5, rng).items()}
    inputs = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(overrides: dict) -> float:
        scores = forward(weights | overrides, inputs, sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in gradients(weights, inputs, sizes, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b a b a",
        "a b",
        "x" * (PASSAGE_CHARS + 1),
    ] * 2
    batched, sizes = extract_passage_features(pa.array(texts))
    unbatched = [extract_passage_features(pa.array([text]))[0] for text in texts]
    assert sizes.tolist() == [1] * 9 + [2, 1, 1, 2]
    assert np.array_equal(batched, np.vstack(unbatched)) and np.isfinite(batched).all()


def test_spam_passage_dominates_attention_even_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    high_quality = [generate_text(rng, num_words) for num_words in (30, 100, 400, 3000)]
    low_quality = [generate_low_quality_text(rng) for _ in range(5)] + [
        generate_text(rng, 1500) + SPAM_TEXT
    ]
    rows = sorted(
        score_quality(documents(spark, high_quality + low_quality), model).collect()
    )
    assert [row.score >= 0.7 for row in rows] == [True] * 4 + [False] * 6
    assert all(sum(row.attention) == pytest.approx(1, abs=1e-5) for row in rows)
    assert sum(rows[-1].attention[-2:]) > 0.5


def test_scores_edge_case_duplicate_and_very_long_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "same"),
        (None, "same"),
        (9, "word " * 600_000),
    ]
    scored = score_quality(
        with_conflicting_columns(table(spark, "documents", rows)), model
    )
    actual = scored.select("doc_id", "score", "row").collect()
    assert len(actual) == len(rows) and all(
        0 <= row[1] <= 1 and row[2] == "extra" for row in actual
    )
    scores = {(row.doc_id, row.score) for row in actual}
    assert len(scores) == len(rows) - 1 and dict(scores)[0] == dict(scores)[1]


def test_single_class_model_predicts_smoothed_mean(spark):
    docs = documents(spark, ["a", "b c", "too long for the sample", None])
    labels = table(
        spark, "labels", [(0, 1), (1, 1), (2, 0), (3, None), (None, 0), (99, 0)]
    )
    model = fit_quality_model(docs, labels, max_characters=10)
    assert bag(score_quality(docs, model).select("score")) == {(0.75,): 4}


def test_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = table(spark, "documents", [(n % 20, f"text {n}") for n in range(60)])
    labels = table(spark, "labels", [(n % 40, int(n < 80)) for n in range(120)])
    sample = sample_labelled_documents(docs, labels, "quality", 5)
    assert tuple(sample.agg(count_distinct("draw"), F.sum("label")).first()) == (5, 5)
