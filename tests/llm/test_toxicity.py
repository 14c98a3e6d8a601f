"""Tests for toxicity scoring. All texts and insults are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.segments import ChanceModel, find_maximal_segments
from tillhouse.llm.toxicity import Lexicon, fit_toxicity_model, score_toxicity

INSULTS = ["zork", "Blarg", "snörf", "grunk"]


def generate_toxic_text(rng: random.Random) -> str:
    return " you ".join(rng.sample(INSULTS, 3))


def reference_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    segments = [
        (i, j, sum(scores[i:j]))
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    best = max(
        segments,
        key=lambda segment: (segment[2], segment[0] - segment[1]),
        default=(0, 0, 0),
    )
    if best[2] <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, best[0]),
        best,
        *reference_maximal_segments(scores, best[1], end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    toxic_texts = [
        f"{generate_text(rng, 60)} {generate_toxic_text(rng)} {generate_text(rng, 60)}"
        for _ in range(40)
    ]
    duplicated_text = f"{generate_text(rng, 200)} bystander {generate_toxic_text(rng)}"
    toxic_texts += [f"{duplicated_text} {n}" for n in range(30)]
    texts = (
        toxic_texts + [generate_text(rng, 120) for _ in range(300)] + EDGE_CASE_TEXTS
    )
    labels = table(
        spark, "labels", [(n, 1, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    return fit_toxicity_model(with_conflicting_columns(documents(spark, texts)), labels)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(scores) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_p_values_are_calibrated_for_short_and_long_non_toxic_texts():
    rng = np.random.default_rng(11)

    def sample_segment_scores(num_tokens: int) -> list[float]:
        return [
            segment.score
            for segment in find_maximal_segments(rng.normal(-1, 1, num_tokens).tolist())
        ]

    null_model = ChanceModel.fit(np.array(sample_segment_scores(100_000)), 100_000)
    for num_tokens in (200, 2000):
        max_scores = np.array(
            [max(sample_segment_scores(num_tokens)) for _ in range(300)]
        )
        assert (
            0.03
            < (np.exp(-null_model.surprise(max_scores, num_tokens)) < 0.1).mean()
            < 0.2
        )
    assert np.isfinite(null_model.surprise(np.array([1e-9, 1e9]), 10)).all()


def test_lexicon_learns_insults_without_overfitting_to_near_duplicates(model):
    assert set(model.lexicon.log_odds) == {"you", *map(str.lower, INSULTS)}


def test_word_score_prefers_exact_match_then_longest_stem():
    lexicon = Lexicon({"zorks": 5.0}, {"zor*": 2.0, "zork*": 3.0}, background=-0.1)
    scores = {
        word: lexicon.score(word)
        for word in ("zorks", "zorked", "zork", "zor", "azork")
    }
    assert scores == {
        "zorks": 5.0,
        "zorked": 3.0,
        "zork": 2.0,
        "zor": -0.1,
        "azork": -0.1,
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(["Zor", "k", "s", "é", "ab", "😀", " ", "-"])).map("".join)
)
def test_term_search_matches_per_word_scoring(text):
    lexicon = Lexicon(
        {"zorks": 5.0, "ab": 4.0}, {"zor*": 2.0, "zork*": 3.0}, background=-1.5
    )
    scores = map(lexicon.score, re.findall(r"\w+", text.lower()))
    assert lexicon.segments(text) == find_maximal_segments(scores)


def test_detects_inflections_absent_from_training_data(spark):
    rng = random.Random(18)

    def generate_inflected_text(variant: int) -> str:
        return " ".join(
            f"{generate_text(rng, 20)} grunk{variant}{suffix}" for suffix in "abc"
        )

    texts = [
        *map(generate_inflected_text, range(30)),
        *(generate_text(rng, 60) for _ in range(300)),
    ]
    labels = table(spark, "labels", [(n, 1, int(n < 30)) for n in range(len(texts))])
    model = fit_toxicity_model(documents(spark, texts), labels)
    holdout = documents(spark, [generate_inflected_text(99), generate_text(rng, 60)])
    toxic, non_toxic = sorted(score_toxicity(holdout, model).collect())
    assert toxic.score > 0.9 and non_toxic.score < 0.1 and model.lexicon.background < 0


def test_detects_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(12)
    passages = [generate_toxic_text(rng) for _ in range(3)]
    toxic_text = "İ 😀 " + "".join(
        f"{generate_text(rng, 30_000)} {passage}! " for passage in passages
    )
    rows = sorted(
        score_toxicity(
            documents(spark, [toxic_text, generate_text(rng, 90_000)]), model
        ).collect()
    )
    assert [toxic_text[span.start : span.end] for span in rows[0].passages] == passages
    assert rows[0].score > 0.9 and rows[1].score < 0.1 and rows[1].passages == []


def test_scores_edge_case_and_duplicate_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "ZORK, you grunk blarg")] * 2]
    actual = score_toxicity(
        with_conflicting_columns(table(spark, "documents", rows)), model
    ).collect()
    assert (
        sorted(row.score >= 0.5 for row in actual)
        == [False] * len(EDGE_CASE_TEXTS) + [True] * 2
    )
    assert len({row.score for row in actual}) == 2


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark):
    docs = documents(spark, ["zork zork", "fine", None])
    model = fit_toxicity_model(
        docs, table(spark, "labels", [(0, 1, None), (1, 1, 0), (2, 1, 0)])
    )
    assert [row.score for row in score_toxicity(docs, model).collect()] == [
        pytest.approx(0.25, abs=0.01)
    ] * 3
