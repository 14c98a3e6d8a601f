"""Detect toxic passages as the maximal-scoring segments of a text.

Each word is scored by its log-odds of toxic versus non-toxic text, with a Dirichlet prior (Monroe,
Colaresi and Quinn, 2008). A word without a significant score falls back to its longest stem in the
lexicon, which covers rare inflections. All other words get a slightly negative background score.
A linear scan finds all maximal-scoring segments, an extreme-value distribution gives the surprisal
of each for the length of the text, and the total surprisal is calibrated to a probability.

The distribution and the calibration are fitted on out-of-fold scores, so they generalise to unseen
text. Scoring requires no shuffle.
"""

import math
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    pmod,
    struct,
    when,
    zeroifnull,
)

from tillhouse.llm.attention import sigmoid
from tillhouse.llm.batches import (
    BoundedCache,
    sizes_to_offsets,
    map_text_batches,
    sizes_to_segment_ids,
)
from tillhouse.llm.documents import sample_labelled_documents, with_struct_fields
from tillhouse.llm.segments import ChanceModel, Segment, find_maximal_segments
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.operators.joins import union_all
from tillhouse.operators.lineage import Store, scratch_space

NUM_FOLDS = 5
# Minimum log-odds and likelihood-ratio statistic for a term to be included in the lexicon.
MIN_LOG_ODDS = 2.0
MIN_EVIDENCE = 13.0
# A term is a word or a stem. A stem is a prefix of a longer word, followed by STEM_MARKER.
STEM_LENGTHS = range(3, 8)
STEM_MARKER = "*"

_MAX_CACHED_CHARS = 2_000_000
_WORD_PATTERN = re.compile(r"\w+")
_WHOLE_WORD_PATTERN = re.compile(r"\b\w+")
_PASSAGE_FIELDS = [
    ("start", pa.int32()),
    ("end", pa.int32()),
    ("log_odds", "f8"),
    ("p_value", "f8"),
]
_RESULT_TYPE = pa.struct(
    [("score", pa.float64()), ("passages", pa.list_(pa.struct(_PASSAGE_FIELDS)))]
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of significant words and `stems`, with a `background` score for all other words."""

    log_odds: dict[str, float]
    stems: dict[str, float]
    background: float

    def score(self, word: str) -> float:
        """Return a word's log-odds, falling back to its longest known stem, then the background."""
        if word in self.log_odds:
            return self.log_odds[word]
        return next(
            filter(None, map(self.stems.get, _get_stems(word))), self.background
        )

    def segments(self, text: str) -> list[Segment]:
        """Return the maximal-scoring word segments of a text."""
        word_scores = (
            self._telling_words(_fold_case(text)) if self.log_odds or self.stems else {}
        )
        if not word_scores:
            return []
        return find_maximal_segments(
            map(word_scores.get, _tokenize(text), repeat(self.background))
        )

    def _telling_words(self, folded_text: str) -> dict[str, float]:
        """Find the words with a positive score. Most texts have none and skip tokenization."""
        starts = {last - length + 1 for last, length in self._terms.iter(folded_text)}
        words = {
            match[0]
            for start in starts
            if (match := _WHOLE_WORD_PATTERN.match(folded_text, start))
        }
        return {word: score for word in words if (score := self.score(word)) > 0}

    @cached_property
    def _terms(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (*self.log_odds, *self.stems):
            automaton.add_word(term.rstrip(STEM_MARKER))
        automaton.make_automaton()
        return automaton


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its scores, and a logistic fit on log surprisal."""

    lexicon: Lexicon
    chance: ChanceModel
    intercept: float
    slope: float

    def judge(self, text: str, significance: float) -> tuple[float, list[tuple]]:
        """Return the probability that a text is toxic, and its significant passages."""
        segments = self.lexicon.segments(text)
        if not segments:
            return sigmoid(self.intercept), []
        spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
        surprisals = self.chance.surprise(
            np.array([segment.score for segment in segments]), len(spans)
        )
        passages = [
            (spans[segment.start][0], spans[segment.end - 1][1], segment.score, p_value)
            for segment, p_value in zip(segments, np.exp(-surprisals))
            if p_value <= significance
        ]
        return (
            sigmoid(self.intercept + self.slope * math.log1p(surprisals.sum())),
            passages,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 40_000,
    max_words: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the texts in `docs` and the 0/1 column `label` of `labels`, joined on `doc_id`.

    Samples the full texts of up to `max_documents` ids and removes near-duplicates. The lexicon
    keeps the top `max_words` significant words and stems by document frequency in toxic texts.
    If either class has no examples, the lexicon is empty and every text scores about the mean label.
    """
    with scratch_space(docs.sparkSession) as store:
        sampled_docs = sample_labelled_documents(docs, labels, label, max_documents)
        hashed_docs = sampled_docs.withColumn(
            "family", map_text_batches("text", "long", lambda: _compute_min_hashes)
        )
        deduplicated = hashed_docs.groupBy("family", "label").agg(
            F.min(struct("draw", "text")).alias("first")
        )
        fold = pmod("first.draw", lit(NUM_FOLDS)).alias("fold")
        sample = store(deduplicated.select("label", fold, "first.text"))

        *fold_lexicons, lexicon = _fit_fold_lexicons(sample, max_words, store)
        out_of_fold = union_all(
            sample.filter(col("fold") == fold_id).select(
                "label", _score_segments(fold_lexicon)
            )
            for fold_id, fold_lexicon in enumerate(fold_lexicons)
        )
        scored = out_of_fold.select("label", "found.*").toArrow()

    is_toxic = scored["label"].to_numpy()
    word_counts = scored["words"].to_numpy()
    scores = pc.list_flatten(scored["scores"]).to_numpy()
    doc_indices = sizes_to_segment_ids(
        pc.list_value_length(scored["scores"]).to_numpy()
    )
    null_model = ChanceModel.fit(
        np.sort(scores[is_toxic[doc_indices] == 0]),
        int(word_counts[is_toxic == 0].sum()),
    )
    surprisal = np.bincount(
        doc_indices,
        null_model.surprise(scores, word_counts[doc_indices]),
        minlength=len(is_toxic),
    )
    return ToxicityModel(
        lexicon, null_model, *_fit_platt_scaling(np.log1p(surprisal), is_toxic)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add or replace the columns `score` (probability of label 1) and `passages`.

    `passages` lists every passage with a `p_value` of at most `significance`, with its `log_odds`
    and its `start` and exclusive `end` in code points. Results depend only on the full text, so
    identical texts get identical results. A null or empty text gets no passages and the lowest score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.judge(text, significance) for text in texts.to_pylist()],
            _RESULT_TYPE,
        )

    passage_schema = "struct<start: int, end: int, log_odds: double, p_value: double>"
    prediction = map_text_batches(
        "text", f"score double, passages array<{passage_schema}>", lambda: score_batch
    )
    return with_struct_fields(docs, prediction)


def _fold_case(text: str) -> str:
    # Dotted capital I is the only character that lowercases to two code points, one a non-letter.
    return text.replace("İ", "i").lower()


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(_fold_case(text))


def _get_stems(word: str) -> list[str]:
    """Return the stems of a word, longest first."""
    return [
        word[:length] + STEM_MARKER
        for length in reversed(STEM_LENGTHS)
        if length < len(word)
    ]


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    stem_cache = BoundedCache(_get_stems, _MAX_CACHED_CHARS, weigh=len)
    word_sets = (set(_tokenize(text)) for text in texts.to_pylist())
    terms = [
        list(words.union(*map(stem_cache.__getitem__, words))) for words in word_sets
    ]
    return pa.array(terms, pa.list_(pa.string()))


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    """Return the minimum shingle hash of each text, which near-duplicates usually share."""
    hashes, sizes = build_shingle_sets(texts, 3)
    min_hashes = np.zeros(len(sizes), np.uint64)
    min_hashes[sizes > 0] = np.minimum.reduceat(
        hashes, sizes_to_offsets(sizes[sizes > 0])[:-1]
    )
    return pa.array(min_hashes.view(np.int64))


def _fit_fold_lexicons(
    sample: DataFrame, max_words: int, store: Store
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, then one on all folds. Terms count once per text."""
    terms = map_text_batches(
        "text", "array<string>", lambda: _extract_distinct_terms
    ).alias("terms")
    occurrences = sample.select("label", "fold", terms).withColumn(
        "term", explode("terms")
    )
    count_columns = [
        (f"toxic{held_out}", f"harmless{held_out}") for held_out in range(NUM_FOLDS + 1)
    ]
    count_exprs = [
        count_if((col("label") == label) & (col("fold") != held_out)).alias(name)
        for held_out, names in enumerate(count_columns)
        for label, name in zip((1, 0), names)
    ]
    term_counts = store(occurrences.groupBy("term").agg(*count_exprs))
    sum_exprs = (
        zeroifnull(F.sum(name)).alias(name) for names in count_columns for name in names
    )
    totals = (
        term_counts.filter(~col("term").endswith(STEM_MARKER)).agg(*sum_exprs).first()
    )

    scores = [
        _significant_log_odds(
            col(toxic_col), col(nontoxic_col), totals[toxic_col], totals[nontoxic_col]
        )
        for toxic_col, nontoxic_col in count_columns
    ]
    significant_terms = term_counts.withColumn("scores", array(*scores)).filter(
        array_max("scores") > 0
    )
    rows = (
        significant_terms.orderBy(desc(f"toxic{NUM_FOLDS}"), "term")
        .limit(max_words)
        .collect()
    )

    def build_lexicon(held_out: int) -> Lexicon:
        term_scores = {
            row.term: row.scores[held_out] for row in rows if row.scores[held_out]
        }
        stems = {
            term: score
            for term, score in term_scores.items()
            if term.endswith(STEM_MARKER)
        }
        words = {
            term: score for term, score in term_scores.items() if term not in stems
        }
        # Skip terms covered by a shorter stem in the lexicon, whose count already includes them.
        root_terms = [
            row
            for row in rows
            if row.term in term_scores
            and stems.keys().isdisjoint(_get_stems(row.term.rstrip(STEM_MARKER)))
        ]
        toxic_background, nontoxic_background = (
            1 - sum(row[name] for row in root_terms) / (totals[name] + 1)
            for name in count_columns[held_out]
        )
        return Lexicon(
            words, stems, background=math.log(toxic_background / nontoxic_background)
        )

    return [build_lexicon(held_out) for held_out in range(NUM_FOLDS + 1)]


def _significant_log_odds(
    toxic_count: Column, nontoxic_count: Column, toxic_total: int, nontoxic_total: int
) -> Column:
    """Return a term's log-odds ratio if it is large and significant, otherwise null.

    The Dirichlet prior adds one pseudocount per term, split in proportion to the class totals.
    """
    if not (toxic_total and nontoxic_total):
        return lit(None).cast("double")
    grand_total = toxic_total + nontoxic_total
    term_count = toxic_count + nontoxic_count

    def smoothed_odds(count: Column, total: int) -> Column:
        return (count + total / grand_total) / (total - count + total / grand_total)

    def deviance(count: Column, total: int) -> Column:
        return when(
            count > 0, 2 * count * log(count / term_count * grand_total / total)
        ).otherwise(0)

    log_odds = log(
        smoothed_odds(toxic_count, toxic_total)
        / smoothed_odds(nontoxic_count, nontoxic_total)
    )
    g_statistic = deviance(toxic_count, toxic_total) + deviance(
        nontoxic_count, nontoxic_total
    )
    return when((log_odds >= MIN_LOG_ODDS) & (g_statistic >= MIN_EVIDENCE), log_odds)


def _score_segments(lexicon: Lexicon) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        rows = [
            (
                [segment.score for segment in lexicon.segments(text)],
                len(_tokenize(text)),
            )
            for text in texts.to_pylist()
        ]
        return pa.array(
            rows, pa.struct([("scores", pa.list_(pa.float64())), ("words", "i8")])
        )

    return map_text_batches(
        "text", "scores array<double>, words long", lambda: score_batch
    ).alias("found")


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. Platt's label smoothing keeps them finite."""
    order = np.lexsort((labels, scores))
    design = np.column_stack([np.ones(len(order)), scores[order]])
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels[order], (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    coefficients, ridge = np.zeros(2), 1e-3
    for _ in range(100):
        fitted = sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (fitted * (1 - fitted))[:, None]
        ) + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (targets - fitted) - ridge * coefficients
        )
        coefficients += step / (1 + np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
