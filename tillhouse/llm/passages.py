"""Split texts into passages and compute a feature vector for each passage."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    hash_words,
    sizes_to_offsets,
    sizes_to_segment_ids,
    splitmix64_mix,
    split_words,
)

PASSAGE_CHARS = 400

(
    _LOWER,
    _UPPER,
    _UNCASED,
    _DIGIT,
    _PAUSE,
    _PUNCTUATION,
    _SYMBOL,
    _OTHER,
    _SPACE,
    _BREAK,
) = range(10)
_CHAR_CLASS_BY_CATEGORY = {
    "Ll": _LOWER,
    "Lu": _UPPER,
    "L": _UNCASED,
    "M": _UNCASED,
    "N": _DIGIT,
    "P": _PUNCTUATION,
    "S": _SYMBOL,
}
_NUM_CHAR_CLASSES = _BREAK + 1
# Inclusive upper bounds of the word length bins. The last bin is unbounded.
_WORD_LENGTH_BINS = np.array([1, 2, 3, 5, 8, 12, 20])
_WORD_BUCKETS = 128

# A feature vector starts with this many statistics, followed by a hashed bag of words.
NUM_STAT_FEATURES = _NUM_CHAR_CLASSES + len(_WORD_LENGTH_BINS) + 1 + 3
NUM_FEATURES = NUM_STAT_FEATURES + _WORD_BUCKETS


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, in order, and each text's passage count.

    Each text is split evenly into passages of at most `PASSAGE_CHARS` code points; an empty text
    has one passage. The features are the character class and word length distributions, the
    fractions of words repeated within the passage and of bigrams repeated within the text, the
    passage length, and a hashed bag of words.
    """
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    counts = np.maximum(1, -(-lengths // PASSAGE_CHARS))
    text_ids = sizes_to_segment_ids(counts)
    ordinals = np.arange(len(text_ids)) - sizes_to_offsets(counts)[text_ids]
    starts = (
        sizes_to_offsets(lengths)[text_ids]
        + lengths[text_ids] * ordinals // counts[text_ids]
    )
    sizes = np.diff(starts, append=lengths.sum())

    def count_bins(ids: np.ndarray, bins: np.ndarray, num_bins: int) -> np.ndarray:
        bin_counts = np.bincount(ids * num_bins + bins, minlength=len(sizes) * num_bins)
        return bin_counts.reshape(-1, num_bins).astype(np.float32)

    char_classes = _classify_characters(texts)
    char_passage_ids = sizes_to_segment_ids(sizes)
    words, word_counts = split_words(texts)
    passage_ids = char_passage_ids[
        _find_word_starts(char_classes, sizes_to_offsets(lengths)[:-1])
    ]
    hashes = hash_words(words)
    bigrams = (
        splitmix64_mix(
            np.roll(hashes, 1) + sizes_to_segment_ids(word_counts).view(np.uint64)
        )
        + hashes
    )
    repeated_bigrams = _flag_duplicates(
        bigrams, ignored=sizes_to_offsets(word_counts)[:-1][word_counts > 0]
    )
    repeated_words = _flag_duplicates(hashes + passage_ids.view(np.uint64))
    length_bins = np.searchsorted(_WORD_LENGTH_BINS, pc.utf8_length(words).to_numpy())
    num_words = np.maximum(count_bins(passage_ids, 0, 1), 1)

    features = [
        count_bins(char_passage_ids, char_classes, _NUM_CHAR_CLASSES)
        / np.maximum(sizes, 1)[:, None],
        count_bins(passage_ids, length_bins, len(_WORD_LENGTH_BINS) + 1) / num_words,
        count_bins(passage_ids[repeated_words], 0, 1) / num_words,
        count_bins(passage_ids[repeated_bigrams], 0, 1) / num_words,
        sizes[:, None] / PASSAGE_CHARS,
        count_bins(passage_ids, (hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS)
        / num_words,
    ]
    # The square root stabilises variance, so rare and common features have similar sampling noise.
    return np.sqrt(np.hstack(features, dtype=np.float32)), counts


def _classify_characters(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.int32
    )
    distinct_codes = np.flatnonzero(np.bincount(code_points, minlength=1))
    class_by_code = np.zeros(distinct_codes.max(initial=0) + 1, np.uint8)
    class_by_code[distinct_codes] = [
        _classify_character(chr(code)) for code in distinct_codes
    ]
    return class_by_code.take(code_points)


def _classify_character(character: str) -> int:
    if character in " \t\n\v\f\r":
        return _BREAK if character == "\n" else _SPACE
    if character in ".,;:":
        return _PAUSE
    category = unicodedata.category(character)
    return _CHAR_CLASS_BY_CATEGORY.get(
        category, _CHAR_CLASS_BY_CATEGORY.get(category[0], _OTHER)
    )


def _find_word_starts(char_classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    is_whitespace = char_classes >= _SPACE
    after_boundary = np.concatenate([[True], is_whitespace])
    after_boundary[text_starts] = True
    return np.flatnonzero(after_boundary[:-1] & ~is_whitespace)


def _flag_duplicates(
    values: np.ndarray, ignored: np.ndarray | None = None
) -> np.ndarray:
    """Flag repeats of earlier values. Entries at `ignored` indices are made unique in place."""
    if ignored is not None:
        values[ignored] = ignored
    return pd.Series(values, copy=False).duplicated().to_numpy()
