"""Word shingle sets and their exact intersection sizes."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.batches import (
    iter_bounded_batches,
    hash_words,
    sizes_to_offsets,
    sizes_to_segment_ids,
    splitmix64_mix,
    split_words,
)

_MATRIX_COLUMNS = 4096


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the set sizes.

    A shingle is `shingle_size` consecutive words. A shorter text yields a single shingle, or none
    if it has no words.
    """
    batch_results = [
        _build_shingle_sets(batch, shingle_size)
        for batch in iter_bounded_batches(texts)
    ]
    hashes, sizes = zip(*batch_results or [_build_shingle_sets(texts, shingle_size)])
    return np.concatenate(hashes), np.concatenate(sizes)


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_counts = split_words(texts)
    hashes = hash_words(words)
    text_ids = sizes_to_segment_ids(word_counts)
    remaining = sizes_to_offsets(word_counts)[1:][text_ids] - np.arange(len(text_ids))
    shingles = hashes
    for offset in range(1, shingle_size):
        shingles = np.where(
            remaining > offset,
            splitmix64_mix(shingles) + np.roll(hashes, -offset),
            shingles,
        )
    is_complete = remaining >= np.minimum(word_counts, shingle_size)[text_ids]
    shingles = shingles[is_complete]
    text_ids = text_ids[is_complete]
    is_first = ~pd.Series(shingles + text_ids.view(np.uint64)).duplicated().to_numpy()
    return shingles[is_first], np.bincount(text_ids[is_first], minlength=len(texts))


def count_shared_shingles(
    hashes: np.ndarray, sizes: np.ndarray, left: int
) -> np.ndarray:
    """Return the pairwise intersection sizes between the first `left` sets and the rest."""
    shingle_ids, unique_hashes = pd.factorize(hashes)
    set_ids = sizes_to_segment_ids(sizes)
    on_both_sides = np.ones(len(unique_hashes), bool)
    for side_mask in (set_ids < left, set_ids >= left):
        on_both_sides &= (
            np.bincount(shingle_ids[side_mask], minlength=len(unique_hashes)) > 0
        )
    shared_idx = np.flatnonzero(on_both_sides[shingle_ids])
    shared_idx = shared_idx[np.argsort(shingle_ids[shared_idx])]
    set_ids = set_ids[shared_idx]
    col_idx = np.cumsum(on_both_sides)[shingle_ids[shared_idx]] - 1

    shared_counts = np.zeros((left, len(sizes) - left), np.int64)
    for start in range(0, on_both_sides.sum(), _MATRIX_COLUMNS):
        chunk = slice(*col_idx.searchsorted([start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((len(sizes), col_idx[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], col_idx[chunk] - start] = 1
        shared_counts += (incidence[:left] @ incidence[left:].T).astype(np.int64)
    return shared_counts
