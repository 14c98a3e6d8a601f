"""Helpers for vectorised processing of whole texts in size-bounded Arrow batches."""

from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

BATCH_BYTES = 1 << 21
# Per-row overhead added to the text size, so that batches of short texts are also bounded.
_ROW_BYTES = 256

BatchFunction = Callable[[pa.Array], pa.Array]


class BoundedCache(dict):
    """Memoisation cache that is cleared once the total weight of its keys reaches `capacity`."""

    def __init__(
        self, compute: Callable, capacity: int, weigh: Callable = lambda key: 1
    ):
        self._compute = compute
        self._capacity = capacity
        self._weigh = weigh
        self._room = capacity

    def __missing__(self, key: Hashable):
        if self._room <= 0:
            self.clear()
            self._room = self._capacity
        self._room -= self._weigh(key)
        value = self[key] = self._compute(key)
        return value


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def map_text_batches(
    column: str,
    return_type: str,
    make_batch_fn: Callable[[], BatchFunction],
    size: int = BATCH_BYTES,
) -> Column:
    """Map each text to a `return_type` value in an Arrow UDF, calling `make_batch_fn` per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            yield from map(batch_fn, iter_bounded_batches(batch, size))

    # Mark as nondeterministic so the optimizer does not inline the UDF into every filter on it.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def iter_bounded_batches(
    texts: pa.Array, size: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of `texts`, each exceeding `size` bytes by at most its last text."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    batch_ids = (np.cumsum(row_sizes) - row_sizes) // size
    for start, end in pairwise(
        np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
    ):
        yield texts.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts, returning the flattened words in order and the word count per text.

    Texts are split on ASCII whitespace, and only A-Z is lowercased.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    return words.filter(is_nonempty), np.bincount(text_indices, minlength=len(texts))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[encoded.indices.to_numpy()]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
