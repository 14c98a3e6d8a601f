"""Memory-efficient longest common subsequence (LCS) of two sequences.

Each row of the dynamic programming (DP) table is stored as an integer bit vector (Crochemore et
al., 2001). If the table is still too large, the problem is split recursively (Hirschberg, 1975).
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache

import numpy as np

MAX_TABLE_BITS = 1 << 26
_MASK_CACHE_SIZE = 512


def longest_common_subsequence(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    max_table_bits: int = MAX_TABLE_BITS,
) -> list[int]:
    """Return the ascending indices in `left` of a longest common subsequence with `right`."""
    common = set(left) & set(right)
    original_indices = [i for i, item in enumerate(left) if item in common]
    left, right = [left[i] for i in original_indices], [
        item for item in right if item in common
    ]
    return [original_indices[i] for i in _hirschberg_align(left, right, max_table_bits)]


def _hirschberg_align(left: list, right: list, max_table_bits: int) -> list[int]:
    if left == right:
        return list(range(len(left)))
    if len(left) < 2 or len(left) * len(right) <= max_table_bits:
        return _backtrack_lcs(left, right)
    mid = len(left) // 2
    prefix_lengths = _compute_lcs_lengths(left[:mid], right)
    suffix_lengths = _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    prefix_indices = _hirschberg_align(left[:mid], right[:split], max_table_bits)
    return prefix_indices + [
        mid + i for i in _hirschberg_align(left[mid:], right[split:], max_table_bits)
    ]


def _rows(left: list, right: list) -> Iterator[int]:
    """Yield one DP row per prefix of `left`, starting with the empty prefix.

    Set bits mark the indices in `right` where the LCS length increases.
    """
    indices_by_item = defaultdict(list)
    for i, item in enumerate(right):
        indices_by_item[item].append(i)

    @lru_cache(_MASK_CACHE_SIZE)
    def get_match_mask(item: Hashable) -> int:
        return sum(1 << i for i in indices_by_item[item])

    bit_vector = all_ones = (1 << len(right)) - 1
    yield 0
    for item in left:
        matches = bit_vector & get_match_mask(item)
        bit_vector = ((bit_vector + matches) | (bit_vector - matches)) & all_ones
        yield bit_vector ^ all_ones


def _compute_lcs_lengths(left: list, right: list) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    (last_row,) = deque(_rows(left, right), maxlen=1)
    packed = np.frombuffer(
        (last_row << 1).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.cumsum(np.unpackbits(packed, count=len(right) + 1, bitorder="little"))


def _backtrack_lcs(left: list, right: list) -> list[int]:
    dp_rows = list(_rows(left, right))
    indices, row, column = [], len(left), len(right)
    while row and column:
        if left[row - 1] == right[column - 1]:
            row, column = row - 1, column - 1
            indices.append(row)
        elif dp_rows[row] >> (column - 1) & 1:
            row -= 1
        else:
            column -= 1
    return indices[::-1]
