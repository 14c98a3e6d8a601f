"""Sort large arrays of non-negative integers and serialise them as single binary values."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import zstandard

# Parquet options for large values: no dictionary encoding, and page size checks from the first row.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def pack(numbers: np.ndarray) -> bytes:
    """Split the integers into byte planes and compress them with Zstandard."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    downcast = numbers.astype(_get_unsigned_dtype(width))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T[:width]
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes).ravel(), 1)


def unpack(data: bytes) -> np.ndarray:
    """Decode the output of `pack` into the smallest unsigned dtype that fits."""
    planes = np.frombuffer(zstandard.decompress(memoryview(data)[1:]), np.uint8)
    *lower_planes, top_plane = planes.reshape(data[0], -1)
    numbers = top_plane.astype(_get_unsigned_dtype(data[0]))
    for plane in reversed(lower_planes):
        numbers <<= 8
        numbers |= plane
    return numbers


def iter_runs(numbers: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value in a sorted array with the slice it occupies."""
    for start, end in pairwise([*_find_run_starts(numbers), len(numbers)]):
        yield int(numbers[start]), slice(start, end)


def sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return both arrays sorted by the 64-bit `keys`. May modify `keys` in place."""
    value_bits = int(values.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + value_bits > 63:
        order = keys.argsort()
        return keys[order], values[order].astype(np.int64)
    # Pack each key and value into one integer, since sort is several times faster than argsort.
    keys <<= value_bits
    np.bitwise_or(keys, values, out=keys, dtype=np.int64)
    keys.sort()
    values = keys & ((1 << value_bits) - 1)
    keys >>= value_bits
    return keys, values


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values for each. May modify `keys`."""
    keys, values = sort_by_key(keys, values)
    starts = _find_run_starts(keys)
    return keys[starts], np.add.reduceat(values, starts)


def _find_run_starts(numbers: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(numbers) > 0, numbers[1:] != numbers[:-1]))


def _get_unsigned_dtype(width: int) -> str:
    return f"<u{1 << (width - 1).bit_length()}"
