from collections import Counter

import numpy as np
import pytest

from tillhouse.llm.packing import pack, iter_runs, sum_by_key, unpack


@pytest.mark.parametrize("bits", [0, 8, 9, 16, 17, 24, 25, 32, 33, 56, 63])
def test_pack_round_trips_across_bit_widths(bits):
    values = [0, 2**bits - 1, 2**bits // 3]
    assert unpack(pack(np.array(values))).tolist() == values


@pytest.mark.parametrize("scale", [1, 2**58])
def test_sum_by_key_is_correct_with_and_without_key_value_packing(scale):
    keys, values = np.random.default_rng(1).integers(20, size=(2, 500)) * [[scale], [1]]
    expected = Counter()
    for key, value in zip(keys, values):
        expected[key] += value
    assert list(zip(*sum_by_key(keys, values.astype(np.uint8)))) == sorted(
        expected.items()
    )


def test_empty_input_returns_no_runs_or_sums():
    empty = unpack(pack(np.arange(0)))
    assert list(iter_runs(empty)) == []
    assert [len(array) for array in sum_by_key(np.arange(0), empty)] == [0, 0]
