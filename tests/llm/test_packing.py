import numpy as np
import pytest

from tessera.llm.packing import pack, unpack


@pytest.mark.parametrize("values", [[], [5], [-(1 << 62), 3], [0, 0, 255, 256], [1 << 61, (1 << 61) + 1, (1 << 61) + 300]])
def test_packed_numbers_come_back(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


def test_close_numbers_take_a_byte_each_wherever_they_start():
    assert len(pack(np.arange(1000) + (1 << 60))) < 1020
