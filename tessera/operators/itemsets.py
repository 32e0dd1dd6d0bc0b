"""Sets of items that often occur together in the same rows."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Runs in Python workers, which need not have this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def frequent_sets(row: np.ndarray, item: np.ndarray, weight: np.ndarray, least: int) -> Iterator[tuple[list[int], int]]:
    """Every set of items whose common rows weigh at least ``least`` together, and that weight.

    ``row`` and ``item`` list which rows hold which items, each pair once.  A set grows by items with
    smaller numbers only, and only within the rows that hold it, so it is found once.
    """
    total = np.bincount(item, weight[row])
    often = (total >= least)[item]
    row, item = row[often], item[often]
    for last in np.unique(item):
        yield [int(last)], int(total[last])
        held = np.zeros(len(weight), bool)
        held[row[item == last]] = True
        smaller = (item < last) & held[row]
        if smaller.any():
            for found, n in frequent_sets(row[smaller], item[smaller], weight, least):
                yield [*found, int(last)], n
