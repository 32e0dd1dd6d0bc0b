"""Hard negatives against a brute-force version.  All rows are made up by the tests."""

import numpy as np
import pytest

from tessera.llm import hard_negatives
from tessera.llm.hard_negatives import NONE, highest, strassen

ROWS = "vec_id long, label int, vector array<long>, score string"


def brute_force(rows, anchors, positives=5, negatives=3):
    held = {i: (mark, v) for i, mark, v in rows if mark is not None and v is not None}
    score = lambda a, b: sum(x * y for x, y in zip(held[a][1], held[b][1]))
    out = set()
    for a in anchors & held.keys():
        same = sorted((-score(a, b), b) for b in held if b != a and held[b][0] == held[a][0])[:positives]
        for top, p in same:
            window = sorted((-score(a, b), b) for b in held if held[b][0] != held[a][0] and -50 * top <= 100 * score(a, b) <= -95 * top)
            out |= {(a, p, i + 1, b, -top, -s) for i, (s, b) in enumerate(window[:negatives])}
    return out


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 130), (100, 64, 257), (70, 40, 33)])
def test_strassen_is_exact(shape):
    n, d, m = shape
    draw = np.random.default_rng(1)
    for limit in (9, 1 << 29):  # the second leaves the exact range of double precision
        a, b = draw.integers(-limit, limit, (n, d)), draw.integers(-limit, limit, (d, m))
        assert (strassen(a, b) == a @ b).all()


def test_highest_takes_the_first_of_equal_entries():
    row, column, score = highest(np.array([[3, 5, 5, 1], [NONE, 2, NONE, NONE]]), 3)
    assert sorted(zip(row, score, column)) == [(0, 3, 0), (0, 5, 1), (0, 5, 2), (1, 2, 1)]


def test_equals_brute_force_in_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    draw = np.random.default_rng(2)
    # Small components give many ties; a third of the rows have label 0.
    rows = [(i, int(max(0, draw.integers(-1, 4))), draw.integers(-3, 4, 9).tolist()) for i in range(260)]
    rows += [(300, None, [1] * 9), (301, 1, None), (302, 2, [2, 2]), (303, 3, []), (304, 77, [1] * 9)]
    table = spark.createDataFrame([(*r, "x") for r in rows], ROWS)
    anchors = {i for i, *_ in rows if i % 5 == 0} | {304}
    got = hard_negatives.hard_negatives(table, table.filter("vec_id % 5 = 0 or vec_id = 304")).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == brute_force(rows, anchors)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    assert hard_negatives.hard_negatives(empty, empty).count() == 0
    rows = [(0, 1, [10, 0]), (1, 1, [10, 0]), (2, 2, [9, 0])]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *rows]], ROWS)
    assert set(map(tuple, hard_negatives.hard_negatives(table, table.filter("vec_id = 0")).collect())) == {(0, 1, 1, 2, 100, 90)}
