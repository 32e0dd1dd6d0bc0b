import math

import numpy as np
from pyspark.sql import functions as F


def test_best_products_in_small_blocks_equal_brute_force(spark):
    from tessera.operators.products import best_products

    rng = np.random.default_rng(4)
    left, right = rng.integers(-2, 3, (23, 3)), rng.integers(-2, 3, (31, 3))  # small numbers, so many ties
    out = {(i, j) for i in range(23) for j in range(31) if i == 0 or (i * j) % 4 == 1}
    rows = lambda m: spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(m)], "id int, features array<float>")
    without = spark.createDataFrame([*out, (999, 1), (1, 999)], "left_id long, right_id long")
    got = best_products(rows(left), rows(right), without, 4, block_size=7).collect()
    want = []
    for i, v in enumerate(left):
        scores = sorted((-int(v @ w), j) for j, w in enumerate(right) if (i, j) not in out)
        want += [(i, j, -s, rank) for rank, (s, j) in enumerate(scores[:4], start=1)]
    assert sorted((r.left_id, r.right_id, r.score, r["rank"]) for r in got) == sorted(want)
    assert best_products(rows(left), rows(right).limit(0), without, 4).count() == 0


def test_highest_entries_of_wide_rows():
    from tessera.operators.products import highest_per_row

    scores = np.random.default_rng(6).integers(0, 40, (9, 1003)).astype(float)
    scores[0], scores[1, 3:], scores[2] = 7, -np.inf, -np.inf
    row, column = highest_per_row(scores, 5)
    want = [(r, c) for r in range(9) for c in np.argsort(-scores[r], kind="stable")[:5] if scores[r, c] > -np.inf]
    assert list(zip(row, column)) == want
