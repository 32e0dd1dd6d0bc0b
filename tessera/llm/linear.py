"""Small linear models trained on the driver from a bounded number of feature rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(x: np.ndarray, sign: np.ndarray, loss: str, ridge: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights minimising the mean ``hinge`` (squared) or ``logistic`` loss of ``sign * (x @ w)``.

    Accelerated gradient descent with a fixed step; rows of ``x`` should have length about 1.
    """
    longest = float(np.einsum("ij,ij->i", x, x).max(initial=1e-9))  # no copy of x: it can be large
    curve = {"hinge": 2.0, "logistic": 0.25}[loss] * longest + ridge
    sign = sign.astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        margin = sign * (x @ ahead)
        pull = 2 * np.maximum(0, 1 - margin) if loss == "hinge" else 1 / (1 + np.exp(np.clip(margin, -60, 60)))
        new = ahead + ((pull * sign) @ x / max(len(x), 1) - ridge * ahead) / curve
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


def sample_per_label(docs: DataFrame, label: Column, key: Column, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label (all rows of rarer ones), chosen by a hash of ``key``.

    Adds the column ``_label``; rows without a label are left out.  Only the labels' counts are
    gathered, so the rows are filtered where they are read.
    """
    counts = docs.groupBy(label.alias("label")).count().filter("label is not null").collect()
    if not counts:
        return docs.withColumn("_label", label).limit(0)
    shares = F.create_map(*[F.lit(v) for r in counts for v in (r["label"], per_label / r["count"])])
    unit = F.pmod(F.xxhash64(key, F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    return docs.withColumn("_label", label).filter(unit < shares[F.col("_label")])
