"""Sufficient statistics of a linear model, computed in one distributed pass.

A least-squares family fit (ordinary, ridge, lasso, elastic net, Bayesian
ridge) and variance-inflation factors only need the row count, the means and
the cross-product matrices of the features and label. Each task adds up its
rows, and the p x p totals are all that reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import all_finite


@dataclass
class Moments:
    """``n``, means and centred co-moment matrix ``S`` (sum of products of
    deviations) over ``names``; ``raw`` holds the uncentred sums of products."""

    names: list[str]
    n: int
    mean: np.ndarray
    S: np.ndarray
    raw: np.ndarray

    def index(self, name: str) -> int:
        return self.names.index(name)

    def sub(self, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        idx = [self.index(c) for c in names]
        return self.S[np.ix_(idx, idx)], self.mean[idx]


def product_sums(df: DataFrame, names: list[str], group: str | None = None) -> tuple[np.ndarray, dict]:
    """Count ``n``, sums ``s`` and sums of products ``q`` of ``names``, per value of ``group`` (or of 0).

    The columns are first shifted by their overall means, which are returned too, so that sums of
    several groups can be combined without loss. Only rows where all columns are finite count. Each
    task multiplies its own rows; an expression per pair of columns would outgrow generated code.
    """
    p = len(names)
    kind = df.schema[group].dataType.simpleString() if group else "int"
    rows = df.where(all_finite(names)).select((F.col(group) if group else F.lit(0)).alias("part"),
                                              *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(names)])
    means = rows.agg(*[F.avg(f"x{i}") for i in range(p)]).first()
    shift = np.array([m or 0.0 for m in means])

    def multiply(frames):
        totals: dict = {}
        for frame in frames:
            for part, found in frame.groupby("part", dropna=False):
                x = np.column_stack([np.ones(len(found)), found.iloc[:, 1:].to_numpy() - shift])
                totals[part] = totals.get(part, 0.0) + x.T @ x
        for part, products in totals.items():
            yield pd.DataFrame({"part": part, "cell": np.arange(products.size), "total": products.ravel()})

    cells = rows.mapInPandas(multiply, f"part {kind}, cell int, total double").groupBy("part", "cell").agg(F.sum("total").alias("total"))
    groups = {}
    for row in cells.collect():  # one row per group and pair of columns
        groups.setdefault(row["part"], np.zeros((p + 1) ** 2))[row["cell"]] = row["total"]
    square = {part: products.reshape(p + 1, p + 1) for part, products in groups.items()}
    return shift, {part: {"n": int(round(m[0, 0])), "s": m[0, 1:], "q": m[1:, 1:]} for part, m in square.items()}


def moments(df: DataFrame, names: list[str]) -> Moments:
    """Row count, means, centred co-moments and raw sums of products over the rows where ``names`` are all finite."""
    p = len(names)
    shift, groups = product_sums(df, names)
    n, s, q = (groups[0][k] for k in ("n", "s", "q")) if groups else (0, np.zeros(p), np.zeros((p, p)))
    crossed = np.outer(shift, s)
    return Moments(list(names), n, shift + s / max(n, 1), q - np.outer(s, s) / max(n, 1),
                   q + crossed + crossed.T + n * np.outer(shift, shift))
