"""A tree ensemble that was saved as a table with a row per node, ready to score rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import all_finite
from adlens.session import collect_small


@dataclass
class SavedTrees:
    """Nodes of all trees in one list; a leaf is its own child, so a row that has arrived stays."""

    features: list[str]
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray  # where values up to the threshold go
    high: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    @classmethod
    def read(cls, nodes: DataFrame) -> SavedTrees:
        """Read columns tree, node, feature, threshold and value; the children of node k are 2k and 2k + 1."""
        nodes = collect_small(nodes.select("tree", "node", "feature", "threshold", "value").orderBy("tree", "node"))
        place = {(n["tree"], n["node"]): i for i, n in enumerate(nodes)}
        split = [(n["tree"], 2 * n["node"]) in place for n in nodes]
        features = sorted({n["feature"] for n, s in zip(nodes, split) if s})
        child = [[place[n["tree"], 2 * n["node"] + side] if s else i for i, (n, s) in enumerate(zip(nodes, split))]
                 for side in (0, 1)]
        return cls(features, np.array([features.index(n["feature"]) if s else 0 for n, s in zip(nodes, split)], int),
                   np.array([n["threshold"] for n in nodes], float), np.array(child[0], int), np.array(child[1], int),
                   np.array([n["value"] for n in nodes], float),
                   np.array([i for i, n in enumerate(nodes) if n["node"] == 1], int),
                   max((n["node"].bit_length() for n in nodes), default=0))

    def score(self, values: np.ndarray) -> np.ndarray:
        """The sum of the leaves that each line of ``values`` (in the order of ``features``) reaches."""
        if not self.features:
            return np.full(len(values), self.value[self.roots].sum())
        at = np.tile(self.roots, (len(values), 1))
        line = np.arange(len(values))[:, None]
        for _ in range(self.depth - 1):
            at = np.where(values[line, self.feature[at]] <= self.threshold[at], self.low[at], self.high[at])
        return self.value[at].sum(axis=1)

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with a ``prediction``, null where a feature is missing or infinite."""

        def score(columns: pd.DataFrame) -> pd.Series:
            return pd.Series(self.score(columns.iloc[:, 1:].to_numpy(float)))

        given = F.struct(F.lit(0).alias("n"), *[F.col(f).cast("double").alias(f"x{k}") for k, f in enumerate(self.features)])
        return df.withColumn("prediction", F.when(all_finite(self.features), F.pandas_udf(score, "double")(given)))
