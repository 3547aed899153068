"""Exact Shapley explanations of tree-ensemble predictions.

A feature left out of a coalition is averaged over: at its splits a row goes
both ways, in proportion to the training rows that did. What one leaf adds to
the prediction is then a product with one factor per feature on its path, so
its Shapley values depend only on which of those features lead a row to the
leaf. They are worked out once per leaf for every such pattern; explaining a
row is then a look-up per leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from adlens.functions.columns import all_finite
from adlens.session import collect_small


class Leaf(NamedTuple):
    value: float
    bounds: dict[str, tuple[float, float]]  # per feature on the path: more than, at most
    shares: dict[str, float]  # per feature: share of training rows that its splits let through


def leaves(nodes: Iterable[Row]) -> list[Leaf]:
    """The leaves of all trees; the children of node k are 2k (at most the threshold) and 2k + 1."""
    nodes = {(n["tree"], n["node"]): n for n in nodes}
    todo = [(place, {}, {}) for place in nodes if place[1] == 1]
    found = []
    while todo:
        (tree, k), bounds, shares = todo.pop()
        node = nodes[tree, k]
        if (tree, 2 * k) not in nodes:
            found.append(Leaf(node["value"], bounds, shares))
            continue
        f, at = node["feature"], node["threshold"]
        low, high = bounds.get(f, (-math.inf, math.inf))
        for child, inside in ((2 * k, (low, min(high, at))), (2 * k + 1, (max(low, at), high))):
            share = shares.get(f, 1.0) * nodes[tree, child]["rows"] / node["rows"]
            todo.append(((tree, child), {**bounds, f: inside}, {**shares, f: share}))
    return found


def leaf_contributions(leaf: Leaf) -> np.ndarray:
    """Shapley values of the leaf's features; row p is for rows that feature i leads here if bit i of p is set."""
    shares = list(leaf.shares.values())
    m = len(shares)
    weights = [math.factorial(s) * math.factorial(m - 1 - s) / math.factorial(m) for s in range(m)]
    table = np.zeros((1 << m, m))
    for pattern in range(1 << m):
        leads = [pattern >> i & 1 for i in range(m)]
        for i in range(m):
            by_size = np.ones(1)  # products summed over the coalitions of each size
            for j in range(m):
                if j != i:
                    by_size = np.convolve(by_size, [shares[j], leads[j]])
            table[pattern, i] = leaf.value * (leads[i] - shares[i]) * (by_size @ weights)
    return table


def shap_tree(rows: DataFrame, nodes: DataFrame, key: str = "stat_id") -> DataFrame:
    """One row per (key, feature): its value and contribution, the base value and the prediction.

    ``nodes`` holds the model, a row per node: tree, node, feature, threshold,
    value, rows. The base value plus a row's contributions is its prediction.
    Rows with a missing or infinite feature are left out.
    """
    model = leaves(collect_small(nodes))
    features = sorted({f for leaf in model for f in leaf.bounds})
    base = sum(leaf.value * math.prod(leaf.shares.values()) for leaf in model)
    tables = [(leaf, [features.index(f) for f in leaf.bounds], leaf_contributions(leaf)) for leaf in model if leaf.bounds]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [c.to_numpy() for c in batch.columns[1:]]
            phi = np.zeros((len(batch), len(features)))
            for leaf, places, table in tables:
                pattern = np.zeros(len(batch), int)
                for i, (place, (low, high)) in enumerate(zip(places, leaf.bounds.values())):
                    pattern |= ((values[place] > low) & (values[place] <= high)).astype(int) << i
                phi[:, places] += table[pattern]
            explained = pa.FixedSizeListArray.from_arrays(pa.array(phi.ravel()), len(features)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, explained], names=[*batch.schema.names, "phi"])

    known = rows.where(all_finite(features)).select(key, *[F.col(f).cast("double").alias(f) for f in features])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in known.schema.fields)
    explained = known.mapInArrow(explain, f"{schema}, phi array<double>")
    prediction = F.aggregate("phi", F.lit(float(base)), lambda total, x: total + x)
    each = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.col("phi")[i].alias("phi"))
                     for i, f in enumerate(features)])
    return explained.select(key, F.inline(each), F.lit(float(base)).alias("base_value"), prediction.alias("prediction"))
