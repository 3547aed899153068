"""Shapley values of trees against their definition: the mean over all orders of the features."""

from itertools import permutations

import pytest

from adlens.operators.explain_trees import shap_tree

# Two small trees and a constant, made up for the test; the first splits on x twice.
NODES = [
    (0, 1, "none", 0.0, 10.0, 100),
    (1, 1, "x", 5.0, 0.0, 100), (1, 2, "y", 2.0, 0.0, 60), (1, 3, "z", 1.0, 0.0, 40),
    (1, 4, "x", 1.0, 0.0, 20), (1, 5, "none", 0.0, 4.0, 40), (1, 6, "none", 0.0, -3.0, 10), (1, 7, "none", 0.0, 7.0, 30),
    (1, 8, "none", 0.0, 1.5, 5), (1, 9, "none", 0.0, -2.0, 15),
    (2, 1, "y", 0.0, 0.0, 100), (2, 2, "none", 0.0, 1.0, 30), (2, 3, "none", 0.0, -1.0, 70),
]
ROWS = [(1, 0.0, 1.0, 0.0), (2, 5.0, 2.0, 1.0), (3, 6.0, -1.0, 2.0), (4, 3.0, 9.0, 1.0), (4, 3.0, 9.0, 1.0), (5, None, 1.0, 1.0)]


def expected_value(known, tree, k=1):
    """What a tree predicts if only some features are known."""
    nodes = {n[1]: n for n in NODES if n[0] == tree}
    _, _, feature, threshold, value, rows = nodes[k]
    if feature == "none":
        return value
    if feature in known:
        return expected_value(known, tree, 2 * k + (known[feature] > threshold))
    return sum(nodes[c][5] / rows * expected_value(known, tree, c) for c in (2 * k, 2 * k + 1))


def model(known):
    return sum(expected_value(known, tree) for tree in (0, 1, 2))


def test_contributions_are_shapley_values(spark):
    nodes = spark.createDataFrame(NODES, "tree int, node long, feature string, threshold double, value double, rows long")
    rows = spark.createDataFrame(ROWS, "stat_id long, x double, y double, z double")
    got = shap_tree(rows, nodes).collect()
    assert len(got) == 3 * 5  # the row without x is left out, the repeated one explained twice
    phi = {(r["stat_id"], r["feature"]): r for r in got}
    for stat_id, *values in ROWS[:4]:
        row = dict(zip("xyz", values))
        total = dict.fromkeys("xyz", 0.0)
        for order in permutations("xyz"):
            known = {}
            for f in order:
                before = model(known)
                known[f] = row[f]
                total[f] += (model(known) - before) / 6
        for f in "xyz":
            assert phi[stat_id, f]["phi"] == pytest.approx(total[f])
            assert phi[stat_id, f]["base_value"] == pytest.approx(model({}))
            assert phi[stat_id, f]["prediction"] == pytest.approx(model(row))
