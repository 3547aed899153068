"""What-if scenarios against changing the rows by hand and scoring all of them again."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.models import catalog
from adlens.models.saved_trees import SavedTrees
from adlens.operators.simulation import simulate

SCENARIOS = "scenario_id long, name string, kind string, condition string, feature string, change double"
FEATURES = ["impressions", "clicks", "cost", "engagements", "reach"]


def predicted(nodes, rows):
    """Predictions of all rows, each tree dividing them node by node."""
    total = np.zeros(len(rows))

    def divide(tree, k, here):
        node = nodes[tree, k]
        if (tree, 2 * k) not in nodes:
            total[here] += node["value"]
            return
        high = rows[node["feature"]].to_numpy(float)[here] > node["threshold"]
        divide(tree, 2 * k, here[~high])
        divide(tree, 2 * k + 1, here[high])

    for tree in {t for t, _ in nodes}:
        divide(tree, 1, np.arange(len(rows)))
    return total


@pytest.mark.parametrize("name,params", [("gradient_boosting", {"n_estimators": 5}), ("random_forest", {"n_estimators": 3}),
                                         ("linear", {})])
def test_any_fitted_model(spark, name, params):
    rng = np.random.default_rng(5)
    table = [(k, float(a), float(b), "x" if k % 3 else None, float(3 * a + 5 * (b > 4))) for k, (a, b) in
             enumerate(rng.integers(0, 9, (300, 2)))]
    rows = spark.createDataFrame(table + [(300, None, 1.0, "x", 1.0), (301, float("nan"), 1.0, "x", 1.0)],
                                 "stat_id long, a double, b double, part string, y double")
    model = catalog.fit(name, rows.where("a >= 0 AND a < 100"), ["a", "b"], "y", params)
    scenarios = spark.createDataFrame(
        [(1, "half", "scale_segment", "part = 'x'", "a", 0.5), (2, "no column", "drop", "nowhere = 1", None, None),
         (3, "fails", "drop", "1 / b > 1", None, None), (4, "no change", "scale_feature", None, "a", None),
         (5, "drop", "drop", "part = 'x'", None, None)], SCENARIOS)
    got = {r["scenario"]: r for r in simulate(rows, scenarios, model.predict, model.features).collect()}
    usable = rows.where("a IS NOT NULL AND NOT isnan(a)")
    halved = usable.withColumn("a", F.when(F.col("part") == "x", F.col("a") / 2).otherwise(F.col("a")))
    for scenario, frame in (("Baseline", usable), ("half", halved), ("drop", usable.where("part IS NULL"))):
        total, count = model.predict(frame).agg(F.sum("prediction"), F.count("*")).first()
        assert (got[scenario]["rows"], got[scenario]["predicted_target"]) == (count, pytest.approx(total))
    for scenario in ("no column", "fails", "no change"):
        assert got[scenario]["rows"] is None and got[scenario]["predicted_target"] is None


def test_trees_of_a_single_leaf(spark):
    nodes = spark.createDataFrame([(1, 1, "none", 0.0, 2.5), (2, 1, "none", 0.0, 1.0)],
                                  "tree int, node int, feature string, threshold double, value double")
    scored = SavedTrees.read(nodes).predict(spark.range(3)).select("prediction").collect()
    assert [r[0] for r in scored] == [3.5] * 3
