"""Boosted trees: the same ones however they are grown, and accurate enough to notice a fault."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.models import catalog

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def rows(spark):
    """A step, a slope and some noise; categories carry a part of the label."""
    rng = np.random.default_rng(3)
    a, b, c = rng.random(2000) * 10, rng.integers(0, 50, 2000), rng.integers(0, 4, 2000)
    y = 20 * (a > 4) + b + 15 * c + rng.normal(size=2000)
    table = [(k, float(a[k]), int(b[k]), int(c[k]), f"p{c[k]}", "d", "s", k % 5, float(y[k])) for k in range(2000)]
    df = spark.createDataFrame(table, "stat_id long, a double, b long, c long, platform string, device string, placement string, fold int, y double")
    yield df.persist()
    df.unpersist()


@pytest.mark.parametrize("name", ["gradient_boosting", "xgboost", "lightgbm", "catboost"])
def test_held_out_rows_are_predicted_well(rows, name):
    """One model reads the platform as text, the others its number."""
    features = FEATURES if name == "catboost" else [*FEATURES, "c"]
    model = catalog.fit(name, rows.where("fold != 0"), features, "y")
    share = 1 - F.avg((F.col("y") - F.col("prediction")) ** 2) / F.var_pop("y")
    r2 = model.predict(rows.where("fold = 0")).agg(share).first()[0]
    assert r2 > 0.97
