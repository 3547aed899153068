"""Model catalog, cross-validation and the training jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.functions.columns import MODEL_FEATURES, TARGET
from adlens.models import adaboost, catalog
from adlens.plans import training
from adlens.plans.delivery import current_ad_stats
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def rows(spark):
    df = training.model_rows(current_ad_stats(spark, data_dir("sf0.001"))).persist()
    yield df
    df.unpersist()


def test_train_all_reports_failures_and_ranks(rows):
    trained = training.train_all(rows, ["linear", "ridge", "no_such_model"], tune="grid")
    status = {t.name: t.status for t in trained}
    assert status["linear"] == "fitted"
    assert status["ridge"].startswith("tuned (grid, 6")
    assert status["no_such_model"].startswith("failed: ValueError")
    board = training.leaderboard(rows, trained, cv=True).collect()
    assert [r["model"] for r in board] == sorted([r["model"] for r in board], key=lambda m: -next(
        x["r2"] for x in board if x["model"] == m))
    assert all(r["cv_r2_mean"] is not None for r in board)
    assert training.best_model(training.leaderboard(rows, trained, cv=False)) == board[0]["model"]


def test_adaboost_weighted_median_matches_brute_force(spark, rows):
    train = rows.where(~F.col("is_test"))
    model = adaboost.fit(train, MODEL_FEATURES, TARGET, n_estimators=6, max_depth=2)
    assert 1 <= len(model.trees) <= 6 and all(w > 0 for w in model.weights)
    got = model._with_tree_predictions(rows).withColumn("m", model.median_expr()).limit(200).collect()
    for r in got:
        preds = np.array([r[f"_ab_p{i}"] for i in range(len(model.trees))])
        w = np.array(model.weights)
        order = np.argsort(preds, kind="stable")
        cdf = np.cumsum(w[order])
        expected = preds[order][np.argmax(cdf >= 0.5 * cdf[-1])]
        assert r["m"] == pytest.approx(expected)


def test_tree_model_scores_every_row(rows):
    train = rows.where(~F.col("is_test"))
    model = catalog.fit("gradient_boosting", train, MODEL_FEATURES, TARGET, {"n_estimators": 5})
    scored = model.predict(rows)
    assert scored.where(F.col("prediction").isNull()).count() == 0
    assert scored.count() == rows.count()
    imp = dict(model.importance)
    assert set(imp) == set(MODEL_FEATURES) and abs(sum(imp.values()) - 1.0) < 1e-9
