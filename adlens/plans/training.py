"""Model training jobs: single fits, the leaderboard, training all models and
picking the best one.

Every job works on the current rows whose model features and label are
present and finite, split 80/20 by a seeded hash of ``stat_id``. Folds for
cross-validation are contiguous in delivery order over all such rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import MODEL_FEATURES, TARGET, all_finite
from adlens.models import catalog, tuning
from adlens.operators.scoring import regression_metrics
from adlens.operators.sequence import contiguous_folds
from adlens.plans.delivery import current_ad_stats
from adlens.plans.modeling import split_flags

# Boosting runs many short jobs, so models trained side by side fill the cluster better.
MODELS_AT_ONCE = 4
KEEP = ["stat_id", "date", "platform", "device", "placement", *MODEL_FEATURES, TARGET]


def model_rows(rows: DataFrame, features: list[str] = MODEL_FEATURES, label: str = TARGET) -> DataFrame:
    """Rows usable for training, with ``is_test`` and a five-way ``fold``."""
    usable = rows.where(F.col("date").isNotNull() & all_finite([*features, label]))
    usable = usable.select(*[c for c in KEEP if c in usable.columns])
    return split_flags(contiguous_folds(usable, ["date", "stat_id"], 5))


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    return model_rows(current_ad_stats(spark, folder)).persist()


def test_metrics(models: list[catalog.FittedModel], test: DataFrame, label: str = TARGET) -> dict[str, dict]:
    """RMSE, MAE, R², adjusted R² and MAPE of every model on ``test``.

    Each model is scored by a job of its own: the plan of all of them together outgrows the optimizer.
    """
    def metrics(model: catalog.FittedModel) -> dict:
        scored = model.predict(test).select(F.col(label).cast("double").alias("actual"), "prediction")
        row = regression_metrics(scored, len(model.features)).first().asDict()
        del row["rows"]
        return row

    with ThreadPoolExecutor(max_workers=MODELS_AT_ONCE) as pool:
        return dict(zip([m.name for m in models], pool.map(metrics, models)))


@dataclass
class TrainedModel:
    name: str
    status: str
    params: dict
    model: catalog.FittedModel | None


def train_all(rows: DataFrame, names: list[str] | None = None, tune: str | None = "grid",
              tune_models: list[str] | None = None, features: list[str] = MODEL_FEATURES,
              label: str = TARGET) -> list[TrainedModel]:
    """Fit each named model on the training split; a failure is reported as a
    status instead of stopping the others.

    With ``tune`` set, the models in ``tune_models`` (by default the linear
    ones, whose cross-validation costs one moment pass per fold) are tuned by
    five-fold ``grid`` or ``random`` search on the training split and refitted
    on all of it; the others are fitted with their default parameters.
    """
    names = names or catalog.DEFAULT_MODELS
    tune_models = tune_models if tune_models is not None else catalog.LINEAR_MODELS
    train = rows.where(~F.col("is_test"))

    def train_one(name: str) -> TrainedModel:
        try:
            params = {}
            status = "fitted"
            if tune and name in tune_models and name in tuning.GRIDS:
                params, trials = tuning.search(name, train, features, label, method=tune)
                status = f"tuned ({tune}, {len(trials)} candidates)"
            return TrainedModel(name, status, params, catalog.fit(name, train, features, label, params))
        except Exception as exc:  # reported in the status column
            return TrainedModel(name, f"failed: {type(exc).__name__}: {exc}", {}, None)

    with ThreadPoolExecutor(max_workers=MODELS_AT_ONCE) as pool:
        return list(pool.map(train_one, names))


def leaderboard(rows: DataFrame, trained: list[TrainedModel], cv: bool = True,
                features: list[str] = MODEL_FEATURES, label: str = TARGET) -> DataFrame:
    """Test metrics and five-fold cross-validation scores per trained model, best R² first."""
    spark = rows.sparkSession
    ok = [t for t in trained if t.model is not None]
    metrics = test_metrics([t.model for t in ok], rows.where(F.col("is_test")), label) if ok else {}
    with ThreadPoolExecutor(max_workers=MODELS_AT_ONCE) as pool:
        scores = list(pool.map(lambda t: tuning.cv_scores(t.name, rows, features, label, t.params) if cv else {}, ok))
    recs = []
    for t, cvs in zip(ok, scores):
        m = metrics[t.name]
        recs.append((t.name, m["rmse"], m["mae"], m["r2"], m["adjusted_r2"], m["mape"],
                     cvs.get("cv_r2_mean"), cvs.get("cv_r2_std"), cvs.get("cv_rmse_mean")))
    schema = ("model string, rmse double, mae double, r2 double, adjusted_r2 double, mape double, "
              "cv_r2_mean double, cv_r2_std double, cv_rmse_mean double")
    df = spark.createDataFrame(recs, schema)
    return df.orderBy(F.col("r2").desc_nulls_last(), "model")


def best_model(board: DataFrame, metric: str = "r2", ascending: bool = False) -> str:
    """Name of the top model by ``metric``; raises if no model was evaluated."""
    order = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    top = board.where(F.col(metric).isNotNull()).orderBy(order, "model").select("model").first()
    if top is None:
        raise ValueError("no evaluated model to choose from")
    return top["model"]


def _fit_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    rows = _prepared(spark, folder)
    model = catalog.fit(name, rows.where(~F.col("is_test")), MODEL_FEATURES, TARGET)
    m = test_metrics([model], rows.where(F.col("is_test")))[name]
    out = model.importance_frame(spark).withColumns(
        {"test_rmse": F.lit(m["rmse"]).cast("double"), "test_r2": F.lit(m["r2"]).cast("double")})
    out = out.persist()
    out.count()
    rows.unpersist()
    return out


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest of 100 fully grown bagged trees: importances and test accuracy."""
    return _fit_report(spark, folder, "random_forest")


def fit_extra_trees(spark: SparkSession, folder: str) -> DataFrame:
    """100 unbagged randomised trees: importances and test accuracy."""
    return _fit_report(spark, folder, "extra_trees")


def fit_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """100 rounds of depth-3 boosted trees at rate 0.1: importances and test accuracy."""
    return _fit_report(spark, folder, "gradient_boosting")


def fit_boost_colsample(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-6 boosting with row and feature sampling: importances and test accuracy."""
    return _fit_report(spark, folder, "xgboost")


def fit_boost_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """255-bin boosting with up to 31 leaves: importances and test accuracy."""
    return _fit_report(spark, folder, "lightgbm")


def fit_boost_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-6 boosting with target-encoded categories: importances and test accuracy."""
    return _fit_report(spark, folder, "catboost")


def fit_adaboost(spark: SparkSession, folder: str) -> DataFrame:
    """AdaBoost.R2 with 50 depth-3 trees: importances and test accuracy."""
    return _fit_report(spark, folder, "adaboost")


def status_frame(spark: SparkSession, trained: list[TrainedModel]) -> DataFrame:
    recs = [(t.name, t.status, ", ".join(f"{k}={v}" for k, v in sorted(t.params.items()))) for t in trained]
    return spark.createDataFrame(recs, "model string, status string, params string")


def train_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default model list, grid-tuning the linear models; one status row per model."""
    rows = _prepared(spark, folder)
    out = status_frame(spark, train_all(rows)).persist()
    out.count()
    rows.unpersist()
    return out


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Test and cross-validated accuracy of the default models, best R² first."""
    rows = _prepared(spark, folder)
    board = leaderboard(rows, train_all(rows, tune=None)).persist()
    board.count()
    rows.unpersist()
    return board


def best_model_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importances of the default model with the best test R², largest first."""
    rows = _prepared(spark, folder)
    trained = train_all(rows, tune=None)
    board = leaderboard(rows, trained, cv=False)
    name = best_model(board)
    model = next(t.model for t in trained if t.name == name)
    out = model.importance_frame(spark).persist()
    out.count()
    rows.unpersist()
    return out


def tune_random(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net: five-fold scores of 20 seeded draws from its grid, the chosen
    draw refitted on all training rows and scored on the test split."""
    rows = _prepared(spark, folder)
    train = rows.where(~F.col("is_test"))
    best, trials = tuning.search("elasticnet", train, MODEL_FEATURES, TARGET, method="random")
    model = catalog.fit("elasticnet", train, MODEL_FEATURES, TARGET, best)
    test = test_metrics([model], rows.where(F.col("is_test")))["elasticnet"]
    recs = [(float(t["params"]["alpha"]), float(t["params"]["l1_ratio"]), t["cv_mse_mean"], t["cv_r2_mean"],
             t["params"] == best, test["r2"] if t["params"] == best else None) for t in trials]
    out = spark.createDataFrame(recs, "alpha double, l1_ratio double, cv_mse_mean double, cv_r2_mean double, "
                                      "chosen boolean, test_r2 double").persist()
    out.count()
    rows.unpersist()
    return out


def tune_ranges(spark: SparkSession, folder: str, model: str = "gradient_boosting") -> DataFrame:
    """Thirty adaptive trials of a boosting model: parameters, rounds, cross-validated scores, and the choice."""
    rows = _prepared(spark, folder).where(~F.col("is_test"))
    best, trials = tuning.search_ranges(model, rows, MODEL_FEATURES, TARGET)
    recs = [(model, number, t["wave"], ", ".join(f"{k}={v:.4g}" for k, v in t["params"].items()), t["rounds"], t["stopped"],
             t["cv_mse_mean"], t["cv_r2_mean"], t["params"] == best and not t["stopped"]) for number, t in enumerate(trials, 1)]
    return spark.createDataFrame(recs, "model string, trial int, wave int, params string, rounds int, stopped boolean, "
                                       "cv_mse_mean double, cv_r2_mean double, chosen boolean")
