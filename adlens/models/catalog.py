"""The regression models the analysis can train, behind one interface.

Linear models are fitted from one distributed moment pass (``linear``),
forests of fully grown trees by ``forest`` and boosted trees by ``boosting``,
of which only the shallow trees reach the driver. Each fitted model scores a frame by adding a ``prediction`` column and
reports its feature importances.

Tree presets follow the usual defaults of the libraries the analysis offers:

* ``random_forest``: 100 bagged, fully grown trees on all features;
* ``extra_trees``: 100 unbagged, fully grown trees with random thresholds;
* ``gradient_boosting``: 100 rounds of depth-3 trees, squared loss, rate 0.1;
* ``xgboost``: 100 rounds, depth 6, rate 0.3, with 80% row and feature sampling
  and a penalty on leaf values;
* ``lightgbm``: boosting with up to 31 leaves of at least 20 rows at any
  depth, rate 0.1;
* ``catboost``: depth-6 boosting, rate 0.1, on the measures plus the
  target-encoded platform, device and placement. A training row's codes come
  from other rows, so they do not tell its own label;
* ``adaboost``: AdaBoost.R2 with 50 depth-3 trees (``adaboost`` module).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.models import boosting, forest, linear
from adlens.operators.encoding import TargetEncoder, TargetEncoderModel

SEED = 42
ENCODING_PARTS = 5  # training rows of one part are coded by the labels of the others
CATEGORY_COLUMNS = ["platform", "device", "placement"]

LINEAR_MODELS = ["linear", "ridge", "lasso", "elasticnet", "huber", "bayesian_ridge"]
FORESTS = ["random_forest", "extra_trees"]
BOOSTED = ["gradient_boosting", "xgboost", "lightgbm", "catboost"]
TREE_MODELS = ["random_forest", "extra_trees", "gradient_boosting", "xgboost", "lightgbm", "catboost", "adaboost"]
ALL_MODELS = LINEAR_MODELS + TREE_MODELS
# The models one analysis trains unless others are requested.
DEFAULT_MODELS = ["linear", "lasso", "ridge", "elasticnet", "random_forest", "gradient_boosting", "xgboost"]

# Default parameters of each model; grids for tuning live in ``tuning``.
DEFAULT_PARAMS: dict[str, dict[str, Any]] = {
    "linear": {},
    "ridge": {"alpha": 1.0},
    "lasso": {"alpha": 1.0},
    "elasticnet": {"alpha": 1.0, "l1_ratio": 0.5},
    "huber": {"epsilon": 1.35, "alpha": 1e-4},
    "bayesian_ridge": {},
    "random_forest": {"n_estimators": 100, "max_depth": None, "min_samples_leaf": 1},
    "extra_trees": {"n_estimators": 100, "max_depth": None, "min_samples_leaf": 1},
    "gradient_boosting": {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.1, "subsample": 1.0},
    "xgboost": {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.3, "subsample": 0.8,
                "colsample": 0.8, "penalty": 1.0},
    "lightgbm": {"n_estimators": 100, "num_leaves": 31, "learning_rate": 0.1, "min_child_samples": 20},
    "catboost": {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.1},
    "adaboost": {"n_estimators": 50, "max_depth": 3, "learning_rate": 1.0},
}


def boosting_settings(name: str, params: dict[str, Any]) -> boosting.Settings:
    """The settings of a boosting model, defaults included."""
    p = {**DEFAULT_PARAMS[name], **params}
    return boosting.Settings(
        rounds=p["n_estimators"], rate=p["learning_rate"], depth=p.get("max_depth"), leaves=p.get("num_leaves"),
        least_rows=p.get("min_child_samples", 1), penalty=p.get("penalty", 0.0), row_share=p.get("subsample", 1.0), feature_share=p.get("colsample", 1.0), seed=SEED)


@dataclass
class FittedModel:
    """A trained model: its name, parameters, input features and how it scores."""

    name: str
    params: dict[str, Any]
    features: list[str]
    scorer: Callable[[DataFrame], DataFrame]
    importance: list[tuple[str, float]]
    artifact: Any = None
    encoder: TargetEncoderModel | None = field(default=None)

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """``df`` with the model's prediction as ``output``."""
        return self.scorer(df).withColumnRenamed("prediction", output) if output != "prediction" \
            else self.scorer(df)

    def save(self, path: str) -> None:
        """Write the model under ``path``, with the encoder of its text columns if it has one."""
        self.artifact.save(f"{path}/model")
        if self.encoder is not None:
            self.encoder.save(f"{path}/encoder")

    def importance_frame(self, spark) -> DataFrame:
        ranked = sorted(self.importance, key=lambda t: -t[1])
        return spark.createDataFrame([(self.name, f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                     "model string, feature string, importance double, rank int")


def _linear_fit(name: str, train: DataFrame, features: list[str], label: str, p: dict) -> linear.LinearFit:
    if name == "linear":
        return linear.fit_ols(train, features, label)
    if name == "ridge":
        return linear.fit_ridge(train, features, label, p["alpha"])
    if name == "lasso":
        return linear.fit_lasso(train, features, label, p["alpha"])
    if name == "elasticnet":
        return linear.fit_elastic_net(train, features, label, p["alpha"], p["l1_ratio"])
    if name == "huber":
        return linear.fit_huber(train, features, label, p["epsilon"], p["alpha"])
    if name == "bayesian_ridge":
        return linear.fit_bayesian_ridge(train, features, label)
    raise ValueError(f"unknown linear model {name!r}")


def fit(name: str, train: DataFrame, features: list[str], label: str,
        params: dict[str, Any] | None = None) -> FittedModel:
    """Fit model ``name`` on ``train`` (rows with finite features and label).

    Raises ``ValueError`` for an unknown model name.
    """
    if name not in DEFAULT_PARAMS:
        raise ValueError(f"unknown model {name!r}; choose from {sorted(DEFAULT_PARAMS)}")
    p = {**DEFAULT_PARAMS[name], **(params or {})}
    if name in LINEAR_MODELS:
        lf = _linear_fit(name, train, features, label, p)
        expr = lf.predictor().expr()
        return FittedModel(name, p, features, lambda df: df.withColumn("prediction", expr),
                           [(f, abs(float(c))) for f, c in zip(features, lf.coef)], lf)
    if name == "adaboost":
        from adlens.models import adaboost
        model = adaboost.fit(train, features, label, p["n_estimators"], p["max_depth"], p["learning_rate"], SEED)
        return FittedModel(name, p, features, model.predict, model.importance(), model)
    if name in FORESTS:
        trees = forest.fit(train, features, label, p["n_estimators"], p["max_depth"], p["min_samples_leaf"],
                           randomised=name == "extra_trees", seed=SEED)
        return FittedModel(name, p, features, trees.predict, trees.importance(), trees)
    encoder, cols = None, list(features)
    if name == "catboost":
        encoder = TargetEncoder(CATEGORY_COLUMNS, label).fit(train)
        train = _encoded_apart(train, label)
        cols += [f"{c}_te" for c in CATEGORY_COLUMNS]
    trees = boosting.bin_rows(train, cols, label).fit([boosting_settings(name, p)])[0]

    def score(df: DataFrame) -> DataFrame:
        return trees.predict(_encoded(encoder, df) if encoder else df).select(*df.columns, "prediction")

    return FittedModel(name, p, cols, score, trees.importance(), trees, encoder)


def _encoded_apart(train: DataFrame, label: str) -> DataFrame:
    """Training rows with the codes that the rows of the other parts give them."""
    part = F.pmod(F.xxhash64("stat_id"), F.lit(ENCODING_PARTS))
    parts = [_encoded(TargetEncoder(CATEGORY_COLUMNS, label).fit(train.where(part != k)), train.where(part == k))
             for k in range(ENCODING_PARTS)]
    return reduce(DataFrame.unionByName, parts)


def _encoded(encoder: TargetEncoderModel, df: DataFrame) -> DataFrame:
    """``df`` with ``{c}_te`` columns holding the smoothed level means."""
    renamed = df.select("*", *[F.col(c).alias(f"{c}_te") for c in encoder.columns])
    return TargetEncoderModel([f"{c}_te" for c in encoder.columns], encoder.stats, encoder.prior).transform(renamed)
