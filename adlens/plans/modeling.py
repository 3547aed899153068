"""Modelling jobs: preprocessing, linear fits, scoring, folds and tuning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import DIMENSIONS, MEASURES, MODEL_FEATURES, TARGET, all_finite, clean
from adlens.models import linear
from adlens.operators import cleaning, selection
from adlens.operators.encoding import LabelEncoder, LabelEncoderModel
from adlens.operators.sequence import contiguous_folds
from adlens.plans.delivery import current_ad_stats
from adlens.plans.reference_sql import CURRENT_CLEAN_CTE


def preprocess_frame(raw: DataFrame, target: str = TARGET, null_threshold: float = 0.5
                     ) -> tuple[DataFrame, LabelEncoderModel]:
    """Clean the table, then code each kept categorical column by its sorted
    levels. Returns the coded rows and the fitted encoder, which codes new rows
    with the same level order. Raises ``ValueError`` without the target."""
    if target not in raw.columns:
        raise ValueError(f"target column {target!r} is missing")
    cleaned = cleaning.clean_table(raw, null_threshold=null_threshold)
    if target not in cleaned.columns:
        raise ValueError(f"target column {target!r} was dropped as too sparse")
    dims = [c for c in DIMENSIONS if c in cleaned.columns]
    model = LabelEncoder(dims, null_text=None).fit(cleaned)
    return model.transform(cleaned), model



def _training(spark: SparkSession, folder: str) -> DataFrame:
    return linear.training_rows(current_ad_stats(spark, folder), MODEL_FEATURES, TARGET)


def fit_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of conversions on the delivery measures."""
    return linear.fit_ols(_training(spark, folder), MODEL_FEATURES, TARGET).to_frame(spark)


def fit_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge coefficients (penalty 1 on the summed squared error)."""
    return linear.fit_ridge(_training(spark, folder), MODEL_FEATURES, TARGET, 1.0).to_frame(spark)


def fit_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """Lasso coefficients (strength 1 on the mean squared error / 2)."""
    return linear.fit_lasso(_training(spark, folder), MODEL_FEATURES, TARGET, 1.0).to_frame(spark)


def fit_elasticnet(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net coefficients, strength 1 and equal L1/L2 mix."""
    return linear.fit_elastic_net(_training(spark, folder), MODEL_FEATURES, TARGET, 1.0, 0.5).to_frame(spark)


def fit_huber(spark: SparkSession, folder: str) -> DataFrame:
    """Huber-loss coefficients (threshold 1.35, L2 penalty 1e-4) and the fitted scale."""
    return linear.fit_huber(_training(spark, folder), MODEL_FEATURES, TARGET).to_frame(spark)


def fit_bayesian_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Bayesian ridge coefficients with the evidence-maximising precisions."""
    return linear.fit_bayesian_ridge(_training(spark, folder), MODEL_FEATURES, TARGET).to_frame(spark)


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Score every current row with the least-squares model of conversions."""
    rows = current_ad_stats(spark, folder)
    fit = linear.fit_ols(linear.training_rows(rows, MODEL_FEATURES, TARGET), MODEL_FEATURES, TARGET)
    return linear.score(rows, fit)


def _cv_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = current_ad_stats(spark, folder).where(F.col("date").isNotNull())
    rows = rows.where(all_finite([*MODEL_FEATURES, TARGET])).select("stat_id", "date", *MODEL_FEATURES, TARGET)
    return contiguous_folds(rows, ["date", "stat_id"], 5).persist()


def cross_validated_errors(folded: DataFrame, alphas: list[float], features: list[str] = MODEL_FEATURES,
                           label: str = TARGET, fold_col: str = "fold") -> dict:
    """Held-out SSE, SST and size per (alpha, fold) for ridge fits (alpha 0 is
    least squares). Two passes: per-fold moments, then every fold's model
    scored on its held-out rows in one aggregation."""
    names = [*features, label]
    shift, per = linear.fold_moments(folded, names, fold_col)
    folds = sorted(per)
    models = {}
    for a in alphas:
        for k in folds:
            m = linear.training_moments(names, shift, per, k)
            models[(a, k)] = linear.ols_from_moments(m, features, label, a)
    y = clean(label)
    fc = F.col(fold_col)
    aggs = []
    for (a, k), fit in models.items():
        aggs.append(F.sum(F.when(fc == k, (y - fit.predictor().expr()) ** 2)).alias(f"sse_{alphas.index(a)}_{k}"))
    for k in folds:
        aggs.append((F.var_pop(F.when(fc == k, y)) * F.count(F.when(fc == k, y))).alias(f"sst_{k}"))
        aggs.append(F.count(F.when(fc == k, y)).alias(f"n_{k}"))
    row = folded.agg(*aggs).first()
    return {"folds": folds, "row": row, "models": models}


def cv_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold R² mean and population spread and mean RMSE of least squares."""
    folded = _cv_rows(spark, folder)
    res = cross_validated_errors(folded, [0.0])
    row, folds = res["row"], res["folds"]
    r2 = [1.0 - row[f"sse_0_{k}"] / row[f"sst_{k}"] if row[f"sst_{k}"] else None for k in folds]
    rmse = [float(np.sqrt(row[f"sse_0_{k}"] / row[f"n_{k}"])) for k in folds]
    valid = [x for x in r2 if x is not None]
    folded.unpersist()
    return spark.createDataFrame([(float(np.mean(valid)) if valid else None,
                                   float(np.std(valid)) if valid else None, float(np.mean(rmse)))],
                                 "cv_r2_mean double, cv_r2_std double, cv_rmse_mean double")


RIDGE_GRID = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]


def tune_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge penalty chosen from a fixed grid by the lowest mean five-fold held-out MSE."""
    folded = _cv_rows(spark, folder)
    res = cross_validated_errors(folded, RIDGE_GRID)
    row, folds = res["row"], res["folds"]
    scores = [float(np.mean([row[f"sse_{i}_{k}"] / row[f"n_{k}"] for k in folds])) for i in range(len(RIDGE_GRID))]
    best = min(range(len(scores)), key=lambda i: scores[i])
    folded.unpersist()
    return spark.createDataFrame([(a, s, i == best) for i, (a, s) in enumerate(zip(RIDGE_GRID, scores))],
                                 "alpha double, mean_mse double, chosen boolean")


CORRELATION_MEASURES = MEASURES
PRUNE_CANDIDATES = ["impressions", "clicks", "cost", "video_views", "engagements", "reach", "revenue"]


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute pairwise-complete Pearson correlations of the measures of current rows."""
    return selection.correlation_matrix(current_ad_stats(spark, folder), CORRELATION_MEASURES)


def _corr_pairs_sql(columns: list[str]) -> str:
    parts = []
    for a in columns:
        for b in columns:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({a}, {b}) >= 2 AND "
                f"regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN least(1.0, abs(regr_sxy({a}, {b})) / "
                f"sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))) END AS abs_corr FROM curc")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = CURRENT_CLEAN_CTE + "\n" + _corr_pairs_sql(CORRELATION_MEASURES)


def prune_correlated(spark: SparkSession, folder: str) -> DataFrame:
    """Measures dropped for correlating above 0.95 with an earlier measure (target kept)."""
    return selection.prune_correlated(current_ad_stats(spark, folder), PRUNE_CANDIDATES, 0.95)


PRUNE_CORRELATED_SQL = CURRENT_CLEAN_CTE + ",\nc AS (\n" + _corr_pairs_sql(PRUNE_CANDIDATES) + "\n),\n" + \
    "pos AS (SELECT * FROM (VALUES " + ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(PRUNE_CANDIDATES)) + \
    ") AS t(feature, position))\n" + """SELECT p.feature, CAST(p.position AS INTEGER) AS position,
  coalesce((SELECT bool_or(c.abs_corr > 0.95) FROM c JOIN pos q ON q.feature = c.col_a
            WHERE c.col_b = p.feature AND q.position < p.position), false) AS dropped
FROM pos p
"""


def vif(spark: SparkSession, folder: str) -> DataFrame:
    """Variance inflation factor of each model feature with a flag above 5."""
    return selection.vif_table(current_ad_stats(spark, folder), MODEL_FEATURES, 5.0)


def prune_vif(spark: SparkSession, folder: str) -> DataFrame:
    """Features dropped one per round while the largest VIF exceeds 5."""
    return selection.prune_vif(current_ad_stats(spark, folder), MODEL_FEATURES, 5.0)


def split_flags(rows: DataFrame, key: str = "stat_id", seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """``is_test`` from a seeded hash of the key alone: stable under any
    partitioning, order or rerun."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return rows.withColumn("is_test", bucket < F.lit(int(round(test_share * 1_000_000))))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the current rows."""
    return split_flags(current_ad_stats(spark, folder).select("stat_id")).select("stat_id", "is_test")


def seeded_sample(rows: DataFrame, n: int, key: str = "stat_id", seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows with the smallest seeded hash of the key:
    every row can be drawn and the draw does not depend on partitioning."""
    return rows.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key)).limit(n)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded sample of 100 current rows, a background set for explanations."""
    return seeded_sample(current_ad_stats(spark, folder), 100).select("stat_id")
