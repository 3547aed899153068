"""Accuracy and performance insights of scored rows.

Operators here take a frame that already carries an ``actual`` and a
``prediction`` column (from any model), so they work the same for a fitted
Spark ML model, a closed-form linear fit or a fixed formula.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import clean


@dataclass(frozen=True)
class LinearPredictor:
    """A linear model ``intercept + sum(coefficients[f] * f)`` as a Spark expression."""

    coefficients: dict[str, float]
    intercept: float = 0.0

    def expr(self, values: dict[str, Column] | None = None) -> Column:
        """The prediction, reading feature ``f`` from ``values[f]`` when given."""
        values = values or {}
        out = F.lit(float(self.intercept))
        for f, c in self.coefficients.items():
            out = out + F.lit(float(c)) * values.get(f, clean(f))
        return out

    @property
    def features(self) -> list[str]:
        return list(self.coefficients)


def residual_columns(scored: DataFrame, key: str = "stat_id", actual: str = "actual",
                     prediction: str = "prediction") -> DataFrame:
    """Residual, absolute residual and ``|residual| / (actual + 1) * 100``."""
    a, p = F.col(actual).cast("double"), F.col(prediction).cast("double")
    res = a - p
    return scored.select(key, a.alias("actual"), p.alias("prediction"), res.alias("residual"),
                         F.abs(res).alias("abs_residual"),
                         (F.try_divide(F.abs(res), a + 1.0) * 100.0).alias("pct_error"))


def regression_metrics(scored: DataFrame, n_features: int, actual: str = "actual",
                       prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE, R², adjusted R², MAPE (over non-zero actuals) and row count, in one pass."""
    a, p = F.col(actual).cast("double"), F.col(prediction).cast("double")
    e = a - p
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(a) * F.count(a)).alias("sst"),
        F.avg(F.when(a != 0, F.abs(e / a) * 100.0)).alias("mape"),
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("sse"), F.when(F.col("sst") != 0, F.col("sst")))
    n = F.col("n").cast("double")
    adj = F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * F.try_divide(n - 1.0, n - float(n_features) - 1.0)
    return agg.withColumn("r2", r2).select(
        F.sqrt("mse").alias("rmse"), F.col("mae"), F.col("r2"), adj.alias("adjusted_r2"),
        F.col("mape"), F.col("n").cast("long").alias("rows"))


def insights_overall(scored: DataFrame, actual: str = "actual", prediction: str = "prediction",
                     cost: str | None = "cost") -> DataFrame:
    """Means of prediction, actual, residual, absolute and percentage error, and total spend."""
    a, p = F.col(actual).cast("double"), F.col(prediction).cast("double")
    res = a - p
    total_cost = F.sum(clean(cost)) if cost and cost in scored.columns else F.lit(None).cast("double")
    return scored.agg(
        F.avg(p).alias("mean_prediction"), F.avg(a).alias("mean_actual"), total_cost.alias("total_cost"),
        F.avg(res).alias("mean_residual"), F.avg(F.abs(res)).alias("mean_abs_error"),
        F.avg(F.try_divide(F.abs(res), a + 1.0) * 100.0).alias("mean_pct_error"))


def insights_by_segment(scored: DataFrame, dimensions: list[str], actual: str = "actual",
                        prediction: str = "prediction", cost: str = "cost", digits: int = 2) -> DataFrame:
    """Totals of actual, predicted and spend plus mean percentage error per
    segment of each dimension, rounded half to even. All dimensions come from
    one scan: rows are stacked per dimension and partially aggregated."""
    a, p = F.col(actual).cast("double"), F.col(prediction).cast("double")
    pct = F.try_divide(F.abs(a - p), a + 1.0) * 100.0
    segs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                     for d in dimensions])
    stacked = scored.select(F.inline(segs), a.alias("_a"), p.alias("_p"), clean(cost).alias("_c"),
                            pct.alias("_e"))
    agg = (stacked.where(F.col("segment").isNotNull()).groupBy("dimension", "segment")
           .agg(F.sum("_a").alias("total_actual"), F.sum("_p").alias("total_predicted"),
                F.coalesce(F.sum("_c"), F.lit(0.0)).alias("total_cost"), F.avg("_e").alias("mean_pct_error")))
    return agg.select("dimension", "segment",
                      *[F.bround(c, digits).alias(c) for c in
                        ["total_actual", "total_predicted", "total_cost", "mean_pct_error"]])


def top_worst_performers(scored: DataFrame, k: int = 10, key: str = "stat_id", actual: str = "actual",
                         prediction: str = "prediction") -> DataFrame:
    """The ``k`` rows with the lowest and the ``k`` with the highest percentage
    error, ties to the smaller key. Each list is a distributed top-k."""
    a, p = F.col(actual).cast("double"), F.col(prediction).cast("double")
    errs = scored.select(key, (F.try_divide(F.abs(a - p), a + 1.0) * 100.0).alias("pct_error")) \
        .where(F.col("pct_error").isNotNull())
    best = errs.orderBy(F.col("pct_error").asc(), F.col(key).asc()).limit(k)
    worst = errs.orderBy(F.col("pct_error").desc(), F.col(key).asc()).limit(k)
    rank_best = best.withColumn("kind", F.lit("top"))
    rank_worst = worst.withColumn("kind", F.lit("worst"))
    from pyspark.sql import Window

    both = rank_best.unionByName(rank_worst)
    w_top = Window.partitionBy("kind").orderBy(
        F.when(F.col("kind") == "top", F.col("pct_error")).otherwise(-F.col("pct_error")), F.col(key))
    return both.select("kind", F.row_number().over(w_top).alias("rank"), key, "pct_error")
