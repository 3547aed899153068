"""Wasted spend: rows whose cost per acquisition sits above a percentile.

The exact threshold comes from histogram refinement (no single-buffer
percentile); the approximate one from ``percentile_approx`` with a rank error
far below one percent. Flagging is a projection with the threshold as a
literal, so neither needs a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import clean, ratio
from adlens.operators.quantiles import exact_quantiles


def _eligible(rows: DataFrame, cost: str, conversions: str) -> DataFrame:
    return rows.where(clean(cost).isNotNull() & clean(conversions).isNotNull()) \
        .withColumn("cpa", ratio(cost, conversions, 1.0))


def spend_threshold(rows: DataFrame, cost: str = "cost", conversions: str = "conversions",
                    percentile: float = 0.75, approximate: bool = False, accuracy: int = 100_000) -> float | None:
    """The ``percentile`` of cost per acquisition over rows with cost and conversions."""
    eligible = _eligible(rows, cost, conversions)
    if approximate:
        return eligible.agg(F.percentile_approx("cpa", percentile, accuracy).alias("t")).first()["t"]
    return exact_quantiles(eligible, "cpa", [percentile])[0]


def wasted_spend(rows: DataFrame, cost: str = "cost", conversions: str = "conversions",
                 percentile: float = 0.75, key: str = "stat_id",
                 keep: tuple[str, ...] = ("platform", "campaign")) -> DataFrame:
    """Rows with cost per acquisition strictly above the threshold; their whole
    cost counts as wasted."""
    t = spend_threshold(rows, cost, conversions, percentile)
    eligible = _eligible(rows, cost, conversions)
    if t is None:
        return eligible.where(F.lit(False)).select(
            key, *keep, clean(cost).alias("wasted_amount"), "cpa", F.lit(None).cast("double").alias("threshold"),
            F.lit(None).cast("double").alias("efficiency_vs_threshold"))
    th = F.lit(float(t))
    return eligible.where(F.col("cpa") > th).select(
        key, *keep, clean(cost).alias("wasted_amount"), "cpa", th.alias("threshold"),
        (F.try_divide(F.col("cpa") - th, th) * 100.0).alias("efficiency_vs_threshold"))


def wasted_spend_summary(rows: DataFrame, cost: str = "cost", conversions: str = "conversions",
                         percentile: float = 0.75, approximate: bool = False) -> DataFrame:
    """Threshold, flagged rows, wasted cost, total cost and wasted share, one row."""
    t = spend_threshold(rows, cost, conversions, percentile, approximate)
    cpa = ratio(cost, conversions, 1.0)
    eligible = clean(cost).isNotNull() & clean(conversions).isNotNull()
    flagged = eligible & (cpa > F.lit(t)) if t is not None else F.lit(False)
    agg = rows.agg(F.count_if(flagged).cast("long").alias("wasted_rows"),
                   F.coalesce(F.sum(F.when(flagged, clean(cost))), F.lit(0.0)).alias("wasted_cost"),
                   F.coalesce(F.sum(clean(cost)), F.lit(0.0)).alias("total_cost"))
    return agg.select(F.lit(t).cast("double").alias("threshold"), "wasted_rows", "wasted_cost", "total_cost",
                      (F.try_divide(F.col("wasted_cost"), F.col("total_cost")) * 100.0).alias("wasted_pct"))
