"""Row-level and group-level feature operators over delivery rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.columns import MEASURES, clean, ratio
from adlens.functions.media import (
    add_interactions,
    calendar_columns,
    media_metric_columns,
)


def engineer_features(rows: DataFrame, date_col: str = "date", key: str = "stat_id",
                      smoothing: float = 1.0) -> DataFrame:
    """Smoothed media ratios plus calendar and cyclic time features, per row."""
    cols = media_metric_columns(rows, smoothing)
    if date_col in rows.columns:
        cols.update(calendar_columns(date_col))
    return rows.select(key, *[c.alias(n) for n, c in cols.items()])


def interaction_features(rows: DataFrame, pairs: list[tuple[str, str]], key: str = "stat_id") -> DataFrame:
    """Products of measure pairs, named ``a_x_b``."""
    out = add_interactions(rows.select(key, *{c for p in pairs for c in p if c in rows.columns}), pairs)
    names = [f"{a}_x_{b}" for a, b in pairs if f"{a}_x_{b}" in out.columns]
    return out.select(key, *names)


def campaign_kpis(rows: DataFrame, keys: list[str] | None = None, smoothing: float = 1.0) -> DataFrame:
    """Delivery totals per group and smoothed ratios on those totals.

    Null is a group of its own. Sums skip NULL and NaN and are 0 for a group
    without values. Partial aggregation runs before the shuffle, so a campaign
    holding a large share of rows adds no hot task.
    """
    keys = keys or ["platform", "campaign"]
    sums = {
        "impressions": F.coalesce(F.sum(clean("impressions")).cast("long"), F.lit(0).cast("long")),
        "clicks": F.coalesce(F.sum(clean("clicks")).cast("long"), F.lit(0).cast("long")),
        "cost": F.coalesce(F.sum(clean("cost")), F.lit(0.0)),
        "conversions": F.coalesce(F.sum(clean("conversions")), F.lit(0.0)),
        "revenue": F.coalesce(F.sum(clean("revenue")), F.lit(0.0)),
    }
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *[v.alias(k) for k, v in sums.items()])
    return agg.withColumns({
        "cpc": ratio("cost", "clicks", smoothing),
        "ctr": ratio("clicks", "impressions", smoothing, 100.0),
        "cpa": ratio("cost", "conversions", smoothing),
        "roas": ratio("revenue", "cost", smoothing),
    })


def attach_group_totals(rows: DataFrame, keys: list[str], totals: dict) -> DataFrame:
    """Join per-group aggregates back onto each row, NULL keys matching NULL.

    The aggregate is one row per group; adaptive execution broadcasts it when
    its measured size is small and otherwise splits skewed join partitions.
    A window over the raw rows would instead place a whole group in one task.
    """
    agg = rows.groupBy(*keys).agg(*[v.alias(k) for k, v in totals.items()])
    renamed = agg.select(*[F.col(k).alias(f"_g_{k}") for k in keys], *totals.keys())
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"_g_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond, "left").drop(*[f"_g_{k}" for k in keys])


def share_metrics(rows: DataFrame, group_by: list[str] | None = None, key: str = "stat_id") -> DataFrame:
    """Each row's percentage share of its group's spend, impressions and conversions.

    With no ``group_by`` the shares are of the overall totals. Only the
    conversion share adds 1 to its denominator.
    """
    group_by = group_by or []
    totals = {
        "_sum_cost": F.sum(clean("cost")),
        "_sum_impressions": F.sum(clean("impressions")),
        "_sum_conversions": F.sum(clean("conversions")),
    }
    if group_by:
        joined = attach_group_totals(rows.select(key, *group_by, "cost", "impressions", "conversions"),
                                     group_by, totals)
    else:
        overall = rows.agg(*[v.alias(k) for k, v in totals.items()]).first()
        joined = rows.select(key, "cost", "impressions", "conversions").withColumns(
            {k: F.lit(overall[k]).cast("double") for k in totals})
    return joined.select(
        key, *group_by,
        (F.try_divide(clean("cost"), F.col("_sum_cost")) * 100.0).alias("share_of_spend"),
        (F.try_divide(clean("impressions"), F.col("_sum_impressions")) * 100.0).alias("share_of_impressions"),
        (F.try_divide(clean("conversions"), F.col("_sum_conversions") + 1.0) * 100.0).alias("share_of_conversions"),
    )


def standardize(rows: DataFrame, columns: list[str] | None = None, key: str = "stat_id") -> DataFrame:
    """``(x - mean) / population std`` per column; 0 for a constant column.

    One aggregation pass computes every mean and standard deviation; the
    projection then uses them as literals.
    """
    columns = columns or [c for c in MEASURES if c in rows.columns]
    stats = rows.agg(*[F.avg(clean(c)).alias(f"m_{c}") for c in columns],
                     *[F.stddev_pop(clean(c)).alias(f"s_{c}") for c in columns]).first()
    out = []
    for c in columns:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        x = clean(c)
        if m is None:
            expr = F.lit(None).cast("double")
        elif s is None or s == 0.0:
            expr = F.when(x.isNotNull(), F.lit(0.0))
        else:
            expr = (x - F.lit(m)) / F.lit(s)
        out.append(expr.alias(c))
    return rows.select(key, *out)


def daily_rollup(rows: DataFrame, group: str, measures: list[str], date_col: str = "date") -> DataFrame:
    """Daily sums of ``measures`` per ``group`` value (0 where no value)."""
    return (rows.where(F.col(date_col).isNotNull() & F.col(group).isNotNull())
            .groupBy(group, F.to_date(F.col(date_col)).alias("day"))
            .agg(*[F.coalesce(F.sum(clean(m)), F.lit(0.0)).alias(m) for m in measures]))


def campaign_daily_features(rows: DataFrame, group: str = "campaign", lags: tuple[int, ...] = (1,),
                            windows: tuple[int, ...] = (7,), decays: tuple[float, ...] = (0.5,),
                            max_lag: int = 7, date_col: str = "date") -> DataFrame:
    """Daily spend and conversions per campaign with lag, trailing-mean and
    carry-over features computed within each campaign over the days present.

    The daily rollup is pre-aggregated before the shuffle; a campaign then has
    at most one row per calendar day, so the per-campaign window is bounded by
    the length of the period, not by the campaign's share of the data.
    """
    daily = daily_rollup(rows, group, ["cost", "conversions"], date_col)
    w = Window.partitionBy(group).orderBy("day")
    cols = {}
    for k in lags:
        cols[f"cost_lag_{k}"] = F.coalesce(F.lag("cost", k).over(w), F.lit(0.0))
    for n in windows:
        cols[f"cost_rolling_mean_{n}"] = F.avg("cost").over(w.rowsBetween(-(n - 1), 0))
    for d in decays:
        expr = None
        for lag in range(max_lag + 1):
            term = F.coalesce(F.lag("cost", lag).over(w), F.lit(0.0)) * F.lit(d ** lag)
            expr = term if expr is None else expr + term
        cols[f"cost_adstock_{round(d * 100)}"] = expr
    return daily.withColumns(cols)
