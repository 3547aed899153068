"""Jobs over the delivery sequence: current rows with a date, in (date, stat_id) order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import MEASURES
from adlens.functions.media import calendar_columns, media_metric_columns
from adlens.operators.sequence import (
    POSITION,
    adstock_columns,
    contiguous_folds,
    lag_columns,
    rolling_columns,
    windowed_over_sequence,
)
from adlens.plans.delivery import ENGINEER_FEATURES_SQL, current_ad_stats
from adlens.plans.reference_sql import CURRENT_CLEAN_CTE

ORDER = ["date", "stat_id"]


def _sequence(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    rows = current_ad_stats(spark, folder).where(F.col("date").isNotNull())
    return rows.select("stat_id", "date", *columns)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, clicks and conversions 1, 7 and 14 rows earlier in delivery order."""
    cols, lags = ["cost", "clicks", "conversions"], [1, 7, 14]
    out = windowed_over_sequence(_sequence(spark, folder, cols), ORDER, max(lags), lag_columns(cols, lags))
    return out.select("stat_id", *[f"{c}_lag_{k}" for c in cols for k in lags])


LAG_FEATURES_SQL = CURRENT_CLEAN_CTE + """
SELECT stat_id,
  coalesce(CAST(lag(cost, 1) OVER w AS DOUBLE), 0) AS cost_lag_1,
  coalesce(CAST(lag(cost, 7) OVER w AS DOUBLE), 0) AS cost_lag_7,
  coalesce(CAST(lag(cost, 14) OVER w AS DOUBLE), 0) AS cost_lag_14,
  coalesce(CAST(lag(clicks, 1) OVER w AS DOUBLE), 0) AS clicks_lag_1,
  coalesce(CAST(lag(clicks, 7) OVER w AS DOUBLE), 0) AS clicks_lag_7,
  coalesce(CAST(lag(clicks, 14) OVER w AS DOUBLE), 0) AS clicks_lag_14,
  coalesce(CAST(lag(conversions, 1) OVER w AS DOUBLE), 0) AS conversions_lag_1,
  coalesce(CAST(lag(conversions, 7) OVER w AS DOUBLE), 0) AS conversions_lag_7,
  coalesce(CAST(lag(conversions, 14) OVER w AS DOUBLE), 0) AS conversions_lag_14
FROM curc WHERE date IS NOT NULL
WINDOW w AS (ORDER BY date, stat_id)
"""


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 7, 14 and 30-row means and sample deviations of spend and conversions."""
    cols, windows = ["cost", "conversions"], [7, 14, 30]
    out = windowed_over_sequence(_sequence(spark, folder, cols), ORDER, max(windows) - 1,
                                 rolling_columns(cols, windows))
    names = ([f"{c}_rolling_mean_{n}" for n in windows for c in ["cost"]]
             + [f"cost_rolling_std_{n}" for n in windows]
             + [f"conversions_rolling_mean_{n}" for n in windows]
             + [f"conversions_rolling_std_{n}" for n in windows])
    return out.select("stat_id", *names)


def _rolling_sql() -> str:
    parts = []
    for c in ["cost", "conversions"]:
        for stat in ["mean", "std"]:
            for n in [7, 14, 30]:
                fn = "avg" if stat == "mean" else "stddev_samp"
                parts.append(f"coalesce({fn}({c}) OVER (ORDER BY date, stat_id ROWS BETWEEN {n - 1} PRECEDING "
                             f"AND CURRENT ROW), 0.0) AS {c}_rolling_{stat}_{n}")
    return CURRENT_CLEAN_CTE + "\nSELECT stat_id,\n  " + ",\n  ".join(parts) + "\nFROM curc WHERE date IS NOT NULL\n"


ROLLING_FEATURES_SQL = _rolling_sql()


def adstock(spark: SparkSession, folder: str) -> DataFrame:
    """Carry-over of spend: decayed sums of the current and seven previous rows' cost."""
    decays = [0.5, 0.7, 0.9]
    out = windowed_over_sequence(_sequence(spark, folder, ["cost"]), ORDER, 7,
                                 adstock_columns(["cost"], decays, 7))
    return out.select("stat_id", *[f"cost_adstock_{round(d * 100)}" for d in decays])


def _adstock_sql() -> str:
    parts = []
    for d in [0.5, 0.7, 0.9]:
        terms = ["cost"] + [f"lag(cost, {k}, 0) OVER w * {d ** k!r}" for k in range(1, 8)]
        parts.append(" + ".join(terms) + f" AS cost_adstock_{round(d * 100)}")
    return (CURRENT_CLEAN_CTE + "\nSELECT stat_id,\n  " + ",\n  ".join(parts)
            + "\nFROM curc WHERE date IS NOT NULL\nWINDOW w AS (ORDER BY date, stat_id)\n")


ADSTOCK_SQL = _adstock_sql()


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """All features of every dated row: media ratios, time, lags, rolling statistics and carry-over.

    The rows are put in order once for all features that look back.
    """
    builds = [lag_columns(["cost", "clicks", "conversions"], [1, 7, 14]), rolling_columns(["cost"], [7, 14, 30]),
              rolling_columns(["conversions"], [7, 14, 30]), adstock_columns(["cost"], [0.5, 0.7, 0.9])]
    rows = _sequence(spark, folder, MEASURES)
    placed = windowed_over_sequence(rows, ORDER, 29, lambda w: {k: c for build in builds for k, c in build(w).items()})
    features = media_metric_columns(rows) | calendar_columns("date")
    looking_back = [c for c in placed.columns if c not in (*rows.columns, POSITION)]
    return placed.select("stat_id", *[c.alias(name) for name, c in features.items()], *looking_back)


FEATURE_TABLE_SQL = f"""
SELECT * FROM ({ENGINEER_FEATURES_SQL}) JOIN ({LAG_FEATURES_SQL}) USING (stat_id)
JOIN ({ROLLING_FEATURES_SQL}) USING (stat_id) JOIN ({ADSTOCK_SQL}) USING (stat_id)
"""


def kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Five contiguous, unshuffled cross-validation folds in delivery order."""
    rows = _sequence(spark, folder, [])
    return contiguous_folds(rows, ORDER, 5).select("stat_id", "fold")


KFOLD_ASSIGN_SQL = CURRENT_CLEAN_CTE + """,
p AS (
  SELECT stat_id, row_number() OVER (ORDER BY date, stat_id) - 1 AS pos, count(*) OVER () AS n
  FROM curc WHERE date IS NOT NULL
),
q AS (SELECT stat_id, pos, n // 5 AS q, n % 5 AS r FROM p)
SELECT stat_id,
  CAST(CASE WHEN q = 0 THEN pos
            WHEN pos < r * (q + 1) THEN pos // (q + 1)
            ELSE r + (pos - r * (q + 1)) // q END AS INTEGER) AS fold
FROM q
"""
