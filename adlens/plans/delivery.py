"""Jobs over current delivery rows: features, KPIs, shares and scaling.

Each job takes a Spark session and the folder holding the tables, reads what
it needs and returns a DataFrame. The ``*_SQL`` constants state the same
result as DuckDB SQL over views named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.completeness import report_completeness as _report_completeness
from adlens.operators.current import current_rows
from adlens.operators.features import (
    campaign_daily_features as _campaign_daily_features,
    campaign_kpis as _campaign_kpis,
    engineer_features as _engineer_features,
    interaction_features as _interaction_features,
    share_metrics as _share_metrics,
    standardize as _standardize,
)
from adlens.plans.reference_sql import CURRENT_CLEAN_CTE
from adlens.sources.tables import read_ad_stats


def current_ad_stats(spark: SparkSession, folder: str) -> DataFrame:
    return current_rows(read_ad_stats(spark, folder))


def engineer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed media ratios and calendar/cyclic features of every current row."""
    return _engineer_features(current_ad_stats(spark, folder))


ENGINEER_FEATURES_SQL = CURRENT_CLEAN_CTE + """
SELECT stat_id,
  CASE WHEN clicks + 1 = 0 THEN NULL ELSE cost / (clicks + 1) END AS cpc,
  CASE WHEN impressions + 1 = 0 THEN NULL ELSE cost / (impressions + 1) * 1000 END AS cpm,
  CASE WHEN impressions + 1 = 0 THEN NULL ELSE clicks / (impressions + 1) * 100 END AS ctr,
  CASE WHEN clicks + 1 = 0 THEN NULL ELSE conversions / (clicks + 1) * 100 END AS cvr,
  CASE WHEN conversions + 1 = 0 THEN NULL ELSE cost / (conversions + 1) END AS cpa,
  CASE WHEN cost + 1 = 0 THEN NULL ELSE revenue / (cost + 1) END AS roas,
  CASE WHEN impressions + 1 = 0 THEN NULL ELSE video_views / (impressions + 1) * 100 END AS video_completion_rate,
  CASE WHEN impressions + 1 = 0 THEN NULL ELSE engagements / (impressions + 1) * 100 END AS engagement_rate,
  CASE WHEN reach + 1 = 0 THEN NULL ELSE impressions / (reach + 1) END AS frequency,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN date IS NULL THEN NULL WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(month(date) AS INTEGER) AS month,
  CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(weekofyear(date) AS INTEGER) AS week_of_year,
  CAST(dayofmonth(date) AS INTEGER) AS day_of_month,
  sin(2 * pi() * month(date) / 12) AS month_sin,
  cos(2 * pi() * month(date) / 12) AS month_cos,
  sin(2 * pi() * (isodow(date) - 1) / 7) AS day_sin,
  cos(2 * pi() * (isodow(date) - 1) / 7) AS day_cos
FROM curc
"""


def campaign_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform and campaign: delivery totals and smoothed ratios on the totals."""
    return _campaign_kpis(current_ad_stats(spark, folder), ["platform", "campaign"])


CAMPAIGN_KPIS_SQL = CURRENT_CLEAN_CTE + """,
g AS (
  SELECT platform, campaign, count(*) AS rows,
         CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
         CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         coalesce(sum(cost), 0.0) AS cost,
         coalesce(sum(conversions), 0.0) AS conversions,
         coalesce(sum(revenue), 0.0) AS revenue
  FROM curc GROUP BY platform, campaign
)
SELECT *,
  CASE WHEN clicks + 1 = 0 THEN NULL ELSE cost / (clicks + 1) END AS cpc,
  CASE WHEN impressions + 1 = 0 THEN NULL ELSE clicks / (impressions + 1) * 100 END AS ctr,
  CASE WHEN conversions + 1 = 0 THEN NULL ELSE cost / (conversions + 1) END AS cpa,
  CASE WHEN cost + 1 = 0 THEN NULL ELSE revenue / (cost + 1) END AS roas
FROM g
"""


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Products of (clicks, engagements) and (cost, clicks) per current row."""
    return _interaction_features(current_ad_stats(spark, folder), [("clicks", "engagements"), ("cost", "clicks")])


INTERACTION_FEATURES_SQL = CURRENT_CLEAN_CTE + """
SELECT stat_id,
  CAST(clicks AS DOUBLE) * CAST(engagements AS DOUBLE) AS clicks_x_engagements,
  cost * CAST(clicks AS DOUBLE) AS cost_x_clicks
FROM curc
"""


def share_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each current row's percentage share of its platform's spend, impressions and conversions."""
    return _share_metrics(current_ad_stats(spark, folder), ["platform"])


SHARE_METRICS_SQL = CURRENT_CLEAN_CTE + """,
t AS (
  SELECT platform, sum(cost) AS sc, sum(impressions) AS si, sum(conversions) AS sv
  FROM curc GROUP BY platform
)
SELECT c.stat_id, c.platform,
  CASE WHEN t.sc = 0 THEN NULL ELSE c.cost / t.sc * 100 END AS share_of_spend,
  CASE WHEN t.si = 0 THEN NULL ELSE c.impressions / t.si * 100 END AS share_of_impressions,
  CASE WHEN t.sv + 1 = 0 THEN NULL ELSE c.conversions / (t.sv + 1) * 100 END AS share_of_conversions
FROM curc c JOIN t ON c.platform IS NOT DISTINCT FROM t.platform
"""


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Every measure of the current rows scaled to zero mean and unit population std."""
    return _standardize(current_ad_stats(spark, folder))


STANDARDIZE_SQL = CURRENT_CLEAN_CTE + """,
s AS (
  SELECT avg(impressions) mi, stddev_pop(impressions) si, avg(clicks) mc, stddev_pop(clicks) sc,
         avg(cost) mco, stddev_pop(cost) sco, avg(video_views) mv, stddev_pop(video_views) sv,
         avg(engagements) me, stddev_pop(engagements) se, avg(reach) mr, stddev_pop(reach) sr,
         avg(conversions) mcv, stddev_pop(conversions) scv, avg(revenue) mre, stddev_pop(revenue) sre
  FROM curc
)
SELECT stat_id,
  CASE WHEN si = 0 THEN 0 * impressions ELSE (impressions - mi) / si END AS impressions,
  CASE WHEN sc = 0 THEN 0 * clicks ELSE (clicks - mc) / sc END AS clicks,
  CASE WHEN sco = 0 THEN 0 * cost ELSE (cost - mco) / sco END AS cost,
  CASE WHEN sv = 0 THEN 0 * video_views ELSE (video_views - mv) / sv END AS video_views,
  CASE WHEN se = 0 THEN 0 * engagements ELSE (engagements - me) / se END AS engagements,
  CASE WHEN sr = 0 THEN 0 * reach ELSE (reach - mr) / sr END AS reach,
  CASE WHEN scv = 0 THEN 0 * conversions ELSE (conversions - mcv) / scv END AS conversions,
  CASE WHEN sre = 0 THEN 0 * revenue ELSE (revenue - mre) / sre END AS revenue
FROM curc, s
"""


def campaign_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spend and conversions per campaign with lag-1, 7-day trailing mean
    and 0.5-decay carry-over of spend, over the days each campaign delivered."""
    return _campaign_daily_features(current_ad_stats(spark, folder))


CAMPAIGN_DAILY_FEATURES_SQL = CURRENT_CLEAN_CTE + """,
d AS (
  SELECT campaign, CAST(date AS DATE) AS day,
         coalesce(sum(cost), 0.0) AS cost, coalesce(sum(conversions), 0.0) AS conversions
  FROM curc WHERE date IS NOT NULL AND campaign IS NOT NULL
  GROUP BY campaign, CAST(date AS DATE)
)
SELECT campaign, day, cost, conversions,
  coalesce(lag(cost, 1) OVER w, 0.0) AS cost_lag_1,
  avg(cost) OVER (PARTITION BY campaign ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS cost_rolling_mean_7,
  cost + coalesce(lag(cost, 1) OVER w, 0) * 0.5 + coalesce(lag(cost, 2) OVER w, 0) * 0.25
    + coalesce(lag(cost, 3) OVER w, 0) * 0.125 + coalesce(lag(cost, 4) OVER w, 0) * 0.0625
    + coalesce(lag(cost, 5) OVER w, 0) * 0.03125 + coalesce(lag(cost, 6) OVER w, 0) * 0.015625
    + coalesce(lag(cost, 7) OVER w, 0) * 0.0078125 AS cost_adstock_50
FROM d
WINDOW w AS (PARTITION BY campaign ORDER BY day)
"""


def report_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each month 0, 7 and 30 days after its end, against what is known now."""
    return _report_completeness(read_ad_stats(spark, folder))


REPORT_COMPLETENESS_SQL = CURRENT_CLEAN_CTE + """,
reports AS (
  SELECT month, wait_days, CAST(month + INTERVAL 1 MONTH + wait_days * INTERVAL 1 DAY AS TIMESTAMP) AS known_at
  FROM (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month FROM ad_stats WHERE date IS NOT NULL),
       (VALUES (0), (7), (30)) AS waits(wait_days)
),
known AS (
  SELECT r.month, r.wait_days, a.cost, a.conversions
  FROM reports r JOIN ad_stats a ON date_trunc('month', a.date) = r.month AND a.ingested_at < r.known_at
  QUALIFY row_number() OVER (
    PARTITION BY r.month, r.wait_days, a.date, a.platform, a.campaign, a.ad_group, a.device, a.placement
    ORDER BY a.ingested_at DESC, a.stat_id DESC) = 1
),
then_known AS (
  SELECT month, wait_days, count(*) AS rows, sum(cost) FILTER (NOT isnan(cost)) AS cost,
         sum(conversions) FILTER (NOT isnan(conversions)) AS conversions
  FROM known GROUP BY ALL
),
now_known AS (
  SELECT date_trunc('month', date) AS month, count(*) AS final_rows, coalesce(sum(cost), 0) AS final_cost,
         coalesce(sum(conversions), 0) AS final_conversions
  FROM curc WHERE date IS NOT NULL GROUP BY ALL
)
SELECT month, wait_days, known_at, coalesce(rows, 0) AS rows, coalesce(cost, 0) AS cost,
       coalesce(conversions, 0) AS conversions, final_rows, final_cost, final_conversions,
       CASE WHEN final_cost <> 0 THEN coalesce(cost, 0) / final_cost * 100 END AS cost_pct
FROM reports JOIN now_known USING (month) LEFT JOIN then_known USING (month, wait_days)
"""
