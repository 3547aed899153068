"""Budget planning jobs: allocation across groups and scaled-budget projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import spend
from adlens.operators.budget import budget_allocation as _budget_allocation
from adlens.operators.budget import budget_pacing as _budget_pacing
from adlens.operators.budget import budget_scenarios as _budget_scenarios
from adlens.operators.media_mix import media_mix as _media_mix
from adlens.plans.delivery import current_ad_stats
from adlens.plans.reference_sql import CURRENT_CLEAN_CTE
from adlens.sources.tables import read_table


def budget_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """For each budget plan, split its budget across the groups it names in
    proportion to each group's historical target per unit cost."""
    return _budget_allocation(current_ad_stats(spark, folder), read_table(spark, folder, "budget_plans"))


BUDGET_ALLOCATION_SQL = CURRENT_CLEAN_CTE + """,
j AS (
  SELECT p.plan_id, p.total_budget,
    CASE p.group_by WHEN 'platform' THEN c.platform WHEN 'device' THEN c.device
      WHEN 'placement' THEN c.placement WHEN 'campaign' THEN c.campaign
      WHEN 'ad_group' THEN c.ad_group END AS group_value,
    c.cost,
    CASE p.target_col WHEN 'conversions' THEN c.conversions WHEN 'revenue' THEN c.revenue END AS target
  FROM budget_plans p JOIN curc c
    ON c.date >= p.start_date AND (p.end_date IS NULL OR c.date < p.end_date + INTERVAL 1 DAY)
  WHERE p.group_by IN ('platform', 'device', 'placement', 'campaign', 'ad_group')
    AND p.target_col IN ('conversions', 'revenue')
),
g AS (
  SELECT plan_id, group_value, any_value(total_budget) AS total_budget,
         sum(cost) AS cost, sum(target) AS target,
         CASE WHEN sum(cost) = 0 THEN NULL ELSE sum(target) / sum(cost) END AS current_efficiency
  FROM j WHERE group_value IS NOT NULL GROUP BY plan_id, group_value
),
t AS (
  SELECT *, sum(current_efficiency) OVER (PARTITION BY plan_id) AS se,
         sum(cost) OVER (PARTITION BY plan_id) AS sc
  FROM g
),
r AS (
  SELECT *, CASE WHEN se = 0 THEN NULL ELSE current_efficiency / se END * total_budget AS recommended_budget
  FROM t
)
SELECT plan_id, group_value, cost, target, current_efficiency,
  CASE WHEN sc = 0 THEN NULL ELSE cost / sc * 100 END AS current_budget_share,
  recommended_budget,
  CASE WHEN total_budget = 0 THEN NULL ELSE recommended_budget / total_budget * 100 END AS recommended_budget_share,
  recommended_budget - cost AS budget_change,
  (CASE WHEN cost = 0 THEN NULL ELSE recommended_budget / cost END - 1) * 100 AS budget_change_pct,
  recommended_budget * current_efficiency AS expected_target
FROM r
"""


def budget_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """For each budget plan and budget scenario, the proportional projection of
    the plan's target and efficiency under the scaled budget."""
    return _budget_scenarios(current_ad_stats(spark, folder), read_table(spark, folder, "budget_plans"),
                             read_table(spark, folder, "scenarios"))


BUDGET_SCENARIOS_SQL = CURRENT_CLEAN_CTE + """,
pt AS (
  SELECT p.plan_id, any_value(p.total_budget) AS budget,
    coalesce(sum(CASE p.target_col WHEN 'conversions' THEN c.conversions
                                   WHEN 'revenue' THEN c.revenue END), 0.0) AS total_target
  FROM budget_plans p LEFT JOIN curc c
    ON c.date >= p.start_date AND (p.end_date IS NULL OR c.date < p.end_date + INTERVAL 1 DAY)
  WHERE p.target_col IN ('conversions', 'revenue')
  GROUP BY p.plan_id
),
x AS (
  SELECT pt.plan_id, s.scenario_id, pt.budget, pt.total_target, s.change AS f
  FROM pt, scenarios s WHERE s.kind = 'budget'
),
e AS (
  SELECT *, CASE WHEN budget > 0 THEN total_target / budget ELSE 0.0 END AS efficiency,
    CASE WHEN budget * f > 0 THEN total_target * f / (budget * f) ELSE 0.0 END AS projected_efficiency
  FROM x
)
SELECT plan_id, scenario_id, budget, total_target, efficiency, budget * f AS new_budget,
  (f - 1) * 100 AS budget_change_pct, total_target * f AS projected_target,
  total_target * f - total_target AS target_change,
  (CASE WHEN total_target = 0 THEN NULL ELSE total_target * f / total_target END - 1) * 100 AS target_change_pct,
  projected_efficiency,
  (CASE WHEN efficiency = 0 THEN NULL ELSE projected_efficiency / efficiency END - 1) * 100 AS efficiency_change_pct
FROM e
"""


def wasted_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows whose cost per acquisition is above the exact 75th percentile."""
    return spend.wasted_spend(current_ad_stats(spark, folder))


WASTED_CTE = CURRENT_CLEAN_CTE + """,
e AS (
  SELECT stat_id, platform, campaign, cost,
         CASE WHEN conversions + 1 = 0 THEN NULL ELSE cost / (conversions + 1) END AS cpa
  FROM curc WHERE cost IS NOT NULL AND conversions IS NOT NULL
),
t AS (SELECT quantile_cont(cpa, 0.75) AS threshold FROM e)"""

WASTED_SPEND_SQL = WASTED_CTE + """
SELECT stat_id, platform, campaign, cost AS wasted_amount, cpa, threshold,
  CASE WHEN threshold = 0 THEN NULL ELSE (cpa - threshold) / threshold * 100 END AS efficiency_vs_threshold
FROM e, t WHERE cpa > threshold
"""


def wasted_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend above the exact 75th-percentile cost per acquisition and its share of all spend."""
    return spend.wasted_spend_summary(current_ad_stats(spark, folder))


WASTED_SPEND_SUMMARY_SQL = WASTED_CTE + """
SELECT t.threshold, CAST(count_if(e.cpa > t.threshold) AS BIGINT) AS wasted_rows,
  coalesce(sum(CASE WHEN e.cpa > t.threshold THEN e.cost END), 0.0) AS wasted_cost,
  (SELECT coalesce(sum(cost), 0.0) FROM curc) AS total_cost,
  CASE WHEN (SELECT coalesce(sum(cost), 0.0) FROM curc) = 0 THEN NULL
       ELSE coalesce(sum(CASE WHEN e.cpa > t.threshold THEN e.cost END), 0.0)
            / (SELECT sum(cost) FROM curc) * 100 END AS wasted_pct
FROM e, t GROUP BY t.threshold
"""


def wasted_spend_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Wasted-spend summary with an approximate 75th percentile, for very large tables."""
    return spend.wasted_spend_summary(current_ad_stats(spark, folder), approximate=True)


def budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Follow each budget plan day by day, to see early which ones run ahead or behind."""
    return _budget_pacing(current_ad_stats(spark, folder), read_table(spark, folder, "budget_plans"))


BUDGET_PACING_SQL = CURRENT_CLEAN_CTE + """,
d AS (
  SELECT CAST(date AS DATE) AS day, coalesce(sum(cost), 0.0) AS cost FROM curc WHERE date IS NOT NULL GROUP BY 1
),
p AS (
  SELECT plan_id, total_budget, CAST(start_date AS DATE) AS first_day,
         coalesce(CAST(end_date AS DATE), (SELECT max(day) FROM d)) AS last_day
  FROM budget_plans
),
s AS (
  SELECT *, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM p WHERE first_day <= last_day
),
r AS (
  SELECT plan_id, day, coalesce(d.cost, 0.0) AS cost,
    sum(coalesce(d.cost, 0.0)) OVER (PARTITION BY plan_id ORDER BY day) AS spent,
    total_budget * (date_diff('day', first_day, day) + 1) / (date_diff('day', first_day, last_day) + 1) AS planned
  FROM s LEFT JOIN d USING (day)
)
SELECT *, CASE WHEN planned = 0 THEN NULL ELSE spent / planned * 100 END AS pace_pct FROM r
"""


def media_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many conversions each platform's spend brought, the days after it included."""
    return _media_mix(current_ad_stats(spark, folder))
