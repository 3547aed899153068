"""SQL building blocks for reference queries run in DuckDB.

Each job module keeps the reference SQL of its queries beside the job code;
these common table expressions are shared by them. Tables are expected as
views named after the tables (``ad_stats``, ``budget_plans``, ``scenarios``).
"""

# Latest version of each delivery slice (NULL keys equal), ties to the larger id.
CURRENT_ROWS_CTE = """
WITH cur AS (
  SELECT * FROM ad_stats
  QUALIFY row_number() OVER (
    PARTITION BY date, platform, campaign, ad_group, device, placement
    ORDER BY ingested_at DESC, stat_id DESC) = 1
)"""

# Current rows with NaN turned into NULL in the floating measures.
CURRENT_CLEAN_CTE = CURRENT_ROWS_CTE + """,
curc AS (
  SELECT stat_id, date, platform, campaign, ad_group, device, placement,
         impressions, clicks,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         video_views, engagements, reach,
         CASE WHEN isnan(conversions) THEN NULL ELSE conversions END AS conversions,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
         ingested_at
  FROM cur
)"""
