"""Each job with reference SQL returns exactly the rows of that SQL.

Runs on the smallest scale and on the odd copy of the tables, which carries
nulls, repeated rows and repeated keys.
"""

import pytest

from adlens.plans import delivery, planning, quality, sequences
from adlens.functions.columns import DIMENSIONS
from adlens.plans.modeling import preprocess_frame
from tests.helpers import assert_matches_sql, data_dir, duck

CASES = [
    ("engineer_features", delivery.engineer_features, delivery.ENGINEER_FEATURES_SQL, ["stat_id"]),
    ("campaign_kpis", delivery.campaign_kpis, delivery.CAMPAIGN_KPIS_SQL, ["platform", "campaign"]),
    ("interaction_features", delivery.interaction_features, delivery.INTERACTION_FEATURES_SQL, ["stat_id"]),
    ("share_metrics", delivery.share_metrics, delivery.SHARE_METRICS_SQL, ["stat_id"]),
    ("standardize", delivery.standardize, delivery.STANDARDIZE_SQL, ["stat_id"]),
    ("campaign_daily_features", delivery.campaign_daily_features, delivery.CAMPAIGN_DAILY_FEATURES_SQL,
     ["campaign", "day"]),
    ("budget_allocation", planning.budget_allocation, planning.BUDGET_ALLOCATION_SQL, ["plan_id", "group_value"]),
    ("budget_scenarios", planning.budget_scenarios, planning.BUDGET_SCENARIOS_SQL, ["plan_id", "scenario_id"]),
    ("budget_pacing", planning.budget_pacing, planning.BUDGET_PACING_SQL, ["plan_id", "day"]),
    ("lag_features", sequences.lag_features, sequences.LAG_FEATURES_SQL, ["stat_id"]),
    ("rolling_features", sequences.rolling_features, sequences.ROLLING_FEATURES_SQL, ["stat_id"]),
    ("adstock", sequences.adstock, sequences.ADSTOCK_SQL, ["stat_id"]),
    ("feature_table", sequences.feature_table, sequences.FEATURE_TABLE_SQL, ["stat_id"]),
    ("report_completeness", delivery.report_completeness, delivery.REPORT_COMPLETENESS_SQL, ["month", "wait_days"]),
    ("kfold_assign", sequences.kfold_assign, sequences.KFOLD_ASSIGN_SQL, ["stat_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql, key):
    folder = data_dir(scale)
    n = assert_matches_sql(job(spark, folder), sql, folder, key)
    assert n > 0


QUALITY_CASES = [
    ("quality_profile", quality.quality_profile, quality.QUALITY_PROFILE_SQL, ["column"]),
    ("quality_summary", quality.quality_summary, quality.QUALITY_SUMMARY_SQL, None),
    ("zscore_outliers", quality.zscore_outliers, quality.ZSCORE_OUTLIERS_SQL, ["column"]),
    ("drop_sparse_columns", quality.drop_sparse_columns, quality.DROP_SPARSE_COLUMNS_SQL, ["column"]),
    ("fill_mean", quality.fill_mean, quality.FILL_MEAN_SQL, ["stat_id"]),
    ("fill_median", quality.fill_median, quality.FILL_MEDIAN_SQL, ["stat_id"]),
    ("fill_mode", quality.fill_mode, quality.FILL_MODE_SQL, ["stat_id"]),
    ("finite_rows", quality.finite_rows, quality.FINITE_ROWS_SQL, ["stat_id"]),
    ("encode_label", quality.encode_label, quality.ENCODE_LABEL_SQL, ["stat_id"]),
    ("encode_target", quality.encode_target, quality.ENCODE_TARGET_SQL, ["stat_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", QUALITY_CASES, ids=[c[0] for c in QUALITY_CASES])
def test_quality_job_matches_reference_sql(spark, scale, name, job, sql, key):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder, key)


def _kept_columns(folder: str) -> list[tuple[str, str]]:
    """Export columns whose missing share after de-duplication is at most 0.5."""
    kept = []
    for c, t in quality.EXPORT_COLUMNS:
        missing = f"({c} IS NULL OR isnan({c}))" if t == "double" else f"{c} IS NULL"
        frac = duck(folder).sql(f"SELECT avg(({missing})::INT) FROM (SELECT DISTINCT * FROM ad_stats)").fetchall()[0][0]
        if frac <= 0.5:
            kept.append((c, t))
    return kept


def _clean_sql(kept) -> str:
    cond = " OR ".join(f"({c} IS NULL OR isnan({c}))" if t == "double" else f"{c} IS NULL" for c, t in kept)
    cols = ", ".join(c for c, _ in kept)
    return f"SELECT DISTINCT {cols} FROM (SELECT DISTINCT * FROM ad_stats) WHERE NOT ({cond})"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_clean_campaign_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_matches_sql(quality.clean_campaign(spark, folder), _clean_sql(_kept_columns(folder)), folder, ["stat_id"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_preprocess_codes_sorted_levels(spark, scale):
    folder = data_dir(scale)
    kept = _kept_columns(folder)
    sel = ", ".join(f"CAST(dense_rank() OVER (ORDER BY {c}) - 1 AS BIGINT) AS {c}" if c in DIMENSIONS else c
                    for c, _ in kept)
    sql = f"WITH c AS ({_clean_sql(kept)}) SELECT {sel} FROM c"
    assert_matches_sql(quality.preprocess(spark, folder), sql, folder, ["stat_id"])


def test_preprocess_requires_target(spark):
    raw = spark.read.parquet(data_dir("sf0.001") + "/ad_stats.parquet").drop("conversions")
    with pytest.raises(ValueError):
        preprocess_frame(raw)


def test_preprocess_model_codes_new_rows_with_fitted_levels(spark):
    raw = spark.read.parquet(data_dir("sf0.001") + "/ad_stats.parquet")
    coded, model = preprocess_frame(raw)
    fresh = raw.limit(50)
    again = model.transform(fresh).select("stat_id", "platform").collect()
    by_id = {r["stat_id"]: r["platform"] for r in coded.select("stat_id", "platform").collect()}
    for r in again:
        if r["stat_id"] in by_id:
            assert by_id[r["stat_id"]] == r["platform"]


SPEND_CASES = [
    ("wasted_spend", planning.wasted_spend, planning.WASTED_SPEND_SQL, ["stat_id"]),
    ("wasted_spend_summary", planning.wasted_spend_summary, planning.WASTED_SPEND_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", SPEND_CASES, ids=[c[0] for c in SPEND_CASES])
def test_spend_job_matches_reference_sql(spark, scale, name, job, sql, key):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder, key)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wasted_spend_approx_threshold_within_one_percent_rank(spark, scale):
    folder = data_dir(scale)
    got = planning.wasted_spend_approx(spark, folder).first()
    lo, hi = duck(folder).sql(planning.WASTED_CTE + " SELECT quantile_cont(cpa, 0.74), quantile_cont(cpa, 0.76) FROM e"
                              ).fetchall()[0]
    assert lo <= got["threshold"] <= hi
    exact = duck(folder).sql(
        planning.WASTED_CTE + f" SELECT count_if(cpa > {got['threshold']!r}), "
        f"coalesce(sum(CASE WHEN cpa > {got['threshold']!r} THEN cost END), 0) FROM e").fetchall()[0]
    assert got["wasted_rows"] == exact[0]
    assert abs(got["wasted_cost"] - exact[1]) < 1e-6 * max(1.0, abs(exact[1]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quality_profile_approx_within_tolerance(spark, scale):
    folder = data_dir(scale)
    approx = {r["column"]: r for r in quality.quality_profile_approx(spark, folder).collect()}
    exact = {r["column"]: r for r in quality.quality_profile(spark, folder).collect()}
    for col, e in exact.items():
        a = approx[col]
        assert a["null_count"] == e["null_count"]
        tol = 0.02 if e["unique_count"] <= 1000 else 0.05
        assert abs(a["approx_unique"] - e["unique_count"]) <= tol * e["unique_count"] + 1e-9


def test_column_roles_follow_types(spark):
    roles = {r["column"]: (r["spark_type"], r["role"]) for r in
             quality.column_roles(spark, data_dir("sf0.001")).collect()}
    assert roles["stat_id"] == ("bigint", "numerical")
    assert roles["cost"] == ("double", "numerical")
    assert roles["platform"] == ("string", "categorical")
    assert roles["date"] == ("timestamp_ntz", None)
    assert len(roles) == 16


def test_encode_onehot_drops_first_level(spark):
    out = quality.encode_onehot(spark, data_dir("sf0.001"))
    levels = sorted(r[0] for r in spark.read.parquet(data_dir("sf0.001") + "/ad_stats.parquet")
                    .select("device").where("device IS NOT NULL").distinct().collect())
    assert "device" not in out.columns
    assert f"device_{levels[0]}" not in out.columns
    assert all(f"device_{lv}" in out.columns for lv in levels[1:])
    row = out.where("stat_id IS NOT NULL").first()
    assert sum(row[f"device_{lv}"] for lv in levels[1:]) <= 1
