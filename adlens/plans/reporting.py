"""The whole post-campaign analysis, its reports, run records and result tables.

``run_analysis`` profiles the raw rows, cleans, codes and engineers them,
selects features, trains and ranks models on a seeded split, explains and
tests the best one, and adds insights and budget scenarios. Its report frames
are long tables ``(section, item, metric, value, text)``, so that sections of
any shape stack with ``unionByName``.

Jobs that keep results write them under ``results_folder``; without one, to a
folder that stays the same from one session to the next.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens import session
from adlens.functions.columns import TARGET
from adlens.models import catalog
from adlens.operators import diagnostics, quality, scoring, selection
from adlens.operators.budget import budget_scenarios
from adlens.operators.current import current_rows
from adlens.operators.explain import shap_importance
from adlens.operators.sequence import contiguous_folds
from adlens.plans import training
from adlens.plans.delivery import campaign_kpis
from adlens.plans.ingest import date_range
from adlens.plans.modeling import split_flags
from adlens.plans.preparation import prepare
from adlens.sources import results, uploads
from adlens.sources.tables import read_ad_stats, read_table


@dataclass
class Analysis:
    """``shap_importance`` is None unless the best model is linear."""

    profile: DataFrame
    leaderboard: DataFrame
    best_model: str
    statuses: DataFrame
    importances: DataFrame
    shap_importance: DataFrame | None
    overall: DataFrame
    by_segment: DataFrame
    jarque_bera: DataFrame
    breusch_pagan: DataFrame
    vif: DataFrame
    budget: DataFrame
    fitted: catalog.FittedModel


def _long(df: DataFrame, section: str, item: str | F.Column, metrics: list[str], text: str | None = None):
    item_col = F.lit(item) if isinstance(item, str) else item
    stack = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), item_col.cast("string").alias("item"), F.inline(stack),
                     (F.col(text).cast("string") if text else F.lit(None).cast("string")).alias("text"))


def run_analysis(raw: DataFrame, plans: DataFrame, scenarios: DataFrame, models: list[str] | None = None,
                 tune: str | None = "grid", cv: bool = True) -> Analysis:
    """Run the whole analysis over the export ``raw`` and the planning tables."""
    prepared, features = prepare(raw)
    rows = split_flags(contiguous_folds(prepared, ["date", "stat_id"], 5))
    trained = training.train_all(rows, models, tune=tune, features=features)
    board = training.leaderboard(rows, trained, cv=cv, features=features)
    best = training.best_model(board)
    fitted = next(t.model for t in trained if t.name == best)
    test = rows.where(F.col("is_test"))
    scored = session.stored(
        fitted.predict(test).withColumn("actual", F.col(TARGET).cast("double"))
        .withColumn("residual", F.col("actual") - F.col("prediction"))
        .select("stat_id", "platform", "device", "cost", "actual", "prediction", "residual"), "scored-rows")
    linear = best in catalog.LINEAR_MODELS
    return Analysis(
        profile=quality.quality_profile(raw), leaderboard=board, best_model=best,
        statuses=training.status_frame(raw.sparkSession, trained), importances=fitted.importance_frame(raw.sparkSession),
        shap_importance=shap_importance(test, fitted.artifact.predictor()) if linear else None,
        overall=scoring.insights_overall(scored), by_segment=scoring.insights_by_segment(scored, ["platform", "device"]),
        jarque_bera=diagnostics.jarque_bera(scored), breusch_pagan=diagnostics.breusch_pagan(scored),
        vif=selection.vif_table(rows, features, 5.0),
        budget=budget_scenarios(current_rows(raw), plans, scenarios), fitted=fitted)


def executive_frame(a: Analysis) -> DataFrame:
    """Best model and metrics, spend, mean actual and predicted, accuracy,
    the best budget scenario per plan, and per-platform totals."""
    best = a.leaderboard.where(F.col("model") == a.best_model)
    parts = [
        _long(best, "model", "best", ["r2", "rmse", "mae", "mape"], "model"),
        _long(a.overall.withColumn("accuracy", 100.0 - F.col("mean_pct_error")), "overall", "test split",
              ["total_cost", "mean_actual", "mean_prediction", "accuracy"]),
        _long(a.budget.groupBy("plan_id").agg(F.max_by("scenario_id", "projected_target").alias("scenario_id"),
                                             F.max("projected_target").alias("projected_target")),
              "budget", F.col("plan_id"), ["scenario_id", "projected_target"]),
        _long(a.by_segment.where(F.col("dimension") == "platform"), "platform", F.col("segment"),
              ["total_actual", "total_predicted", "total_cost", "mean_pct_error"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def technical_frame(a: Analysis) -> DataFrame:
    """Model ranking, residual tests with verdicts, and high-VIF features."""
    # The leaderboard has one row per model, so a global ordering is small.
    board = a.leaderboard.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("r2").desc_nulls_last(), "model")))
    parts = [
        _long(board, "ranking", F.col("model"), ["rank", "r2", "rmse", "mae", "cv_r2_mean", "cv_r2_std"]),
        _long(a.jarque_bera.withColumn("v", F.when(F.col("is_normal"), "normal").otherwise("not normal")),
              "residuals", "jarque_bera", ["jb", "p_value", "skewness", "excess_kurtosis"], "v"),
        _long(a.breusch_pagan.withColumn("v", F.when(F.col("is_homoscedastic"), "homoscedastic")
                                         .otherwise("heteroscedastic")),
              "residuals", "breusch_pagan", ["lm", "p_value"], "v"),
        _long(a.vif.where(F.col("high_multicollinearity")), "vif", F.col("feature"), ["vif"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analysis_frame(a: Analysis) -> DataFrame:
    """Every section of the analysis as one long table."""
    out = (executive_frame(a).unionByName(technical_frame(a))
           .unionByName(_long(a.importances, "importance", F.col("feature"), ["importance", "rank"]))
           .unionByName(_long(a.profile, "profile", F.col("column"), ["null_pct", "unique_count"], "dtype")))
    if a.shap_importance is not None:
        out = out.unionByName(_long(a.shap_importance, "shap", F.col("feature"), ["mean_abs_phi"]))
    return out


def _analysis(spark: SparkSession, folder: str) -> Analysis:
    return run_analysis(read_ad_stats(spark, folder), read_table(spark, folder, "budget_plans"),
                        read_table(spark, folder, "scenarios"))


def analyze_campaign(spark: SparkSession, folder: str, results_folder: str | None = None) -> DataFrame:
    """The whole analysis of the export as one long report, which replaces the report of the last run."""
    root = results_folder or session.results_folder(spark)
    return results.save_results(analysis_frame(_analysis(spark, folder)), root, "campaign_report", "replace")


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures for the executive report."""
    return session.stored(executive_frame(_analysis(spark, folder)), "executive-kpis")


def technical_report(spark: SparkSession, folder: str) -> DataFrame:
    """Figures for the technical report."""
    return session.stored(technical_frame(_analysis(spark, folder)), "technical-report")


def save_results_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the campaign KPIs as a results table (created in ``fail`` mode,
    then written again in ``replace`` mode), export them as CSV and return
    the table read back."""
    root = session.scratch_path(spark, "results")
    frame = campaign_kpis(spark, folder)
    results.save_results(frame, root, "campaign_kpis", "fail")
    return results.save_results(frame, root, "campaign_kpis", "replace", csv_path=f"{root}/campaign_kpis_csv")


def log_run(spark: SparkSession, folder: str, results_folder: str | None = None) -> DataFrame:
    """Run the analysis and add it to the recorded runs: parameters, test
    metrics of the best model, the model itself, ranking and importances."""
    a = _analysis(spark, folder)
    best = a.leaderboard.where(F.col("model") == a.best_model).first().asDict()
    params = {"target": TARGET, "features": a.fitted.features, "models": catalog.DEFAULT_MODELS, "tuning": "grid",
              "test_share": 0.2, **{f"model.{k}": v for k, v in a.fitted.params.items()}}
    return results.log_run(results_folder or session.results_folder(spark), results.new_run_id(), a.best_model, params,
                           {k: v for k, v in best.items() if k != "model"}, a.leaderboard, a.importances, a.fitted)


# Delivery days the daily refresh analyses, inclusive.
REFRESH_START = "2024-01-01"
REFRESH_END = "2025-12-31"


def scheduled_refresh(spark: SparkSession, folder: str, start: str | None = REFRESH_START,
                      end: str | None = REFRESH_END, results_folder: str | None = None) -> DataFrame:
    """Daily job: analyse the export rows of the configured day range, replace
    the results table with the report and export it as CSV."""
    raw = date_range(read_ad_stats(spark, folder), start, end)
    a = run_analysis(raw, read_table(spark, folder, "budget_plans"), read_table(spark, folder, "scenarios"))
    root = results_folder or session.results_folder(spark)
    return results.save_results(analysis_frame(a), root, "campaign_analysis", "replace",
                                csv_path=f"{root}/csv/{results.new_run_id()}")


def analyze_upload(spark: SparkSession, folder: str, upload_id: int | None = None,
                   results_folder: str | None = None, models: list[str] | None = None) -> DataFrame:
    """Analyse one uploaded file: best model, its test metrics, seconds taken and where the report lies.

    Without ``upload_id``, the accepted upload with the most rows is taken. Raises ``ValueError``
    if the upload has no usable rows.
    """
    began = time.monotonic()
    rows = session.stored(uploads.ingest_uploads(read_table(spark, folder, "upload_lines")).rows, "upload-rows")
    if upload_id is None:
        largest = rows.groupBy("upload_id").count().orderBy(F.desc("count"), "upload_id").first()
        upload_id = largest["upload_id"] if largest else None
    # Files name no ad groups. Each line is a delivery of its own, so the line stands for the group.
    line = F.col("line_no")
    raw = (rows.where(F.col("upload_id") == upload_id)
           .withColumns({"stat_id": line.cast("long"), "ingested_at": line, "ad_group": line.cast("string")})
           .drop("upload_id", "line_no"))
    if raw.isEmpty():
        raise ValueError(f"upload {upload_id} has no usable rows")
    a = run_analysis(raw, read_table(spark, folder, "budget_plans"), read_table(spark, folder, "scenarios"),
                     models, tune=None)
    report = f"{results_folder or session.results_folder(spark)}/uploads/{results.new_run_id()}"
    analysis_frame(a).write.options(**results.CSV_OPTIONS).csv(report)
    best = a.leaderboard.where(F.col("model") == a.best_model).select(
        F.lit(upload_id).alias("upload_id"), F.col("model").alias("best_model"), "r2", "rmse", "mae", "mape")
    return session.stored(best.withColumns({"seconds": F.lit(time.monotonic() - began), "report": F.lit(report)}), "upload-analysis")
