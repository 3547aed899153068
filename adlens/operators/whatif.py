"""What-if scenarios over scored rows: drop rows, scale a feature, scale a segment.

Scenario definitions come from a small table (kind, Spark SQL ``condition``,
``feature``, ``change``). Every scenario becomes one conditional sum, so all
of them are answered by a single aggregation pass over the rows. A condition
that does not analyse gives NULL results; if one fails at run time, the
scenarios are re-run one by one so that only that one gives NULLs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import clean
from adlens.operators.scoring import LinearPredictor
from adlens.session import collect_small

SCHEMA = "scenario_id bigint, scenario string, predicted_target double, change_pct double"


def parsed_condition(rows: DataFrame, text: str | None) -> Column | None:
    """The condition on ``rows``, null counting as false, or None if it does not fit them."""
    if text is None:
        return None
    cond = F.expr(text)
    try:
        rows.select(cond.cast("boolean")).schema
    except (AnalysisException, PySparkException):
        return None
    return F.coalesce(cond.cast("boolean"), F.lit(False))


def _scenario_total(rows: DataFrame, model: LinearPredictor, s) -> Column | None:
    """The summed prediction under scenario ``s``, or None when it cannot be evaluated."""
    kind = s["kind"]
    if kind == "drop":
        cond = parsed_condition(rows, s["condition"])
        if cond is None:
            return None
        return F.coalesce(F.sum(F.when(~cond, model.expr())), F.lit(0.0))
    if kind in ("scale_feature", "scale_segment"):
        feature = s["feature"] if s["feature"] is not None else ("cost" if kind == "scale_segment" else None)
        change = s["change"]
        if change is None:
            return None
        values = {}
        if feature in model.coefficients and feature in rows.columns:
            scaled = clean(feature) * F.lit(float(change))
            if kind == "scale_segment":
                cond = parsed_condition(rows, s["condition"])
                if cond is None:
                    return None
                scaled = F.when(cond, scaled).otherwise(clean(feature))
            values[feature] = scaled
        elif kind == "scale_segment" and parsed_condition(rows, s["condition"]) is None:
            return None
        return F.coalesce(F.sum(model.expr(values)), F.lit(0.0))
    return None


def whatif_totals(rows: DataFrame, scenarios: DataFrame, model: LinearPredictor, kinds: list[str]) -> DataFrame:
    """Baseline row first, then one row per scenario of the given kinds:
    summed prediction and its change against the baseline in percent."""
    wanted = collect_small(scenarios.where(F.col("kind").isin(kinds))
                           .select("scenario_id", "name", "kind", "condition", "feature", "change")
                           .orderBy("scenario_id"))
    exprs = {"_base": F.coalesce(F.sum(model.expr()), F.lit(0.0))}
    for s in wanted:
        e = _scenario_total(rows, model, s)
        if e is not None:
            exprs[f"s{s['scenario_id']}"] = e
    try:
        totals = rows.agg(*[v.alias(k) for k, v in exprs.items()]).first().asDict()
    except PySparkException:
        totals = {}
        for k, v in exprs.items():
            try:
                totals[k] = rows.agg(v.alias(k)).first()[k]
            except PySparkException:
                totals[k] = None
    base = totals.get("_base")

    def pct(x):
        if x is None or base is None or base == 0:
            return None
        return (x / base - 1.0) * 100.0

    out = [(None, "Baseline", base, 0.0)]
    for s in wanted:
        total = totals.get(f"s{s['scenario_id']}")
        out.append((s["scenario_id"], s["name"], total, pct(total)))
    return rows.sparkSession.createDataFrame(out, SCHEMA)
