"""What-if scenarios for any fitted model: rows that a scenario changes are scored anew.

A scenario drops the rows of a condition, or multiplies a feature on all rows
or on those of a condition. Rows that it leaves alone keep their prediction;
only rows whose feature takes another value are copied and scored again, all
scenarios together. Both kinds are summed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from adlens.functions.columns import all_finite
from adlens.operators.whatif import parsed_condition
from adlens.session import collect_small, stored

SCHEMA = "scenario_id bigint, scenario string, rows bigint, predicted_target double, change_pct double"
BEFORE = "_before"


class Effect(NamedTuple):
    dropped: Column
    changed: Column
    values: dict[str, Column]  # new values of the changed rows


def _effect(rows: DataFrame, scenario: Row, features: list[str]) -> Effect | None:
    """What a scenario does to a row, or None if it cannot be evaluated."""
    nothing, kind = F.lit(False), scenario["kind"]
    where = F.lit(True) if kind == "scale_feature" else parsed_condition(rows, scenario["condition"])
    if where is None or kind not in ("drop", "scale_feature", "scale_segment"):
        return None
    if kind == "drop":
        return Effect(where, nothing, {})
    if scenario["change"] is None:
        return None
    feature = scenario["feature"] or "cost"
    if feature not in features:
        return Effect(nothing, nothing, {})
    old = F.col(feature).cast("double")
    new = old * F.lit(float(scenario["change"]))
    return Effect(nothing, where & (new != old), {feature: new})


def _totals(rows: DataFrame, effects: dict[int, Effect], predict: Callable[[DataFrame], DataFrame],
            features: list[str]) -> dict[int, tuple[int, float]]:
    """Rows left and their summed prediction, by number of the scenario."""
    sums = []
    for k, e in effects.items():
        sums += [F.count(F.when(~e.dropped, 1)).alias(f"rows{k}"),
                 F.coalesce(F.sum(F.when(~e.dropped & ~e.changed, F.col(BEFORE))), F.lit(0.0)).alias(f"sum{k}")]
    kept = rows.agg(*sums).first()
    copies = [F.when(e.changed, F.struct(F.lit(k).alias("_scenario"),
                                         *[e.values.get(f, F.col(f).cast("double")).alias(f) for f in features]))
              for k, e in effects.items() if e.values]
    anew = {}
    if copies:
        others = [c for c in rows.columns if c not in features and c != BEFORE]
        changed = rows.select(*others, F.explode(F.array_compact(F.array(*copies))).alias("_copy")).select(*others, "_copy.*")
        anew = {r["_scenario"]: r["total"]
                for r in predict(changed).groupBy("_scenario").agg(F.sum("prediction").alias("total")).collect()}
    return {k: (kept[f"rows{k}"], kept[f"sum{k}"] + (anew.get(k) or 0.0)) for k in effects}


def simulate(rows: DataFrame, scenarios: DataFrame, predict: Callable[[DataFrame], DataFrame],
             features: list[str]) -> DataFrame:
    """The baseline, then a row per scenario: rows left, summed prediction and its change in percent.

    ``predict`` adds a ``prediction`` to a frame, as fitted models do, and reads
    ``features``; rows where one is missing or infinite are left out.
    ``scenarios`` has scenario_id, name, kind, condition, feature and change.
    Without a feature, cost is scaled; one that the model does not read changes
    nothing. A scenario that cannot be evaluated has null results.
    """
    rows = stored(predict(rows.where(all_finite(features))).withColumnRenamed("prediction", BEFORE), "scenario-rows")
    wanted = collect_small(scenarios.orderBy("scenario_id"))
    found = {k: _effect(rows, s, features) for k, s in enumerate(wanted)}
    effects = {k: e for k, e in found.items() if e is not None}
    effects[-1] = Effect(F.lit(False), F.lit(False), {})
    try:
        totals = _totals(rows, effects, predict, features)
    except PySparkException:
        totals = {}  # a condition fails on some row: find out which, one by one
        for k, e in effects.items():
            try:
                totals |= _totals(rows, {k: e}, predict, features)
            except PySparkException:
                if k == -1:
                    raise
    base = totals[-1][1]
    out = [(None, "Baseline", *totals[-1], 0.0)]
    for k, s in enumerate(wanted):
        left, total = totals.get(k, (None, None))
        change = None if total is None or base == 0 else (total / base - 1) * 100
        out.append((s["scenario_id"], s["name"], left, total, change))
    return rows.sparkSession.createDataFrame(out, SCHEMA)
