"""Media mix on made-up spend whose effect is known."""

import datetime as dt

import numpy as np
import pytest

from adlens.operators.media_mix import media_mix
from adlens.plans import planning
from tests.helpers import data_dir, duck

SCHEMA = "date timestamp_ntz, platform string, cost double, conversions double"


def test_finds_the_planted_effects(spark):
    rng = np.random.default_rng(1)
    days, start = 90, dt.datetime(2024, 1, 1, 5)
    spend = {"a": rng.random(days) * 10, "b": rng.random(days) * 5}
    spend["a"][40:45] = 0  # days without any row of the platform
    y = np.full(days, 7.0)
    for name, decay, weight in (("a", 0.5, 2.0), ("b", 0.9, 0.3)):
        y += weight * np.array([sum(spend[name][t - l] * decay**l for l in range(8) if t >= l) for t in range(days)])
    rows = [(start + dt.timedelta(t), [f" {n.upper()}", n][t % 2], float(s[t]), None) for n, s in spend.items()
            for t in range(days) if s[t]]
    rows += [(start + dt.timedelta(t), None, float("nan"), float(y[t])) for t in range(days)]
    rows += [(None, "a", 99.0, 99.0), (start, "free", 0.0, float("nan"))]
    got = {r["channel"]: r for r in media_mix(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {c: r["decay"] for c, r in got.items()} == {"baseline": None, "a": 0.5, "b": 0.9}
    assert [got[c]["coefficient"] for c in ("baseline", "a", "b")] == pytest.approx([7.0, 2.0, 0.3])
    assert sum(r["contribution"] for r in got.values()) == pytest.approx(y.sum())
    assert sum(r["share_pct"] for r in got.values()) == pytest.approx(100)
    assert media_mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_platform_once(spark):
    folder = data_dir("sf0.001")
    platforms = duck(folder).sql("SELECT DISTINCT lower(trim(platform)) FROM ad_stats WHERE platform IS NOT NULL").fetchall()
    got = [r["channel"] for r in planning.media_mix(spark, folder).collect()]
    assert sorted(got) == sorted(["baseline", *[p for p, in platforms]])
