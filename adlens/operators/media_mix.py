"""Media mix: how many conversions the spend on each platform brought.

Spend works on for some days. A platform's carry-over is its daily cost plus
that of the seven days before, fading by a rate of its own; conversions are
fitted to the carry-over of all platforms. Spark adds up the days; what is left,
a number per day and platform, is small whatever the size of the export.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import clean
from adlens.session import collect_small

DECAYS = (0.3, 0.5, 0.7, 0.9)
LAST_LAG = 7
SCHEMA = "channel string, decay double, coefficient double, contribution double, share_pct double"


def carry_over(spend: np.ndarray, decay: float) -> np.ndarray:
    """Each day's spend plus that of the days before, faded by ``decay`` a day."""
    return np.convolve(spend, decay ** np.arange(LAST_LAG + 1))[:len(spend)]


def media_mix(rows: DataFrame, decays: tuple[float, ...] = DECAYS) -> DataFrame:
    """A row per platform with spend, and the ``baseline`` that no spend explains.

    Contributions add up to all conversions. All combinations of decays are
    tried, so each further platform takes ``len(decays)`` times as long.
    Missing cost and conversions count as 0; rows need a date. Without rows the
    result is empty.
    """
    daily = collect_small(
        rows.where(F.col("date").isNotNull())
        .groupBy(F.to_date("date").alias("day"), F.lower(F.trim("platform")).alias("platform"))
        .agg(F.coalesce(F.sum(clean("cost")), F.lit(0.0)).alias("cost"),
             F.coalesce(F.sum(clean("conversions")), F.lit(0.0)).alias("conversions")))
    spark = rows.sparkSession
    if not daily:
        return spark.createDataFrame([], SCHEMA)
    first = min(r["day"] for r in daily)
    days = (max(r["day"] for r in daily) - first).days + 1
    y, spend = np.zeros(days), {}
    for r in daily:
        at = (r["day"] - first).days
        y[at] += r["conversions"]
        if r["platform"] is not None and r["cost"]:
            spend.setdefault(r["platform"], np.zeros(days))[at] = r["cost"]
    channels = sorted(spend)
    carried = {(c, d): carry_over(spend[c], d) for c in channels for d in decays}
    best = None
    for choice in product(decays, repeat=len(channels)):
        x = np.column_stack([np.ones(days), *[carried[key] for key in zip(channels, choice)]])
        scale = np.abs(x).max(axis=0)
        weights = np.linalg.lstsq(x / scale, y, rcond=None)[0] / scale
        error = ((y - x @ weights) ** 2).sum()
        if best is None or error < best[0]:
            best = error, choice, weights, weights * x.sum(axis=0)
    _, choice, weights, brought = best
    total = y.sum()
    return spark.createDataFrame(
        [(name, decay, float(w), float(b), float(b / total * 100) if total else None)
         for name, decay, w, b in zip(["baseline", *channels], [None, *choice], weights, brought)], SCHEMA)
