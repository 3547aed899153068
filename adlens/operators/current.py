"""Current delivery rows: one version of each slice of the hourly export.

The export re-sends rows (same ``stat_id``) and restates slices (a new
``stat_id`` with corrected metrics and a later ``ingested_at``). The current
version of a slice is its latest arrival, ties going to the larger ``stat_id``.
Slice keys compare NULL equal to NULL and text as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.columns import SLICE_KEYS


def current_rows(ad_stats: DataFrame, keys: list[str] | None = None,
                 version_cols: tuple[str, str] = ("ingested_at", "stat_id")) -> DataFrame:
    """Keep the latest version of each slice.

    Planned as ``row_number() = 1`` over the slice window: Spark inserts a
    partial per-group limit before the shuffle, so re-sent copies and
    restatements are dropped map-side and the shuffle carries about one row
    per slice. Slices are fine-grained, so a hot campaign does not make a hot
    task.
    """
    keys = keys or SLICE_KEYS
    newest, tiebreak = version_cols
    w = Window.partitionBy(*keys).orderBy(F.col(newest).desc(), F.col(tiebreak).desc())
    return (ad_stats.withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1)
            .drop("_version"))


def distinct_by_id(ad_stats: DataFrame, id_col: str = "stat_id") -> DataFrame:
    """Count re-sent copies once: one row per export row id."""
    return ad_stats.dropDuplicates([id_col])
