"""How much of a month was known when it was reported.

Rows arrive late and are corrected later, so a figure depends on the day it is
taken. A version of a delivery slice counts from its arrival until the next
version arrives; with both times on the row, one pass answers for all dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.columns import SLICE_KEYS, clean


def report_completeness(ad_stats: DataFrame, waits: tuple[int, ...] = (0, 7, 30)) -> DataFrame:
    """Per month and wait in days after its end: rows, cost and conversions known then and known now.

    ``cost_pct`` is the known share of the cost; corrections can take it above
    100, and it is null if the cost is 0. Rows without a date are left out.
    """
    versions = Window.partitionBy(*SLICE_KEYS).orderBy("ingested_at", "stat_id")
    dated = ad_stats.where(F.col("date").isNotNull()).select(
        F.trunc(F.to_date("date"), "month").alias("month"), "ingested_at", clean("cost").alias("cost"),
        clean("conversions").alias("conversions"), F.lead("ingested_at").over(versions).alias("replaced_at"))

    def figures(name: str, counted: Column) -> Column:
        return F.struct(
            F.count(F.when(counted, 1)).alias(f"{name}rows"),
            *[F.coalesce(F.sum(F.when(counted, F.col(c))), F.lit(0.0)).alias(f"{name}{c}") for c in ("cost", "conversions")])

    def report_time(wait: int) -> Column:
        return F.date_add(F.add_months("month", 1), wait).cast("timestamp_ntz")

    last = F.col("replaced_at").isNull()
    known = [(F.col("ingested_at") < report_time(w)) & (last | (F.col("replaced_at") >= report_time(w))) for w in waits]
    months = dated.groupBy("month").agg(figures("final_", last).alias("final"),
                                        *[figures("", k).alias(f"known{w}") for w, k in zip(waits, known)])
    reports = F.array(*[F.struct(F.lit(w).alias("wait_days"), report_time(w).alias("known_at"), F.col(f"known{w}").alias("known"))
                        for w in waits])
    listed = months.select("month", "final", F.inline(reports)).select("month", "wait_days", "known_at", "known.*", "final.*")
    return listed.withColumn("cost_pct", F.try_divide("cost", "final_cost") * 100)
