"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import scratch_path


def _toward_least(pairs: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself.

    With ``both_ways`` only greater neighbours move, else all of the smaller ones: done in turn,
    the two steps turn every component into a star around its least node.
    """
    if both_ways:
        pairs = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    near = pairs.join(least, "a")
    if both_ways:
        return near.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
    moved = near.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``a``, ``b`` (long) to rows ``node``, ``component``: the least node that it reaches.

    Components' least nodes have no row of their own. Repeated links and links of a node with
    itself change nothing; links with a null are ignored. Each round is written to the shared
    work folder, so a lost executor costs at most one round.
    """
    spark = links.sparkSession
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        path = scratch_path(spark, "components")
        stars.write.parquet(path)
        stars = spark.read.parquet(path)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        stars = _toward_least(_toward_least(stars, both_ways=True), both_ways=False)
