"""Categorical encoders with a fitted state that can score new rows.

Level tables stay distributed: codes come from global positions over the
distinct ``(column, value)`` pairs (see ``sequence.global_positions``), and
are attached by joins that adaptive execution broadcasts when the table is
small. Only per-column counts reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import clean
from adlens.operators.sequence import POSITION, global_positions
from adlens.session import SMALL_TABLE_ROWS, collect_small


def _stack_levels(df: DataFrame, columns: list[str], null_text: str | None) -> DataFrame:
    def text(c):
        v = F.col(c).cast("string")
        return F.coalesce(v, F.lit(null_text)) if null_text is not None else v
    pairs = F.array(*[F.struct(F.lit(i).alias("_c"), text(c).alias("value")) for i, c in enumerate(columns)])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()


@dataclass
class LabelEncoderModel:
    """Fitted levels: ``levels`` has ``(_c, value, code)``; ``columns[_c]`` names the column."""

    columns: list[str]
    levels: DataFrame
    level_counts: dict[str, int]
    null_text: str | None = "nan"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column by its level code (long). A value not seen in
        fitting gets the reserved code equal to the column's level count."""
        out = df
        for i, c in enumerate(self.columns):
            if c not in out.columns:
                continue
            lv = self.levels.where(F.col("_c") == i).select(F.col("value").alias("_lv"), F.col("code").alias("_code"))
            v = F.col(c).cast("string")
            if self.null_text is not None:
                v = F.coalesce(v, F.lit(self.null_text))
            keyed = out.withColumn("_key", v)
            joined = keyed.join(lv, keyed["_key"] == lv["_lv"], "left")
            code = F.when(F.col("_key").isNull(), F.lit(None).cast("long")).otherwise(
                F.coalesce(F.col("_code"), F.lit(self.level_counts.get(c, 0)).cast("long")))
            out = joined.withColumn(c, code).drop("_key", "_lv", "_code")
        return out

    def save(self, path: str) -> None:
        names = self.levels.sparkSession.createDataFrame(list(enumerate(self.columns)), "_c int, column string")
        self.levels.join(names, "_c").write.mode("errorifexists").parquet(path)


class LabelEncoder:
    """Codes each value by its 0-based rank among the column's distinct values
    in code-point order. With ``null_text`` a missing value is first replaced by
    that text and ranked like any other level."""

    def __init__(self, columns: list[str], null_text: str | None = "nan"):
        self.columns = columns
        self.null_text = null_text

    def fit(self, df: DataFrame) -> LabelEncoderModel:
        columns = [c for c in self.columns if c in df.columns]
        stacked = _stack_levels(df, columns, self.null_text)
        pos, _ = global_positions(stacked, ["_c", "value"])
        firsts = collect_small(pos.groupBy("_c").agg(F.min(POSITION).alias("first"), F.count(F.lit(1)).alias("n")),
                               SMALL_TABLE_ROWS)
        start = F.create_map(*[x for r in firsts for x in (F.lit(r["_c"]), F.lit(r["first"]))]) if firsts else None
        levels = pos.select("_c", "value", (F.col(POSITION) - F.try_element_at(start, F.col("_c"))).alias("code")) \
            if start is not None else pos.select("_c", "value", F.lit(None).cast("long").alias("code"))
        counts = {columns[r["_c"]]: r["n"] for r in firsts}
        return LabelEncoderModel(columns, levels, counts, self.null_text)


def encode_label(df: DataFrame, columns: list[str], null_text: str | None = "nan") -> DataFrame:
    return LabelEncoder(columns, null_text).fit(df).transform(df)


@dataclass
class TargetEncoderModel:
    """Per-level smoothed target means; ``stats`` has ``(_c, level, code)``."""

    columns: list[str]
    stats: DataFrame
    prior: float | None

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for i, c in enumerate(self.columns):
            st = self.stats.where(F.col("_c") == i).select(F.col("level").alias("_lv"), F.col("code").alias("_code"))
            joined = out.join(st, out[c].cast("string").eqNullSafe(st["_lv"]), "left")
            out = joined.withColumn(c, F.coalesce(F.col("_code"), F.lit(self.prior).cast("double"))) \
                .drop("_lv", "_code")
        return out

    def save(self, path: str) -> None:
        """Write the code of every level; a row without a column number holds the code of unseen levels."""
        unseen = self.stats.sparkSession.createDataFrame([(None, None, self.prior)], "_c int, level string, code double")
        self.stats.unionByName(unseen).write.parquet(path)


class TargetEncoder:
    """Replaces a level by ``w * level_mean + (1 - w) * prior`` with
    ``w = 1 / (1 + exp(-(n - min_samples) / smoothing))``. NULL is a level;
    rows with a missing target are encoded but not counted."""

    def __init__(self, columns: list[str], target: str, min_samples: float = 20.0, smoothing: float = 10.0):
        self.columns, self.target = columns, target
        self.min_samples, self.smoothing = min_samples, smoothing

    def fit(self, df: DataFrame) -> TargetEncoderModel:
        y = clean(self.target)
        prior = df.agg(F.avg(y).alias("p")).first()["p"]
        pairs = F.array(*[F.struct(F.lit(i).alias("_c"), F.col(c).cast("string").alias("level"))
                          for i, c in enumerate(self.columns)])
        stacked = df.select(F.inline(pairs), y.alias("_y"))
        stats = stacked.groupBy("_c", "level").agg(F.count("_y").alias("n"), F.avg("_y").alias("m"))
        w = 1.0 / (1.0 + F.exp(-(F.col("n") - self.min_samples) / self.smoothing))
        code = F.when(F.col("n") > 0, w * F.col("m") + (1.0 - w) * F.lit(prior)).otherwise(F.lit(prior))
        return TargetEncoderModel(self.columns, stats.select("_c", "level", code.cast("double").alias("code")), prior)


def encode_target(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    return TargetEncoder(columns, target).fit(df).transform(df)


def encode_onehot(df: DataFrame, columns: list[str], max_levels: int = 1000) -> DataFrame:
    """Replace each column by 0/1 columns ``{col}_{level}``, one per level except
    the first in sorted order; a missing value gives all zeros. The level list
    becomes the output schema, so it is capped at ``max_levels`` per column."""
    out = df
    for c in columns:
        levels = sorted(r[0] for r in collect_small(df.select(F.col(c).cast("string")).where(F.col(c).isNotNull())
                                                      .distinct(), max_levels))
        indicators, taken = {}, {name.lower() for name in out.columns}
        for pos, lv in enumerate(levels[1:], start=1):
            name = f"{c}_{lv}"
            if name.lower() in taken:
                # Column names resolve case-insensitively: keep case variants apart.
                name = f"{c}_{lv}_{pos}"
            taken.add(name.lower())
            indicators[name] = F.coalesce((F.col(c).cast("string") == F.lit(lv)).cast("int"), F.lit(0))
        out = out.withColumns(indicators).drop(c)
    return out
