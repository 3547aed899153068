"""Ordered operators over one global sequence, without a single-task window.

A window with no partition key runs in one task, whatever the cluster size.
Instead we:

1. range-partition the rows on the order key and sort within partitions, so
   every partition holds one contiguous, ordered slice of the sequence;
2. number rows inside each partition and checkpoint that numbering to the
   shared work folder, so a lost executor cannot renumber rows;
3. add each partition's offset (one count per partition, a table bounded by
   the partition count) to get a global 0-based position;
4. cut positions into blocks and copy the last ``lookback`` rows of each block
   into the next one, so a window partitioned by block sees every row it
   looks back to; copied rows are dropped after the window runs.

Range bounds split on the full composite key, so a hot date or key is spread
over several partitions instead of landing in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.columns import clean
from adlens.session import work_dir

POSITION = "_pos"
BLOCK_ROWS = 1_000_000


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def global_positions(df: DataFrame, order_cols: list[str], num_partitions: int | None = None
                     ) -> tuple[DataFrame, int]:
    """Add ``_pos``, the 0-based position of each row in ``order_cols`` order.

    ``order_cols`` must form a total order (ties would make positions
    arbitrary). Returns the frame, materialised in the work folder, and the
    row count.
    """
    work_dir(df.sparkSession)
    parts = _partitions(df, num_partitions)
    pid = F.spark_partition_id().cast("long")
    ranged = (df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in order_cols])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_cols])
              .withColumn("_part", pid)
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33)))
    ranged = ranged.checkpoint(eager=True)
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, count in counts:
        offsets += [F.lit(part), F.lit(total)]
        total += count
    if not offsets:
        return ranged.withColumn(POSITION, F.lit(None).cast("long")).drop("_part", "_local"), 0
    offset_map = F.create_map(*offsets)
    pos = ranged.withColumn(POSITION, F.col("_local") + F.try_element_at(offset_map, F.col("_part")))
    return pos.drop("_part", "_local"), total


def windowed_over_sequence(df: DataFrame, order_cols: list[str], lookback: int,
                           build: Callable[[Window], dict[str, Column]],
                           num_partitions: int | None = None,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Apply window columns from ``build(w)`` over one ordered sequence.

    ``w`` orders rows by global position; frames may look back at most
    ``lookback`` rows. The result keeps every input column plus the built
    columns, one row per input row.
    """
    pos, n = global_positions(df, order_cols, num_partitions)
    parts = _partitions(df, num_partitions)
    block = max(lookback, 1, min(math.ceil(max(n, 1) / parts), block_rows))
    last_block = (n - 1) // block if n else 0
    p = F.col(POSITION)
    main = pos.withColumns({"_block": F.floor(p / block).cast("long"), "_halo": F.lit(False)})
    frames = main
    if lookback > 0 and last_block > 0:
        halo = (pos.where((F.pmod(p, F.lit(block)) >= block - lookback) & (F.floor(p / block) < last_block))
                .withColumns({"_block": F.floor(p / block).cast("long") + 1, "_halo": F.lit(True)}))
        frames = main.unionByName(halo)
    w = Window.partitionBy("_block").orderBy(POSITION)
    out = frames.withColumns(build(w)).where(~F.col("_halo"))
    return out.drop("_block", "_halo")


def lag_columns(columns: list[str], lags: list[int]) -> Callable[[Window], dict[str, Column]]:
    """``{c}_lag_{k}``: the value ``k`` rows earlier as double, 0 when there is
    no such row or the value is missing."""
    def build(w: Window) -> dict[str, Column]:
        return {f"{c}_lag_{k}": F.coalesce(F.lag(clean(c), k).over(w), F.lit(0.0))
                for c in columns for k in lags}
    return build


def rolling_columns(columns: list[str], windows: list[int]) -> Callable[[Window], dict[str, Column]]:
    """Trailing means and sample standard deviations over the current row and
    the ``n - 1`` rows before it, skipping missing values (0 when undefined)."""
    def build(w: Window) -> dict[str, Column]:
        out = {}
        for c in columns:
            for n in windows:
                frame = w.rowsBetween(-(n - 1), 0)
                out[f"{c}_rolling_mean_{n}"] = F.coalesce(F.avg(clean(c)).over(frame), F.lit(0.0))
        for c in columns:
            for n in windows:
                frame = w.rowsBetween(-(n - 1), 0)
                std = F.stddev_samp(clean(c)).over(frame)
                out[f"{c}_rolling_std_{n}"] = F.coalesce(F.nanvl(std, F.lit(None)), F.lit(0.0))
        return out
    return build


def adstock_columns(columns: list[str], decays: list[float], max_lag: int = 7
                    ) -> Callable[[Window], dict[str, Column]]:
    """``{c}_adstock_{100d}`` = sum of ``x[i-l] * d**l`` for ``l = 0..max_lag``.

    Finite and not normalised. Positions before the first row count as 0; a
    missing value inside the frame makes the result NULL.
    """
    def build(w: Window) -> dict[str, Column]:
        out = {}
        for c in columns:
            for d in decays:
                expr = clean(c)
                for lag in range(1, max_lag + 1):
                    expr = expr + F.lag(clean(c), lag, 0.0).over(w) * F.lit(d ** lag)
                out[f"{c}_adstock_{round(d * 100)}"] = expr
        return out
    return build


def contiguous_folds(df: DataFrame, order_cols: list[str], k: int = 5,
                     num_partitions: int | None = None) -> DataFrame:
    """Assign ``k`` contiguous folds in ``order_cols`` order: with ``n`` rows the
    first ``n mod k`` folds hold one extra row. Adds ``fold`` (int)."""
    pos, n = global_positions(df, order_cols, num_partitions)
    q, r = divmod(n, k)
    p = F.col(POSITION)
    big = r * (q + 1)
    if q == 0:
        fold = p
    else:
        fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(F.lit(r) + F.floor((p - big) / q))
    return pos.withColumn("fold", fold.cast("int")).drop(POSITION)
