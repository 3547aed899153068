"""A current table of the export, kept by merges and Structured Streaming.

The table holds exactly one version of each delivery slice: the latest
arrival, ties to the larger ``stat_id``. It lies in two folders: ``rows``
holds what each merge wrote, by delivery day, and ``log`` names the merge
that holds the current rows of each day. A merge rewrites only the days its
batch touches:

1. the current rows of those days are read (partition pruning) and merged
   with the batch;
2. the result is written beside the rows that it replaces;
3. one small file, added to the log last, makes it the current one.

A merge that is stopped before the third step has changed nothing. Replaced
rows stay on disk until the folders that the log no longer names are deleted.

The rule picks the same row whatever the batch order or split, so replaying
a batch (after a failure, or a restarted stream) changes nothing. Streams use
``foreachBatch`` with a checkpoint location; hourly totals are recomputed
from the current table for the hours a batch touched.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.columns import SLICE_KEYS, clean
from adlens.operators.current import current_rows
from adlens.sources.tables import AD_STATS_SCHEMA

DAY = "_day"
ROWS_SCHEMA = T.StructType([*AD_STATS_SCHEMA.fields, T.StructField("merge", T.StringType()), T.StructField(DAY, T.StringType())])
LOG_SCHEMA = f"step long, merge string, {DAY} string"


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    """Which merge holds the current rows of each day, or None before the first merge."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise  # a table that cannot be read is not an empty one
    return log.groupBy(DAY).agg(F.max_by("merge", "step").alias("merge"), F.max("step").alias("step"))


def _stored(spark: SparkSession, path: str, log: DataFrame) -> DataFrame:
    rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{path}/rows")
    return rows.join(log.select("merge", DAY), ["merge", DAY]).drop("merge")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    log = _log(spark, path)
    if log is None:
        raise ValueError(f"nothing was merged into {path} yet")
    return _stored(spark, path, log).drop(DAY)


def _day() -> Column:
    """The delivery day as text; rows without a date share one."""
    return F.coalesce(F.to_date("date").cast("string"), F.lit("none"))


def _latest_by_day(rows: DataFrame) -> DataFrame:
    """Current rows with the day column, range-partitioned by (day, slice).

    One shuffle does both jobs: the range partitioning clusters each slice in
    one task, as the window needs, and gives each task a contiguous run of
    days, so the partitioned write opens few files per task. Slice keys after
    the day spread a heavy day over many tasks.
    """
    keys = [DAY, *SLICE_KEYS]
    keyed = rows.withColumn(DAY, _day())
    return current_rows(keyed.repartitionByRange(*keys), keys=keys)


def merge_into_current(batch: DataFrame, path: str) -> None:
    """Merge export rows into the current table at ``path`` (created if absent)."""
    spark = batch.sparkSession
    batch = batch.select([f.name for f in AD_STATS_SCHEMA.fields])
    days, log, step = batch.select(_day().alias(DAY)).distinct(), _log(spark, path), 0
    if log is not None:
        step = log.agg(F.max("step")).first()[0] + 1
        touched = _stored(spark, path, log.join(days, DAY, "left_semi"))
        batch = touched.drop(DAY).unionByName(batch)
    merge = uuid.uuid4().hex
    _latest_by_day(batch).write.partitionBy(DAY).parquet(f"{path}/rows/merge={merge}")
    _record(days, merge, step, path)


def _record(days: DataFrame, merge: str, step: int, path: str) -> None:
    """Make a merge the current one for its days: a single file, which is there as a whole or not at all."""
    entries = days.select(F.lit(step).cast("long").alias("step"), F.lit(merge).alias("merge"), DAY)
    entries.coalesce(1).write.mode("append").parquet(f"{path}/log")


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Per (delivery hour, platform): slices, spend, impressions and clicks."""
    return (rows.where(F.col("date").isNotNull())
            .groupBy("date", "platform")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(clean("cost")).alias("cost"),
                 F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))


def refresh_hourly_totals(batch: DataFrame, current_path: str, totals_path: str) -> None:
    """Recompute the totals of the days of a batch from the current table.

    If it is stopped half-way, the stream delivers the batch again and the same days are recomputed.
    """
    spark = batch.sparkSession
    days = batch.where("date is not null").select(_day().alias(DAY)).distinct()
    rows = _stored(spark, current_path, _log(spark, current_path).join(days, DAY, "left_semi"))
    (hourly_totals(rows).withColumn(DAY, _day())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(totals_path))


def start_current_stream(spark: SparkSession, source_path: str, current_path: str, checkpoint: str,
                         totals_path: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start a stream that reads export files under ``source_path`` and merges
    every micro-batch into the current table (and hourly totals, if a path is
    given). Returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(AD_STATS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after a failure merges to the same table, so the
        # at-least-once delivery of foreachBatch still applies each row once.
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            merge_into_current(batch, current_path)
            if totals_path:
                refresh_hourly_totals(batch, current_path, totals_path)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_to_end(spark: SparkSession, source_path: str, current_path: str, checkpoint: str,
                      totals_path: str | None = None, max_files_per_trigger: int | None = None) -> None:
    query = start_current_stream(spark, source_path, current_path, checkpoint, totals_path, max_files_per_trigger)
    query.awaitTermination()


def read_hourly_totals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(DAY)

