"""Readers for the analysis tables and general file sources.

Paths are always arguments. Parquet is the default; CSV and JSON readers take
an explicit schema when one is known so that no inference pass is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AD_STATS_SCHEMA = T.StructType([
    T.StructField("stat_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("platform", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("ad_group", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("placement", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("video_views", T.LongType()),
    T.StructField("engagements", T.LongType()),
    T.StructField("reach", T.LongType()),
    T.StructField("conversions", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_ad_stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_stats")


def scan_file(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Read a campaign file by its case-sensitive suffix: .csv, .parquet or .json.

    CSV files have a header and ``"`` quoting; JSON files are JSON Lines unless
    ``multiLine=True`` is passed. Any other suffix raises ``ValueError``.
    """
    if path.endswith(".csv"):
        reader = spark.read.option("header", True).option("escape", '"')
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.options(**options).csv(path)
    if path.endswith(".parquet"):
        return spark.read.options(**options).parquet(path)
    if path.endswith(".json"):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.options(**options).json(path)
    raise ValueError(f"unsupported file format: {path}")


def _day_start(value: dt.date | str | None) -> dt.datetime | None:
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return dt.datetime(value.year, value.month, value.day)
