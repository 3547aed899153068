"""Data-quality, cleaning and encoding jobs over the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.columns import DIMENSIONS, MEASURES
from adlens.operators import cleaning, encoding, quality
from adlens.operators.current import distinct_by_id
from adlens.plans.delivery import current_ad_stats
from adlens.plans.reference_sql import CURRENT_ROWS_CTE
from adlens.sources.tables import read_ad_stats

# Columns of the export and their Spark type names, in table order.
EXPORT_COLUMNS = [
    ("stat_id", "bigint"), ("date", "timestamp_ntz"), ("platform", "string"), ("campaign", "string"),
    ("ad_group", "string"), ("device", "string"), ("placement", "string"), ("impressions", "bigint"),
    ("clicks", "bigint"), ("cost", "double"), ("video_views", "bigint"), ("engagements", "bigint"),
    ("reach", "bigint"), ("conversions", "double"), ("revenue", "double"), ("ingested_at", "timestamp_ntz"),
]


def _v(col: str, typ: str) -> str:
    """DuckDB value with NaN as NULL for floating columns."""
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END" if typ == "double" else col


def _missing_sql(col: str, typ: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if typ == "double" else f"{col} IS NULL"


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column profile of the raw export: type, nulls, distinct values, range, mean and spread."""
    return quality.quality_profile(read_ad_stats(spark, folder))


def _profile_sql() -> str:
    parts = []
    for c, t in EXPORT_COLUMNS:
        numeric = t in ("bigint", "double")
        v = _v(c, t)
        if numeric:
            stats = (f"CAST(min({v}) AS DOUBLE) AS min, CAST(max({v}) AS DOUBLE) AS max, "
                     f"CAST(avg({v}) AS DOUBLE) AS mean, "
                     f"CAST(stddev_samp({v} - (SELECT min({v}) FROM ad_stats)) AS DOUBLE) AS std")
        else:
            stats = ("CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, "
                     "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std")
        parts.append(
            f"SELECT '{c}' AS column, '{t}' AS dtype, CAST(count_if({_missing_sql(c, t)}) AS BIGINT) AS null_count, "
            f"count_if({_missing_sql(c, t)}) * 100.0 / count(*) AS null_pct, "
            f"CAST(count(DISTINCT {v}) AS BIGINT) AS unique_count, "
            f"CAST((SELECT count(*) FROM ad_stats) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_stats)) "
            f"AS BIGINT) AS duplicate_count, {stats} FROM ad_stats")
    return "\nUNION ALL\n".join(parts)


QUALITY_PROFILE_SQL = _profile_sql()


def quality_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap profile for very large exports: exact null counts, approximate distinct counts."""
    return quality.quality_profile_approx(read_ad_stats(spark, folder))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row, column and duplicate-row counts of the raw export and its columns with nulls."""
    return quality.quality_summary(read_ad_stats(spark, folder))


def _summary_sql() -> str:
    items = ", ".join(f"CASE WHEN count_if({_missing_sql(c, t)}) > 0 THEN '{c}' END" for c, t in EXPORT_COLUMNS)
    return (f"SELECT CAST(count(*) AS BIGINT) AS rows, CAST({len(EXPORT_COLUMNS)} AS BIGINT) AS columns, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_stats)) AS BIGINT) AS duplicate_rows, "
            f"list_filter([{items}], lambda x: x IS NOT NULL) AS columns_with_nulls FROM ad_stats")


QUALITY_SUMMARY_SQL = _summary_sql()


def zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure, rows more than three standard deviations from the mean (mean-filled)."""
    return quality.zscore_outliers(read_ad_stats(spark, folder))


def _zscore_sql() -> str:
    parts = []
    for c in MEASURES:
        t = dict(EXPORT_COLUMNS)[c]
        v = _v(c, t)
        parts.append(
            f"SELECT '{c}' AS column, CAST(count_if(abs({v} - s.m) / s.sd > 3) AS BIGINT) AS outlier_count "
            f"FROM ad_stats, (SELECT avg({v}) AS m, sqrt(var_pop({v}) * count({v}) / count(*)) AS sd "
            f"FROM ad_stats) s WHERE s.sd > 0")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE outlier_count > 0"


ZSCORE_OUTLIERS_SQL = _zscore_sql()


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every export column, numerical or categorical, from its type alone."""
    return quality.column_roles(read_ad_stats(spark, folder))


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns are too sparse to keep: null share above one half after de-duplication."""
    return cleaning.sparse_column_report(read_ad_stats(spark, folder), 0.5)


def _sparse_sql() -> str:
    parts = [f"SELECT '{c}' AS column, count_if({_missing_sql(c, t)}) * 1.0 / count(*) AS null_fraction, "
             f"count_if({_missing_sql(c, t)}) * 1.0 / count(*) > 0.5 AS dropped FROM d"
             for c, t in EXPORT_COLUMNS]
    return "WITH d AS (SELECT DISTINCT * FROM ad_stats)\n" + "\nUNION ALL\n".join(parts)


DROP_SPARSE_COLUMNS_SQL = _sparse_sql()


def clean_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Default cleaning: drop duplicate rows, then mostly-null columns, then rows with any null."""
    return cleaning.clean_table(read_ad_stats(spark, folder))





def fill_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing measures filled with the column mean (re-sent copies counted once)."""
    return cleaning.fill_mean(distinct_by_id(read_ad_stats(spark, folder)), MEASURES)


def _fill_sql(stat: str) -> str:
    sel = []
    for c, t in EXPORT_COLUMNS:
        if c in MEASURES:
            sel.append(f"coalesce(CAST({_v(c, t)} AS DOUBLE), (SELECT {stat}({_v(c, t)}) FROM d)) AS {c}")
        else:
            sel.append(c)
    return "WITH d AS (SELECT DISTINCT ON (stat_id) * FROM ad_stats)\nSELECT " + ", ".join(sel) + " FROM d"


FILL_MEAN_SQL = _fill_sql("avg")


def fill_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing measures filled with the exact column median (re-sent copies counted once)."""
    return cleaning.fill_median(distinct_by_id(read_ad_stats(spark, folder)), MEASURES)


FILL_MEDIAN_SQL = _fill_sql("median")


def fill_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values of every column filled with its most frequent value, ties to the smallest."""
    df = distinct_by_id(read_ad_stats(spark, folder))
    return cleaning.fill_mode(df, [c for c in df.columns if c != "stat_id"])


def _mode_sql() -> str:
    sel = []
    for c, t in EXPORT_COLUMNS:
        if c == "stat_id":
            sel.append(c)
            continue
        v = _v(c, t)
        sub = (f"(SELECT v FROM (SELECT {v} AS v, count(*) AS k FROM d WHERE {v} IS NOT NULL GROUP BY 1) "
               f"ORDER BY k DESC, v ASC LIMIT 1)")
        sel.append(f"coalesce({v}, {sub}) AS {c}")
    return "WITH d AS (SELECT DISTINCT ON (stat_id) * FROM ad_stats)\nSELECT " + ", ".join(sel) + " FROM d"


FILL_MODE_SQL = _mode_sql()


def finite_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of the rows where every measure is present and finite."""
    return cleaning.finite_rows(distinct_by_id(read_ad_stats(spark, folder)), MEASURES)


def _finite_sql() -> str:
    cond = " AND ".join(f"{c} IS NOT NULL AND isfinite(CAST({c} AS DOUBLE))" for c in MEASURES)
    return ("WITH d AS (SELECT DISTINCT ON (stat_id) * FROM ad_stats)\nSELECT stat_id, "
            + ", ".join(MEASURES) + f" FROM d WHERE {cond}")


FINITE_ROWS_SQL = _finite_sql()


def preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the export, then replace categorical columns by sorted-level codes."""
    from adlens.plans.modeling import preprocess_frame

    df, _ = preprocess_frame(read_ad_stats(spark, folder))
    return df





def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each categorical value of the current rows replaced by its sorted-level rank."""
    rows = current_ad_stats(spark, folder)
    return encoding.encode_label(rows.select("stat_id", *DIMENSIONS), DIMENSIONS, "nan")


def _encode_label_sql() -> str:
    sel = ", ".join(f"CAST(dense_rank() OVER (ORDER BY coalesce({c}, 'nan')) - 1 AS BIGINT) AS {c}"
                    for c in DIMENSIONS)
    return CURRENT_ROWS_CTE + f"\nSELECT stat_id, {sel} FROM cur"


ENCODE_LABEL_SQL = _encode_label_sql()


def encode_target(spark: SparkSession, folder: str) -> DataFrame:
    """Platform, device and placement replaced by smoothed mean conversions of their level."""
    rows = current_ad_stats(spark, folder).select("stat_id", "platform", "device", "placement", "conversions")
    cols = ["platform", "device", "placement"]
    return encoding.encode_target(rows, cols, "conversions").select("stat_id", *cols)


def _encode_target_sql() -> str:
    ctes, sel = [], []
    for c in ["platform", "device", "placement"]:
        ctes.append(f"s_{c} AS (SELECT {c} AS lv, count(y) AS n, avg(y) AS m FROM r GROUP BY {c})")
        w = f"(1.0 / (1.0 + exp(-(s_{c}.n - 20) / 10.0)))"
        sel.append(f"(SELECT CASE WHEN s_{c}.n > 0 THEN {w} * s_{c}.m + (1 - {w}) * p.prior ELSE p.prior END "
                   f"FROM s_{c} WHERE s_{c}.lv IS NOT DISTINCT FROM r.{c}) AS {c}")
    return (CURRENT_ROWS_CTE + ",\nr AS (SELECT stat_id, platform, device, placement, "
            "CASE WHEN isnan(conversions) THEN NULL ELSE conversions END AS y FROM cur),\n"
            "p AS (SELECT avg(y) AS prior FROM r),\n" + ",\n".join(ctes)
            + "\nSELECT stat_id, " + ", ".join(sel) + " FROM r, p")


ENCODE_TARGET_SQL = _encode_target_sql()


def encode_onehot(spark: SparkSession, folder: str) -> DataFrame:
    """Platform, device and placement of the current rows as 0/1 indicator columns."""
    rows = current_ad_stats(spark, folder).select("stat_id", "platform", "device", "placement")
    return encoding.encode_onehot(rows, ["platform", "device", "placement"])
