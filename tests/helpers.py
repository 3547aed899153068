"""Test helpers: a local Spark session and comparison against DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

TABLES = ["ad_stats", "upload_lines", "budget_plans", "scenarios"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``odd``...) under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_session() -> SparkSession:
    work = tempfile.mkdtemp(prefix="adlens-test-")
    spark = (SparkSession.builder.master("local[*]")
             .appName("adlens-tests")
             .config("spark.sql.shuffle.partitions", "8")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
             .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
             .config("spark.driver.memory", "8g")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return [_norm(x) for x in v.tolist()]
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26]
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]


def _sort_key(row, idx):
    return tuple((row[i] is None, str(row[i])) for i in idx)


def assert_matches_sql(got: DataFrame, sql: str, folder: str, key: list[str] | None = None,
                       rel: float = 1e-6, abs_tol: float = 1e-6, ordered: bool = False) -> int:
    """Assert a Spark result equals the rows of DuckDB ``sql`` over ``folder``.

    Columns are matched by name; rows by sorting on ``key`` (all columns if
    none). Returns the number of rows compared.
    """
    actual = got.toPandas()
    expected = duck(folder).sql(sql).df()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a_rows, e_rows = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a_rows) == len(e_rows), f"{len(a_rows)} rows, expected {len(e_rows)}"
    if not ordered:
        idx = [cols.index(k) for k in (key or cols)]
        a_rows.sort(key=lambda r: _sort_key(r, idx))
        e_rows.sort(key=lambda r: _sort_key(r, idx))
    for a, e in zip(a_rows, e_rows):
        for c, x, y in zip(cols, a, e):
            assert _close(x, y, rel, abs_tol), f"column {c}: {x!r} != {y!r}\nrow {a}\nexpected {e}"
    return len(a_rows)
