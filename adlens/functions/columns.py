"""Column expressions shared by the operators.

Everything here builds a ``Column``; nothing runs a job. Expressions stay
inside Spark's whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that identify one delivery slice of the hourly export.
SLICE_KEYS = ["date", "platform", "campaign", "ad_group", "device", "placement"]

# Numeric delivery measures of the export, in table order.
MEASURES = [
    "impressions", "clicks", "cost", "video_views",
    "engagements", "reach", "conversions", "revenue",
]

# Categorical dimensions of the export.
DIMENSIONS = ["platform", "campaign", "ad_group", "device", "placement"]

# Default model inputs and label.
MODEL_FEATURES = ["impressions", "clicks", "cost", "engagements", "reach"]
TARGET = "conversions"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """The value with NaN turned into NULL (Spark treats NaN as a number)."""
    x = col_of(c)
    return F.nanvl(x.cast("double"), F.lit(None).cast("double"))


def present(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    return clean(c).isNotNull()


def finite(c: str | Column) -> Column:
    """True when the value is present and not +/- infinity."""
    x = clean(c)
    return x.isNotNull() & (F.abs(x) < F.lit(math.inf))


def all_finite(cols: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(c)
    return cond


def ratio(num: str | Column, den: str | Column, smoothing: float = 1.0, scale: float = 1.0) -> Column:
    """``num / (den + smoothing) * scale`` as double; NULL on a missing input
    or a zero denominator (never an ANSI error)."""
    d = clean(den) + F.lit(float(smoothing))
    return F.try_divide(clean(num), d) * F.lit(float(scale))


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_floating_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))
