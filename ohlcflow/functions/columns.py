"""Small column-expression helpers used across operators.

All of them build JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def nan_to_null(c: Column | str) -> Column:
    """Double column with NaN turned into NULL (NaN poisons averages and survives coalesce)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def direction(close: Column, open_: Column) -> Column:
    """1 for a rising bar, -1 for a falling one, 0 when flat, NULL when either side is NULL."""
    return (
        F.when(close > open_, F.lit(1))
        .when(close < open_, F.lit(-1))
        .when(close == open_, F.lit(0))
        .cast("int")
    )


def dot(coefficients: Column, values: Column) -> Column:
    """Sum of coefficient times value over two equally long double arrays."""
    return F.aggregate(
        F.zip_with(coefficients, values, lambda c, v: c * v),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.when(den.isNotNull() & (den != 0), num / den)
