"""Report text formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(c: Column, decimals: int) -> Column:
    """Number with a fixed count of decimals and no thousands separator; 'nan' for NULL."""
    # format_string prints a NULL argument as a truncated 'null', so branch first.
    return F.when(c.isNull(), F.lit("nan")).otherwise(F.format_string(f"%.{decimals}f", c))


def iso_date(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")
