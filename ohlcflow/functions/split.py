"""Deterministic, partitioning-independent train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TRAIN_FRACTION = 0.8


def split_bucket(symbol: Column, date: Column, seed: int = DEFAULT_SEED) -> Column:
    """Uniform value in [0, 1) from the MD5 of 'seed:symbol:YYYY-MM-DD'.

    The first 8 hex digits of the digest are read as an unsigned 32-bit
    integer and divided by 2^32.  The value depends only on the row's key, so
    the split is the same on any number of partitions and in any row order.
    """
    text = F.concat(F.lit(f"{seed}:"), symbol, F.lit(":"), F.date_format(date, "yyyy-MM-dd"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(float(2 ** 32))


def split_label(symbol: Column, date: Column, seed: int = DEFAULT_SEED,
                train_fraction: float = DEFAULT_TRAIN_FRACTION) -> Column:
    """'train' for about ``train_fraction`` of the keys, 'test' for the rest."""
    return F.when(split_bucket(symbol, date, seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
