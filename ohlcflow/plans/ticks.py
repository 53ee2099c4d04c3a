"""Batch jobs over the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.operators import ticks as TK
from ohlcflow.plans import common as C
from ohlcflow.sources.ticks import read_ticks


def tick_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up or down against the symbol's previous tick, each tick_id once."""
    return TK.tick_direction(TK.distinct_ticks(read_ticks(spark, C.source(data_dir, "ticks"))))


def last_n_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's 50 latest ticks, rank 1 for the latest."""
    return TK.last_n_ticks(TK.distinct_ticks(read_ticks(spark, C.source(data_dir, "ticks"))))


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars built from the good ticks of each symbol and UTC day, beside the provider's bars.

    A heavily traded symbol is combined before the shuffle, so no task sees all of its ticks.
    """
    bars = TK.daily_bars(read_ticks(spark, C.source(data_dir, "ticks")))
    provider = C.bars(spark, data_dir).select(
        "symbol", "date", *[F.col(c).alias(f"provider_{c}") for c in ("open", "high", "low", "close", "volume")])
    return bars.join(provider, ["symbol", "date"], "left")
