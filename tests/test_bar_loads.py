"""Bar tables under corrections, new raw bars, stopped writes and empty input."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ohlcflow.plans import common
from ohlcflow.schemas import BAR_UPDATES_SCHEMA, DAILY_BARS_SCHEMA
from ohlcflow.sources import storage as S

DAY = dt.date(2026, 1, 5)
AT = dt.datetime(2026, 1, 10)


def bar(symbol, day, close=10.0, months=0):
    return (symbol, DAY + dt.timedelta(day), close, close + 1, close - 1, close, close, 5, AT + dt.timedelta(31 * months))


@pytest.fixture
def folder(spark, tmp_path):
    def write(bars, updates=()):
        spark.createDataFrame(bars, DAILY_BARS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/daily_bars.parquet")
        rows = [(i, s, DAY + dt.timedelta(d), a, *[c] * 5, None if c is None else 7, AT) for i, (s, d, a, c) in enumerate(updates)]
        spark.createDataFrame(rows, BAR_UPDATES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/bar_updates.parquet")
        return str(tmp_path)
    return write


def keys(df):
    return sorted((r["symbol"], (r["date"] - DAY).days, r["close"]) for r in df.collect())


def test_uris_are_hashed_as_given(spark, monkeypatch, tmp_path):
    before = S.table_path(spark, "hdfs://store/bars", "bars")
    monkeypatch.chdir(tmp_path)
    assert S.table_path(spark, "hdfs://store/bars", "bars") == before
