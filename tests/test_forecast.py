"""Recursive and trend forecasts on hand-built series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ohlcflow.operators import forecast as FC
from ohlcflow.operators import indicators as I
from ohlcflow.schemas import BAR_SCHEMA, INDICATOR_COLUMNS

MODEL = "symbol string, intercept double, coefficients array<double>"


def history(spark, closes, symbol="FC", end=dt.date(2024, 1, 5), volume=300.0):
    start = end - dt.timedelta(days=len(closes) - 1)
    rows = [(symbol, start + dt.timedelta(days=i), float(c), float(c), float(c), float(c), float(c), volume)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_supplied_model_example(spark):
    first = I.indicators(history(spark, [10, 12, 11]))
    models = spark.createDataFrame([("FC", 1.0, [0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0])], MODEL)
    out = FC.forecast_recursive(first, models, 3).where("predicted").orderBy("date").toPandas()
    assert [d.isoformat() for d in out.date] == ["2024-01-06", "2024-01-07", "2024-01-08"]
    assert out.close.round(6).tolist() == [12.0, 12.25, 12.45]
    assert out.open.round(6).tolist() == [11.0, 12.0, 12.25]
    assert out.high.round(6).tolist() == [12.0, 12.25, 12.45]
    assert out.low.round(6).tolist() == [11.0, 12.0, 12.25]
    assert set(out.volume) == {300.0}


def test_fold_equals_full_recomputation(spark):
    """Each predicted row's indicators equal a window pass over history plus predictions."""
    closes = [100 + ((i * 37) % 11) - 5 + 0.1 * i for i in range(230)]
    first = I.indicators(history(spark, closes))
    coefs = [0.1, 0.05, 0.05, 0.0, 0.3, 0.2, 0.01, 0.15, 0.15]
    models = spark.createDataFrame([("FC", -0.5, coefs)], MODEL)
    for days in (1, 7, 60):
        fc = FC.forecast_recursive(first, models, days)
        bars = fc.select("symbol", "date", "open", "high", "low", "close", "adj_close", "volume")
        recomputed = I.indicators(bars).toPandas().set_index("date").sort_index()
        got = fc.toPandas().set_index("date").sort_index()
        assert got.predicted.sum() == days
        for c in INDICATOR_COLUMNS:
            assert got[c].to_numpy() == pytest.approx(recomputed[c].to_numpy(), rel=1e-12, abs=1e-9), c


def test_short_histories(spark):
    one = I.indicators(history(spark, [10], symbol="ONE"))
    zero = spark.createDataFrame([("ONE", 0.0, [0.0] * 9)], MODEL)
    out = FC.forecast_recursive(one, zero, 4).where("predicted").toPandas()
    assert out.close.tolist() == [0.0] * 4


def test_trend_and_portfolio(spark):
    trend = FC.fit_trend(history(spark, [10, 12, 11]))
    t = trend.first()
    assert (t["slope"], t["intercept"]) == (pytest.approx(0.5), pytest.approx(10.5))
    fc = FC.forecast_trend(trend, 2).orderBy("date")
    value = FC.portfolio_value(F.lit(10000.0), F.col("last_close"), F.col("predicted_close"))
    rows = fc.select("predicted_close", "rsi", value.alias("v")).collect()
    assert [r["predicted_close"] for r in rows] == [pytest.approx(12.0), pytest.approx(12.5)]
    assert [round(r["v"], 6) for r in rows] == [10909.090909, 11363.636364]
    assert {r["rsi"] for r in rows} == {50.0}


def test_zero_close_gives_null_value(spark):
    row = spark.range(1).select(FC.portfolio_value(F.lit(1000.0), F.lit(0.0), F.lit(5.0)).alias("v")).first()
    assert row["v"] is None


def test_forecasts_of_many_symbols_are_spread_over_tasks(spark):
    bars = history(spark, [10, 12, 11]).withColumn("symbol", F.explode(F.array(*[F.lit(f"S{i}") for i in range(40)])))
    first = I.indicators(bars)
    models = first.select("symbol", F.lit(1.0).alias("intercept"), F.array_repeat(F.lit(0.0), 9).alias("coefficients")).distinct()
    predicted = FC.fold_forecast(FC.forecast_state(first), models, 2)
    assert predicted.select(F.spark_partition_id()).distinct().count() > 4
