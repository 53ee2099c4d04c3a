"""Accuracy of past forecasts against forecasts made on cut-off histories."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pandas as pd

from ohlcflow.operators import forecast as FC
from ohlcflow.operators.accuracy import walk_forward_accuracy
from ohlcflow.operators.indicators import indicators
from ohlcflow.plans import analysis, common, jobs
from ohlcflow.schemas import BAR_SCHEMA
from tests.compare import assert_frames_match


def bars_of(symbol, closes):
    start = datetime.date(2024, 1, 1)
    return [(symbol, start + datetime.timedelta(days=i), c, c, c, c, None, 100.0) for i, c in enumerate(closes)]


def test_small_histories(spark):
    rows = [*bars_of("A", [10.0, 12.0, 11.0]), *bars_of("ONE", [5.0]), *bars_of("TWO", [5.0, 6.0]),
            *bars_of("GAP", [None, None, 7.0, None, 7.0]), *bars_of("NONE", [None] * 4)]
    found = {(r.symbol, r.model): (r.n_scored, r.rmse, r.r2) for r in walk_forward_accuracy(spark.createDataFrame(rows, BAR_SCHEMA)).collect()}
    assert found["A", "next_day"] == (1, 1.0, None)
    assert found["A", "trend"][0] == 1 and np.isclose(found["A", "trend"][1], 3.0) and found["A", "trend"][2] is None
    for symbol in ("ONE", "TWO", "NONE"):
        assert found[symbol, "next_day"] == found[symbol, "trend"] == (0, None, None)
    assert found["GAP", "next_day"][0] == 2
    assert found["GAP", "trend"] == (1, 0.0, None)  # no line before the first close


def test_steps_equal_forecasts_of_cut_histories(spark):
    rng = np.random.default_rng(5)
    closes = 100 + np.cumsum(rng.normal(size=70))
    rows = []
    for i, close in enumerate(closes):
        low, high, opened = close - rng.random(), close + rng.random(), close + rng.normal() / 3
        given = None if i in (20, 33) else float(close)
        rows.append(("A", datetime.date(2024, 1, 1) + datetime.timedelta(days=i), float(opened), float(high), float(low), given, given, float(rng.integers(1000, 9000))))
    cut = spark.createDataFrame([(f"{n:03}", *row[1:]) for n in range(2, len(rows)) for row in rows[:n]], BAR_SCHEMA)
    first = indicators(cut).checkpoint()
    models = common.next_day_models(first, ["symbol"], first.select("symbol").distinct())
    next_day = FC.forecast_recursive(first, models, 1).where("predicted").select("symbol", "close").toPandas()
    trend = FC.forecast_trend(FC.fit_trend(cut), 1).select("symbol", "predicted_close").toPandas()
    found = walk_forward_accuracy(spark.createDataFrame(rows, BAR_SCHEMA)).toPandas().set_index("model")
    for model, forecasts in (("next_day", next_day), ("trend", trend)):
        steps = forecasts.sort_values("symbol").iloc[:, 1].to_numpy(float)
        actual = np.array([row[5] for row in rows[2:]], float)
        counted = ~np.isnan(actual)
        error = (steps - actual)[counted]
        assert found.n_scored[model] == counted.sum() == 66
        assert np.isclose(found.rmse[model], np.sqrt(np.mean(error ** 2)), rtol=1e-5)
        assert np.isclose(found.r2[model], 1 - np.mean(error ** 2) / np.var(actual[counted]), rtol=1e-5)


def test_outcomes_of_requests(spark, data_root):
    folder = os.path.join(data_root, "odd")
    bars = jobs.scan_bars(spark, folder).toPandas()[["symbol", "date", "close"]].dropna().rename(columns={"close": "actual_close"})
    made = [frame(spark, folder).toPandas().assign(mode=mode) for mode, frame in (("full", analysis.full_analysis), ("light", analysis.light_analysis))]
    plain = pd.concat(made)[["request_id", "mode", "symbol", "date", "predicted_close", "portfolio_value"]].merge(bars, on=["symbol", "date"])
    plain["actual_value"] = plain.portfolio_value / plain.predicted_close * plain.actual_close
    assert len(plain)
    assert_frames_match(analysis.forecast_outcomes(spark, folder).toPandas(), plain, ["request_id", "date"], rtol=1e-6)
