"""Model metrics, analyses, backtests and signals against plain NumPy and pandas calculations."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pandas as pd
import pytest

from ohlcflow.operators.accuracy import backtest, model_accuracy
from ohlcflow.operators.regression import solve_normal_equations
from ohlcflow.operators import accuracy
from ohlcflow.operators.signals import trading_signals
from ohlcflow.plans import analysis, jobs
from ohlcflow.schemas import BAR_COLUMNS, BAR_SCHEMA, DAILY_BARS_SCHEMA, FEATURE_COLUMNS, MODEL_SPECS_SCHEMA
from ohlcflow.sources.bars import sound_adjusted_bars
from tests.compare import assert_frames_match
from tests.test_forecast_jobs import append_bar, frame, with_indicators

KEY = ["symbol", "date"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, folder):
    """Indicator rows with their split and the next close."""
    rows = frame(jobs.indicators(spark, folder)).merge(frame(jobs.train_test_split(spark, folder)), on=KEY).sort_values(KEY)
    return rows.assign(next_close=rows.groupby("symbol").close.shift(-1))


def plain_fit(features, label):
    """``intercept, coefficients`` by least squares over scaled columns."""
    x, y = np.asarray(features, float), np.asarray(label, float)
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), np.inf)
    slopes = np.linalg.lstsq((x - x.mean(axis=0)) / scale, y - y.mean(), rcond=1e-9)[0] / scale
    return pd.Series({"intercept": y.mean() - slopes @ x.mean(axis=0), "coefficients": slopes})


def predict(model, features):
    return model.intercept + np.asarray(features, float) @ model.coefficients


def metrics(prediction, label):
    error = np.mean((prediction - label) ** 2)
    return {"rmse": np.sqrt(error), "r2": 1 - error / np.var(label)}


def test_metrics_of_the_same_day_model(spark, folder, rows):
    rmse = jobs.eval_rmse(spark, folder).toPandas().set_index("symbol")
    r2 = jobs.eval_r2(spark, folder).toPandas().set_index("symbol").r2
    assert set(rmse.index) == set(r2.index) == set(rows.symbol)
    compared = 0
    for symbol, own in rows.groupby("symbol"):
        train, test = own[own.split == "train"], own[own.split == "test"]
        assert rmse.n_test[symbol] == len(test)
        if not len(test):
            assert np.isnan(rmse.rmse[symbol]) and np.isnan(r2[symbol])
        elif len(train) > 300:
            plain = metrics(predict(plain_fit(train[FEATURE_COLUMNS], train.close), test[FEATURE_COLUMNS]), test.close)
            assert np.isclose(rmse.rmse[symbol], plain["rmse"], rtol=1e-4) and np.isclose(r2[symbol], plain["r2"], rtol=1e-6)
            compared += 1
    assert compared > 3


def test_pooled_fit(spark, folder, rows):
    (found,) = jobs.pooled_same_day_fit(spark, folder).collect()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    model = plain_fit(train[FEATURE_COLUMNS], train.close)
    plain = metrics(predict(model, test[FEATURE_COLUMNS]), test.close)
    assert (found.n_train, found.n_test) == (len(train), len(test))
    assert np.allclose(found.coefficients, model.coefficients, rtol=1e-4, atol=1e-9)
    assert np.isclose(found.rmse, plain["rmse"], rtol=1e-5) and np.isclose(found.r2, plain["r2"], rtol=1e-8)


def test_supplied_models_predict_and_forecast(spark, folder, rows):
    models = jobs.resolve_models(spark, folder).toPandas().set_index("symbol")
    found = jobs.predict_with_model(spark, folder).toPandas().set_index("symbol")
    series = frame(jobs.forecast_with_model(spark, folder))
    assert set(found.index) == set(series[series.predicted].symbol) == set(models.index) & set(rows.symbol)
    for symbol, model in models.loc[found.index].iterrows():
        own = rows[rows.symbol == symbol]
        assert found.model_id[symbol] == model.model_id
        assert np.isclose(found.predicted_close[symbol], predict(model, own[FEATURE_COLUMNS].iloc[-1]), rtol=1e-9)
        history = with_indicators(own[BAR_COLUMNS].reset_index(drop=True))
        for _ in range(7):
            history = with_indicators(append_bar(history, model))
        steps = series[(series.symbol == symbol) & series.predicted].sort_values("date")
        assert np.allclose(steps.close, history.close.tail(7), rtol=1e-6)


def test_full_analysis(spark, folder, rows):
    found = frame(analysis.full_analysis(spark, folder)).sort_values(["request_id", "date"])
    requests = jobs.validate_requests(spark, folder).toPandas().set_index("request_id")
    histories = frame(jobs.request_indicators(spark, folder)).merge(rows[[*KEY, "split"]], on=KEY).sort_values("date")
    compared = 0
    for request, steps in found.groupby("request_id"):
        own, asked = histories[histories.request_id == request], requests.loc[request]
        assert len(steps) == asked.forecast_days
        train, test = own[own.split == "train"], own[own.split == "test"]
        if len(train) < 400 or compared == 4:
            continue
        plain = metrics(predict(plain_fit(train[FEATURE_COLUMNS], train.close), test[FEATURE_COLUMNS]), test.close)
        assert np.allclose(steps.rmse, plain["rmse"], rtol=1e-4) and np.allclose(steps.r2, plain["r2"], rtol=1e-6)
        model = plain_fit(own[FEATURE_COLUMNS][:-1], own.close[1:])
        history = with_indicators(own[BAR_COLUMNS].reset_index(drop=True))
        for _ in range(asked.forecast_days):
            history = with_indicators(append_bar(history, model))
        ahead = history.tail(asked.forecast_days)
        for column, expected in (("predicted_close", ahead.close), ("bb_upper", ahead.bb_upper), ("rsi", ahead.rsi)):
            assert np.allclose(steps[column], expected, rtol=1e-3), column
        assert np.allclose(steps.portfolio_value, asked.investment / own.close.iloc[-1] * steps.predicted_close)
        compared += 1
    assert compared == 4


def test_training_keeps_numeric_tickers(spark, tmp_path):
    start, loaded = datetime.date(2024, 1, 1), datetime.datetime(2024, 6, 1)
    bars = [(symbol, start + datetime.timedelta(days=i), *[10.0 + i % 7] * 5, 100 + i, loaded) for symbol in ("0700", "0005") for i in range(30)]
    spark.createDataFrame(bars, DAILY_BARS_SCHEMA).write.parquet(f"{tmp_path}/daily_bars.parquet")
    spark.createDataFrame([], "frame_id long, fetched_at timestamp, date date, tickers array<string>, open array<double>, high array<double>,"
                          "low array<double>, close array<double>, adj_close array<double>, volume array<long>").write.parquet(f"{tmp_path}/provider_frames.parquet")
    found = analysis.train_models(spark, str(tmp_path)).toPandas()
    assert sorted(found.symbol) == ["0005", "0005", "0700", "0700"]
    nxt, same = (found[found.model == model].set_index("symbol") for model in ("next_day", "same_day"))
    assert nxt.n_train.tolist() == [29, 29] and nxt.rmse.isna().all()
    assert np.allclose(same.rmse, 0, atol=1e-9) and all(len(x) == 9 for x in found.coefficients)


def bars_of(spark, series):
    start = datetime.date(2024, 1, 1)
    return spark.createDataFrame([(symbol, start + datetime.timedelta(days=i), *[float(c)] * 5, 100.0) for symbol, closes in series.items()
                                  for i, c in enumerate(closes)], BAR_SCHEMA)


def test_backtest(spark):
    found = {(r.symbol, r.model): r for r in backtest(bars_of(spark, {"A": [10, 12, 11], "TWO": [10, 12], "UP": range(10, 40)})).collect()}
    assert found.keys() == {(s, m) for s in ("A", "UP") for m in ("next_day", "trend")}
    assert (found["A", "next_day"].n_held, found["A", "next_day"].final_value) == (0, 10_000)
    assert found["A", "trend"].n_held == 1 and np.isclose(found["A", "trend"].final_value, 9166.666667)
    up = found["UP", "trend"]
    assert up.n_steps == up.n_held == 28 and np.isclose(up.final_value, up.hold_value) and np.isclose(up.hold_value, 10_000 * 39 / 11)


def test_steps_solved_together_equal_single_solutions():
    rows = np.random.default_rng(1).normal(size=(60, 6))
    rows[:, 1] = 3.0  # constant
    rows[:30, 2] = rows[:30, 0]  # collinear at first
    means, covariances = accuracy.running_moments(rows)
    together = accuracy.solve_steps(means, covariances)
    for i, (mean, covariance) in enumerate(zip(means, covariances)):
        single = solve_normal_equations(i + 1, mean[-1], mean[:-1], covariance[:-1, :-1], covariance[:-1, -1])[1]
        assert np.allclose(together[i], single, atol=1e-8)


def test_accuracy_of_supplied_models(spark):
    utc = lambda *day: datetime.datetime(*day, 12)
    closes = [10, 11, 13, 12, 15, 14, 14]
    specs = spark.createDataFrame([
        (1, "A", ["open"], [1.0], 0.5, utc(2024, 1, 2)), (2, "A", [" OPEN ", "macd"], [2.0, 9.0], 0.0, utc(2024, 1, 4)),
        (3, "A", ["Open"], [1.0], 0.0, utc(2024, 1, 4)), (4, "NONE", ["Open"], [1.0], 0.0, utc(2024, 1, 1)), (5, "A", ["Open"], [1.0], 0.0, utc(2023, 1, 4))],
        MODEL_SPECS_SCHEMA)
    found = {r.model_id: r for r in model_accuracy(specs, bars_of(spark, {"A": closes})).collect()}
    price, following = np.array(closes[:-1], float), np.array(closes[1:], float)
    for model, forecast, first in ((1, price + 0.5, 2), (2, 2 * price, 4), (3, price, 4), (5, price, 0)):
        plain = metrics(forecast[first:], following[first:])
        common = metrics(forecast[4:], following[4:])["rmse"]
        r = found[model]
        assert (r.n_scored, r.n_common, r.current) == (6 - first, 2, model == 3)
        assert np.allclose([r.rmse, r.rmse_common], [plain["rmse"], common])
        assert r.r2 is None if first == 4 else np.isclose(r.r2, plain["r2"])
    assert tuple(found[4])[2:] == (True, 0, None, None, 0, None)


def plain_signals(bars):
    """Signals of one symbol's bars, day by day."""
    above = lambda a, b: a - b > 1e-9 * max(abs(a), abs(b))
    side, outside = 0, None
    for day in with_indicators(bars).itertuples():
        new = above(day.ma50, day.ma200) - above(day.ma200, day.ma50)
        if new and side and new != side:
            yield day.date, "golden_cross" if new > 0 else "death_cross"
        side = new or side
        now = [above(day.close, day.bb_upper), above(day.bb_lower, day.close)]
        if outside:
            yield from ((day.date, name) for name, is_out, was_out in zip(("above_bands", "below_bands"), now, outside) if is_out and not was_out)
        outside = now


def test_signals_on_tables(spark, folder):
    bars = frame(sound_adjusted_bars(jobs.scan_bars(spark, folder))).sort_values(KEY)
    given = frame(jobs.scan_bars(spark, folder)).merge(bars[KEY], on=KEY)
    assert len(given) == len(bars) and (given.close > 0).all() and not (given.close > given.high).any() and not (given.close < given.low).any()
    bars = bars.fillna({"volume": 0.0})
    plain = pd.DataFrame([(symbol, date, signal) for symbol, own in bars.groupby("symbol") for date, signal in plain_signals(own.reset_index(drop=True))],
                         columns=["symbol", "date", "signal"])
    assert set(plain.signal) == {"golden_cross", "death_cross", "above_bands", "below_bands"}
    found = frame(jobs.trading_signals(spark, folder))
    assert_frames_match(found, plain.merge(bars[[*KEY, "close"]], on=KEY), [*KEY, "signal"])
    assert trading_signals(bars_of(spark, {"ONE": [5]})).count() == 0
