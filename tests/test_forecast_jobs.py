"""Forecast, report and history jobs against plain pandas calculations on a table with odd rows.

The first-pass indicators and the fitted models, which other tests check, are the inputs here.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from ohlcflow.plans import analysis, jobs, ticks
from ohlcflow.schemas import BAR_COLUMNS, FEATURE_COLUMNS, INDICATOR_COLUMNS
from ohlcflow.sources import bars as sources
from tests.compare import assert_frames_match

KEY = ["symbol", "date"]
VALUES = BAR_COLUMNS[2:]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def frame(df):
    out = df.toPandas()
    if "date" in out:
        out["date"] = pd.to_datetime(out["date"])
    return out


def rsi_of(close):
    change = close.diff()
    gain, loss = (change.clip(lower=0).rolling(14, min_periods=1).mean(), (-change).clip(lower=0).rolling(14, min_periods=1).mean())
    out = pd.Series(np.where(loss > 0, 100 - 100 / (1 + gain / loss.where(loss > 0)), np.where(gain > 0, 100.0, 50.0)), close.index)
    return out.where((np.arange(len(close)) >= 13) & gain.notna() & loss.notna(), 50.0)


def with_indicators(bars):
    """Indicators over bars without missing values."""
    out, close = bars.copy(), bars["close"]
    mean = lambda n: close.rolling(n, min_periods=1).mean()
    out["ma50"], out["ma200"], out["bb_mid"] = mean(50), mean(200), mean(20)
    out["bb_std"] = close.rolling(20, min_periods=2).std().fillna(0.0)
    out["bb_upper"], out["bb_lower"] = out.bb_mid + 2 * out.bb_std, out.bb_mid - 2 * out.bb_std
    out["rsi"] = rsi_of(close)
    return out


def append_bar(rows, model):
    last = rows.iloc[-1]
    close = model.intercept + np.dot(model.coefficients, last[FEATURE_COLUMNS].to_numpy(float))
    bar = {"symbol": last.symbol, "date": last.date + pd.Timedelta(days=1), "open": last.close, "high": max(last.close, close),
           "low": min(last.close, close), "close": close, "adj_close": close, "volume": last.volume}
    return pd.concat([rows[BAR_COLUMNS], pd.DataFrame([bar])], ignore_index=True)


@pytest.fixture(scope="module")
def series(spark, folder):
    """Per number of days, history and forecast of all symbols."""
    first = frame(jobs.indicators(spark, folder)).sort_values(KEY)
    models = jobs.fit_next_day(spark, folder).toPandas().set_index("symbol")
    out = {1: [], 7: []}
    for symbol, rows in first.groupby("symbol"):
        n = len(rows)
        # The appended bar comes from the indicators as they are; the recursive forecast recomputes them before every step.
        for days, history in ((1, rows), (7, with_indicators(rows[BAR_COLUMNS]))):
            for _ in range(days):
                history = with_indicators(append_bar(history, models.loc[symbol]))
            out[days].append(history.assign(predicted=np.arange(len(history)) >= n))
    return {day: pd.concat(parts, ignore_index=True) for day, parts in out.items()}


def close_to(actual, expected, key=KEY):
    assert_frames_match(actual, expected[list(actual.columns)], key, rtol=1e-5, atol=1e-4)


def test_appended_bar(spark, folder, series):
    new = series[1][series[1].predicted]
    close_to(frame(jobs.append_forecast(spark, folder)), series[1])
    close_to(frame(jobs.synthetic_bar(spark, folder)), new)
    found = frame(jobs.predict_next_close(spark, folder))
    assert_frames_match(found[["symbol", "predicted_close"]], new.rename(columns={"close": "predicted_close"})[["symbol", "predicted_close"]], ["symbol"], 1e-6)


def test_appended_bars_stay_on_as_many_tasks_as_the_bars_take(spark, folder, monkeypatch):
    monkeypatch.setattr(sources, "tasks_for", lambda n_bars, spark: 20)
    assert jobs.append_forecast(spark, folder).rdd.getNumPartitions() == 20


def test_recursive_forecast_outputs(spark, folder, series):
    table = series[7][series[7].predicted].rename(columns={"close": "predicted_close"})
    close_to(frame(jobs.forecast_table(spark, folder)), table)
    close_to(frame(analysis.export_forecast_csv(spark, folder)), table)
    whole = series[7].assign(direction=np.sign(series[7].close - series[7].open).astype(int))
    close_to(frame(jobs.chart_series(spark, folder)), whole)
    last = series[7][~series[7].predicted].groupby("symbol").close.last()
    bought = table.symbol.map(last)
    value = (10_000 / bought.where(bought != 0) * table.predicted_close)
    close_to(frame(jobs.portfolio_projection(spark, folder)), table.assign(portfolio_value=value))


def test_reports(spark, folder, series):
    table = series[7][series[7].predicted]
    lines = analysis.forecast_report(spark, folder).toPandas().sort_values(["symbol", "line_no"])
    for symbol, own in lines.groupby("symbol"):
        text, days = own.line.tolist(), table[table.symbol == symbol]
        assert text[0] == f"Stock Report - {symbol}" and text[1].startswith("RMSE: ") and len(text) == 10
        for line, day in zip(text[3:], days.itertuples()):
            date, *numbers = line.split(" | ")
            assert date == str(day.date.date())
            assert np.allclose([float(x) for x in numbers], [day.close, day.bb_upper, day.bb_lower, day.rsi], rtol=1e-5, atol=0.011)
    trend = frame(jobs.forecast_trend(spark, folder))
    assert_frames_match(frame(analysis.export_trend_csv(spark, folder)), trend, KEY)
    light = analysis.forecast_report_light(spark, folder).toPandas().sort_values(["symbol", "line_no"])
    numbers = light[light.line_no > 2].line.str.split(" | ", regex=False).str[1].astype(float).to_numpy()
    assert np.allclose(numbers, trend.sort_values(KEY).predicted_close, atol=0.0051)


def test_same_day_predictions(spark, folder):
    rows = frame(jobs.indicators(spark, folder)).merge(frame(jobs.train_test_split(spark, folder))[[*KEY, "split"]], on=KEY)
    features = frame(jobs.assemble_features(spark, folder)).merge(rows, on=KEY, suffixes=("", "_row"))
    assert len(features) == len(rows) and np.allclose(np.vstack(features.features), features[FEATURE_COLUMNS]) and np.allclose(features.label, features.close)
    models = jobs.fit_same_day(spark, folder).toPandas().set_index("symbol")
    test = rows[(rows.split == "test") & rows.symbol.map(models.n_train > 0)].sort_values(KEY)
    test["prediction"] = [models.intercept[r.symbol] + np.dot(models.coefficients[r.symbol], [getattr(r, c) for c in FEATURE_COLUMNS]) for r in test.itertuples()]
    found = frame(jobs.predict_same_day(spark, folder))
    both = found.merge(test, on=KEY, suffixes=("", "_plain"))
    assert len(both) == len(test) and np.allclose(both.prediction, both.prediction_plain)
    samples = frame(jobs.sample_predictions(spark, folder)).sort_values(KEY)
    assert samples[KEY].values.tolist() == test.groupby("symbol").head(20)[KEY].values.tolist()


def test_request_histories(spark, folder):
    periods = frame(jobs.filter_period(spark, folder)).sort_values(["request_id", "date"])
    found = frame(jobs.light_history(spark, folder)).sort_values(["request_id", "date"])
    own = periods[periods.request_id.isin(found.request_id)]
    assert found[["request_id", "date"]].values.tolist() == own[["request_id", "date"]].values.tolist()
    assert np.allclose(found.rsi, own.groupby("request_id", group_keys=False).close.apply(rsi_of))
    filled = periods.copy()
    filled[VALUES] = periods.groupby("request_id")[VALUES].ffill().fillna(0.0)
    plain = pd.concat([with_indicators(rows) for _, rows in filled.groupby("request_id")])
    close_to(frame(jobs.request_indicator_history(spark, folder)), plain, ["request_id", "date"])
    once = frame(jobs.request_indicators(spark, folder))
    assert_frames_match(once[["request_id", *BAR_COLUMNS]], filled[["request_id", *BAR_COLUMNS]], ["request_id", "date"])
    assert once[INDICATOR_COLUMNS].notna().all().all()


def test_adjusted_bars(spark, folder):
    bars = frame(jobs.scan_bars(spark, folder))
    adjusts = bars.groupby("symbol").adj_close.transform(lambda x: x.notna().any())
    factor = bars.adj_close / bars.close.where(bars.close != 0)
    for name in ("open", "high", "low"):
        bars[name] = bars[name].where(~adjusts, bars[name] * factor)
    bars["close"] = bars.close.where(~adjusts, bars.adj_close)
    close_to(frame(jobs.adjusted_bars(spark, folder)), bars)


def test_tick_bars(spark, folder):
    rows = pd.read_parquet(f"{folder}/ticks.parquet").drop_duplicates("tick_id")
    rows = rows[(rows.price > 0) & ~(rows["size"] <= 0)].sort_values(["ts", "tick_id"])
    rows["date"] = pd.to_datetime(rows.ts.dt.date)
    plain = rows.groupby(KEY).agg(open=("price", "first"), high=("price", "max"), low=("price", "min"), close=("price", "last"),
                                  volume=("size", "sum"), n_ticks=("tick_id", "size")).reset_index()
    plain["volume"] = plain.volume.astype(float)
    bars = frame(jobs.scan_bars(spark, folder))[[*KEY, "open", "high", "low", "close", "volume"]]
    plain = plain.merge(bars.rename(columns={c: f"provider_{c}" for c in bars.columns[2:]}), on=KEY, how="left")
    assert_frames_match(frame(ticks.tick_bars(spark, folder)), plain, KEY)


def test_light_report_reads_the_bars_once(spark, data_root, monkeypatch):
    plans = []
    lines_of = analysis.light_report_lines
    monkeypatch.setattr(analysis, "light_report_lines", lambda table, keys: plans.append(
        table._jdf.queryExecution().executedPlan().toString()) or lines_of(table, keys))
    assert analysis.forecast_report_light(spark, f"{data_root}/sf0.001").count() > 0
    assert "FileScan" not in plans[0]
