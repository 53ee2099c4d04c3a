"""Indicator windows on small hand-built series with hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest

from ohlcflow.operators import indicators as I
from ohlcflow.schemas import BAR_SCHEMA


def bars_of(spark, series: dict[str, list]):
    rows = []
    for sym, closes in series.items():
        for i, c in enumerate(closes):
            c = None if c is None else float(c)
            rows.append((sym, dt.date(2024, 1, 1) + dt.timedelta(days=i), c, c, c, c, None, 100.0))
    return spark.createDataFrame(rows, BAR_SCHEMA)


@pytest.fixture(scope="module")
def computed(spark):
    series = {
        "WARM": [10, 12, 11],
        "RISE": list(range(1, 16)),
        "FALL": list(range(15, 0, -1)),
        "FLAT": [5] * 15,
        "ZIG": [10, 12, 11, 13, 12, 14, 13, 15, 14, 16, 15, 17, 16, 18, 17],
        "GAPS": [None, 10, None, 14],
        "EDGE": list(range(1, 202)),
    }
    out = I.indicators(bars_of(spark, series)).toPandas()
    return {s: g.sort_values("date").reset_index(drop=True) for s, g in out.groupby("symbol")}


def test_warm_up(computed):
    w = computed["WARM"]
    assert w.ma50.tolist() == [10, 11, 11] and w.ma200.tolist() == [10, 11, 11]
    assert w.bb_upper.round(6).tolist() == [10, 13.828427, 13]
    assert w.bb_lower.round(6).tolist() == [10, 8.171573, 9]
    assert w.rsi.tolist() == [50, 50, 50]


def test_rsi_extremes(computed):
    assert computed["RISE"].rsi.tolist() == [50.0] * 13 + [100.0, 100.0]
    fall = computed["FALL"]
    assert fall.rsi.tolist() == [50.0] * 13 + [0.0, 0.0]
    assert round(fall.bb_lower.iloc[-1], 6) == -0.944272
    flat = computed["FLAT"]
    assert set(flat.rsi) == {50.0} and set(flat.bb_upper) == {5.0} and set(flat.bb_lower) == {5.0}


def test_plain_means_not_smoothed(computed):
    z = computed["ZIG"]
    assert z.rsi.iloc[13] == pytest.approx(70.0)
    assert z.rsi.iloc[14] == pytest.approx(66.666667, abs=1e-6)


def test_gaps_are_filled_after_indicators(spark, computed):
    g = computed["GAPS"]
    assert g.close.tolist() == [0, 10, 10, 14]
    assert g.ma50.tolist() == [0, 10, 10, 12]
    again = I.second_pass(I.indicators(bars_of(spark, {"GAPS": [None, 10, None, 14]}))).toPandas()
    assert again.sort_values("date").ma50.round(6).tolist() == [0, 5, 6.666667, 8.5]


def test_frame_edges(computed):
    last = computed["EDGE"].iloc[-1]
    assert (last.bb_mid, last.ma50, last.ma200) == (191.5, 176.5, 101.5)


def test_symbols_do_not_leak(spark, computed):
    alone = I.indicators(bars_of(spark, {"ZIG": [10, 12, 11, 13, 12, 14, 13, 15, 14, 16, 15, 17, 16, 18, 17]}))
    assert alone.toPandas().sort_values("date").rsi.tolist() == computed["ZIG"].rsi.tolist()


def test_later_bars_never_change_earlier_rows(spark):
    short = I.indicators(bars_of(spark, {"S": [3, 1, 4, 1, 5, 9, 2, 6]})).toPandas().sort_values("date")
    longer = I.indicators(bars_of(spark, {"S": [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]})).toPandas().sort_values("date")
    assert longer.head(len(short)).reset_index(drop=True).equals(short.reset_index(drop=True))


def test_indicator_windows_share_one_exchange(spark):
    plan = I.indicators(bars_of(spark, {"A": [1, 2, 3]}).repartition("symbol"))._jdf.queryExecution()
    physical = plan.executedPlan().toString()
    assert physical.count("Exchange") == 1
