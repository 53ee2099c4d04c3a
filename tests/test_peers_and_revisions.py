"""Correlated peers and stale analyses against plain pandas calculations."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pandas as pd
import pytest

from ohlcflow.operators.peers import blocks_for, closest_peers, correlations, daily_returns
from ohlcflow.operators.revisions import past_states
from ohlcflow.plans import jobs
from ohlcflow.schemas import BAR_VALUE_COLUMNS
from ohlcflow.sources.bars import sound_adjusted_bars
from tests.compare import assert_frames_match


def test_blocks_grow_where_symbols_are_many():
    assert [blocks_for(n) for n in (0, 81, 801, 8_100, 48_600)] == [1, 1, 3, 12, 41]


def plain_peers(bars, peers=10, min_common=200):
    closes = bars.sort_values("date").set_index(["date", "symbol"]).close
    returns = {symbol: own.droplevel("symbol").pct_change().iloc[1:] for symbol, own in closes.groupby("symbol")}
    rows = []
    for symbol, own in returns.items():
        for peer, other in returns.items():
            both = pd.concat([own, other], axis=1, join="inner", keys=["a", "b"])
            if peer != symbol and len(both) >= min_common and both.a.nunique() > 1 and both.b.nunique() > 1:
                rows.append((symbol, peer, round(np.corrcoef(both.a, both.b)[0, 1], 9), len(both)))
    table = pd.DataFrame(rows, columns=["symbol", "peer", "correlation", "n_common"])
    table = table.sort_values(["symbol", "correlation", "peer"], ascending=[True, False, True])
    table["rank"] = table.groupby("symbol").cumcount() + 1
    return table[table["rank"] <= peers]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_peers_equal_pairwise_correlation(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = plain_peers(sound_adjusted_bars(jobs.scan_bars(spark, folder)).select("symbol", "date", "close").toPandas())
    assert len(expected)
    assert_frames_match(jobs.correlated_peers(spark, folder).toPandas(), expected, ["symbol", "rank"])


def test_blocks_do_not_change_peers(spark):
    chosen = np.random.default_rng(4)
    days = pd.date_range("2024-01-01", periods=40)
    bars = pd.concat([pd.DataFrame({"symbol": f"S{i}", "date": days.date, "close": 5.0 if i == 3 else 50 + chosen.random(40)}).sample(36, random_state=i)
                      for i in range(12)] + [pd.DataFrame({"symbol": "ONE", "date": days.date[:1], "close": 1.0})])
    returns = daily_returns(spark.createDataFrame(bars))
    expected = plain_peers(bars, 4, 20)
    assert "S3" not in set(expected.peer)
    for block in (100, 4, 1):
        assert_frames_match(closest_peers(returns, 4, 20, block).toPandas(), expected, ["symbol", "rank"])


def test_constant_returns_have_no_correlation():
    x = np.array([[0.1] * 6 + [0.3], [0.1, 0.2, 0.1, 0.4, 0.1, 0.3, np.nan]])
    found, n = correlations(x, x, 5)
    assert np.isnan(found[0, 1]) and np.isnan(found[1, 0]) and n.tolist() == [[7, 6], [6, 6]]
    assert found[1, 1] == pytest.approx(1)


def merged(bars, updates, at=None):
    """The bar table as it was at a time: good loaded bars under the latest correction of each key."""
    if at is not None:
        bars, updates = bars[bars.loaded_at <= at], updates[updates.updated_at <= at]
    table = {key: tuple(row) for key, row in zip(zip(bars.symbol, bars.date), bars[BAR_VALUE_COLUMNS].itertuples(index=False))}
    for row in updates.sort_values(["updated_at", "update_id"]).itertuples():
        table.pop((row.symbol, row.date), None)
        if row.action == "upsert":
            table[row.symbol, row.date] = tuple(getattr(row, c) for c in BAR_VALUE_COLUMNS)
    return table


def test_a_late_bar_does_not_undo_its_correction(spark):
    at = lambda n: datetime.datetime(2026, 2, n)
    day = datetime.date(2026, 1, 5)
    bars = spark.createDataFrame([("A", day, *[1.0] * 6, at(3)), ("B", day, *[1.0] * 6, at(1)), ("C", day, *[1.0] * 6, at(1))],
                                 "symbol string, date date, " + ", ".join(f"{c} double" for c in BAR_VALUE_COLUMNS) + ", loaded_at timestamp")
    updates = spark.createDataFrame([(1, "A", day, "upsert", *[2.0] * 6, at(2)), (2, "B", day, "delete", *[None] * 6, at(4)), (3, "C", day, "upsert", *[1.0] * 6, at(4)),
                                     (4, "D", day, "delete", *[None] * 6, at(4))],
                                    "update_id long, symbol string, date date, action string, " + ", ".join(f"{c} double" for c in BAR_VALUE_COLUMNS) + ", updated_at timestamp")
    found = past_states(bars, updates).orderBy("symbol", "until").collect()
    assert [(r["symbol"], r["since"], r["until"], r["change"]) for r in found] == [
        ("A", None, at(2), "added"), ("B", at(1), at(4), "removed"), ("C", None, at(1), "added")]
