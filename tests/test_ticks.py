"""Tick operators and streams: batch results, stream equal to batch, restart without double counting."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile

import numpy as np
import pandas as pd
from ohlcflow.schemas import  TICKS_SCHEMA
from ohlcflow.streaming import live_ticker
from ohlcflow.streaming import ticks as ST

T0 = dt.datetime(2026, 12, 28, 14, 30)


def tick_rows():
    """Made-up ticks: two symbols, equal timestamps, a redelivery, a NULL price and late arrivals."""
    rows = []
    prices = [100.0, 101.0, 101.0, 100.0]
    for i, p in enumerate(prices):
        ts = T0 + dt.timedelta(seconds=i)
        rows.append(("AAA", i + 1, ts, p, 10, ts))
    for i in range(51):
        ts = T0 + dt.timedelta(minutes=i * 37)  # spans several hourly buckets
        rows.append(("BBB", 100 + i, ts, 50.0 + (i % 7), 5, ts + dt.timedelta(seconds=1)))
    rows.append(("BBB", 200, T0 + dt.timedelta(minutes=37), 49.0, 5, T0 + dt.timedelta(hours=3)))  # same ts
    rows.append(("AAA", 2, T0 + dt.timedelta(seconds=1), 101.0, 10, T0 + dt.timedelta(seconds=1)))  # redelivery
    rows.append(("AAA", 9, T0 + dt.timedelta(seconds=9), None, 10, T0))
    rows.append(("AAA", 10, T0 + dt.timedelta(seconds=10), -1.0, 0, T0))
    return rows


def write_in_pieces(spark, rows, folder, pieces, prefix="piece"):
    """Write the rows as several single Parquet files in arrival order, each a later micro-batch."""
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + pieces - 1) // pieces
    for i in range(pieces):
        part = rows[i * size:(i + 1) * size]
        staging = tempfile.mkdtemp(prefix="piece-")
        spark.createDataFrame(part, TICKS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging + "/out")
        (name,) = [f for f in os.listdir(staging + "/out") if f.endswith(".parquet")]
        shutil.copy(os.path.join(staging, "out", name), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))


def test_tick_ingest_dedupes_and_quarantines(spark):
    rows = tick_rows()
    root = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(root, "feed")
    write_in_pieces(spark, rows, src, 3)
    table, quarantine = os.path.join(root, "t"), os.path.join(root, "q")
    ST.run(ST.start_tick_ingest(spark, src, table, quarantine, os.path.join(root, "c"), max_files_per_trigger=1))
    got = ST.ingested_ticks(spark, table)
    assert got.count() == got.select("tick_id").distinct().count() == 4 + 52 - 0
    bad = spark.read.parquet(quarantine).select("tick_id", "reason").orderBy("tick_id").collect()
    assert [(r["tick_id"], r["reason"]) for r in bad] == [(9, "null_price"), (10, "non_positive_price")]


def test_newest_points_are_merged_over_many_frames(monkeypatch):
    monkeypatch.setattr(live_ticker, "MERGE_ROWS", 7)
    chosen = np.random.default_rng(3)
    ticks = pd.DataFrame({"symbol": chosen.choice(["A", "B", "C"], 200), "tick_id": chosen.permutation(200),
                          "ts_us": chosen.integers(0, 60, 200), "price": chosen.random(200)})
    (found,) = live_ticker.newest_points(iter([ticks[i:i + 9] for i in range(0, 200, 9)]), 5)
    for share in found.itertuples():
        mine = ticks[ticks["symbol"] == share.symbol].sort_values(["ts_us", "tick_id"])
        newest = mine.tail(5)
        assert share.n == len(mine)
        assert [list(x) for x in (share.ts_us, share.ids, share.prices)] == [newest[c].tolist() for c in ("ts_us", "tick_id", "price")]
    assert len(found) == 3 and not list(live_ticker.newest_points(iter([ticks[:0]])))
