"""Live ticker state per symbol from an unordered, repeating tick stream.

State per symbol is bounded: the tick count and the newest ``depth`` points.
Each micro-batch's ticks for a symbol are merged into the buffer by
(ts, tick_id) and the newest ``depth`` are kept, so late ticks need no
watermark and are never dropped, and the final state is independent of how
the ticks were split into batches or ordered within them.  Every task first
reduces its share of a micro-batch to a count and the newest points per
symbol, so a heavily traded symbol doesn't gather in one task.  Redelivered
tick_ids are removed before the state update by streaming deduplication,
whose keys are spread over the cluster by tick_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ohlcflow.functions.shipping import ship_package

DEPTH = 50
#: A task merges its ticks into the newest points after so many.
MERGE_ROWS = 1_000_000

STATE_SCHEMA = T.StructType([
    T.StructField("tick_count", T.LongType()),
    T.StructField("ts_us", T.ArrayType(T.LongType())),
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("prices", T.ArrayType(T.DoubleType())),
])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("last_ts_us", T.LongType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("direction", T.StringType()),
    T.StructField("tick_count", T.LongType()),
    T.StructField("points_ts_us", T.ArrayType(T.LongType())),
    T.StructField("points_price", T.ArrayType(T.DoubleType())),
])


def merge_buffer(ts_us: np.ndarray, ids: np.ndarray, prices: np.ndarray,
                 new_ts: np.ndarray, new_ids: np.ndarray, new_prices: np.ndarray, depth: int = DEPTH):
    """Merge new points into a buffer and keep the newest ``depth`` by (ts, tick_id)."""
    all_ts = np.concatenate([ts_us, new_ts]).astype(np.int64)
    all_ids = np.concatenate([ids, new_ids]).astype(np.int64)
    all_prices = np.concatenate([prices, new_prices]).astype(np.float64)
    order = np.lexsort((all_ids, all_ts))[-depth:]
    return all_ts[order], all_ids[order], all_prices[order]


SHARE_SCHEMA = "symbol string, n long, ts_us array<long>, ids array<long>, prices array<double>"


def newest_points(frames: Iterator[pd.DataFrame], depth: int = DEPTH) -> Iterator[pd.DataFrame]:
    """One row per symbol of a task's ticks: their number and the newest ``depth`` points."""
    counts = pd.Series(dtype=np.int64)
    held: list[pd.DataFrame] = []
    n_new = 0
    for frame in frames:
        counts = counts.add(frame["symbol"].value_counts(), fill_value=0)
        held.append(frame)
        n_new += len(frame)
        if n_new >= max(MERGE_ROWS, len(held[0])):
            held, n_new = [_newest(held, depth)], 0
    if len(counts):
        ticks = _newest(held, depth)
        symbols = ticks["symbol"].to_numpy()
        starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        runs = {name: np.split(ticks[column].to_numpy(), starts[1:])
                for name, column in (("ts_us", "ts_us"), ("ids", "tick_id"), ("prices", "price"))}
        yield pd.DataFrame({"symbol": symbols[starts], "n": counts[symbols[starts]].to_numpy(np.int64)} | runs)


def _newest(frames: list[pd.DataFrame], depth: int) -> pd.DataFrame:
    """The newest ``depth`` ticks of every symbol, side by side in ascending (ts, tick_id)."""
    ticks = pd.concat(frames).dropna(subset="symbol").astype({"ts_us": np.int64, "tick_id": np.int64})
    order = np.lexsort((ticks["tick_id"], ticks["ts_us"], pd.factorize(ticks["symbol"])[0]))
    return ticks.iloc[order].groupby("symbol", sort=False).tail(depth)


def update_symbol(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState,
                  depth: int = DEPTH) -> Iterator[pd.DataFrame]:
    (symbol,) = key
    if state.exists:
        count, ts_us, ids, prices = state.get
        ts_us, ids, prices = np.array(ts_us, dtype=np.int64), np.array(ids, dtype=np.int64), np.array(prices)
    else:
        count, ts_us, ids, prices = 0, np.array([], np.int64), np.array([], np.int64), np.array([], float)
    for shares in batches:
        count += shares["n"].sum()
        new = [np.concatenate(shares[column].to_list()) for column in ("ts_us", "ids", "prices")]
        ts_us, ids, prices = merge_buffer(ts_us, ids, prices, *new, depth)
    state.update((int(count), ts_us.tolist(), ids.tolist(), prices.tolist()))
    if len(prices) >= 2:
        direction = "up" if prices[-1] >= prices[-2] else "down"
    else:
        direction = None
    yield pd.DataFrame({
        "symbol": [symbol], "last_ts_us": [int(ts_us[-1])], "last_price": [float(prices[-1])],
        "direction": [direction], "tick_count": [int(count)],
        "points_ts_us": [ts_us.tolist()], "points_price": [prices.tolist()],
    })


def live_ticker_updates(ticks: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Streaming per-symbol state updates (update mode) from a tick stream."""
    ship_package()
    clean = (ticks.dropDuplicates(["tick_id"])
             .where(F.col("price").isNotNull())
             .select("symbol", "tick_id", F.unix_micros("ts").alias("ts_us"), "price"))

    def fn(key, batches, state):
        return update_symbol(key, batches, state, depth)

    shares = clean.mapInPandas(lambda frames: newest_points(frames, depth), SHARE_SCHEMA)
    return shares.groupBy("symbol").applyInPandasWithState(
        fn, OUTPUT_SCHEMA, STATE_SCHEMA, "Update", GroupStateTimeout.NoTimeout)


def present_state(updates: DataFrame) -> DataFrame:
    """Typed view of state rows: timestamps and the points as array<struct<ts, price>>."""
    points = F.arrays_zip(
        F.transform("points_ts_us", lambda u: F.timestamp_micros(u)).alias("ts"),
        F.col("points_price").alias("price"),
    )
    return updates.select(
        "symbol", F.timestamp_micros("last_ts_us").alias("last_ts"), "last_price", "direction", "tick_count",
        points.cast("array<struct<ts:timestamp,price:double>>").alias("points"),
    )
