"""Symbols whose daily returns move together.

Every pair of symbols is compared, so symbols are dealt into blocks and each task
takes two blocks.  It lays their returns out as matrices over the dates, whose
products give the sums of all its pairs at once, and hands on only the closest
peers of each symbol.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.functions.shipping import ship_package
from ohlcflow.operators.indicators import by_symbol

PEERS = 10
MIN_COMMON = 200
#: Symbols of a block, on average.  Two blocks over 20 years of dates take some 100 MB.
BLOCK = 300
#: From so many blocks on, they grow up to fourfold instead: every series is copied once for each block.
ENOUGH_BLOCKS = 12
DECIMALS = 9


def daily_returns(bars: DataFrame) -> DataFrame:
    """``symbol, date, return`` of every bar but a symbol's first; ``bars`` need a positive close on every row."""
    change = F.col("close") / F.lag("close").over(by_symbol()) - 1
    return bars.select("symbol", "date", change.alias("return")).where("return IS NOT NULL")


def correlations(x: np.ndarray, y: np.ndarray, min_common: int = MIN_COMMON) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's coefficient and the number of common dates of each row of ``x`` with each row of ``y``.

    Dates without a return are NaN.  Pairs with too few common dates, or with one
    side constant on them, have the coefficient NaN.
    """
    has_x, has_y = (~np.isnan(side) for side in (x, y))
    x0, y0, on_x, on_y = np.where(has_x, x, 0.0), np.where(has_y, y, 0.0), has_x.astype(float), has_y.astype(float)
    n = on_x @ on_y.T
    each = np.maximum(n, 1)
    sum_x, sum_y, square_x, square_y = x0 @ on_y.T, on_x @ y0.T, x0 ** 2 @ on_y.T, on_x @ (y0 ** 2).T
    spread_x, spread_y = square_x - sum_x ** 2 / each, square_y - sum_y ** 2 / each
    counts = n >= min_common
    # Rounding may leave a constant side a tiny spread, so these few pairs are looked at one by one.
    for i, j in np.argwhere(counts & ((spread_x <= 1e-9 * square_x) | (spread_y <= 1e-9 * square_y))):
        common = has_x[i] & has_y[j]
        counts[i, j] = np.ptp(x[i, common]) > 0 and np.ptp(y[j, common]) > 0
    spread = np.sqrt(np.maximum(spread_x * spread_y, 0))
    counts &= spread > 0
    together = x0 @ y0.T - sum_x * sum_y / each
    return np.where(counts, together / np.where(counts, spread, 1), np.nan), n.astype(int)


def blocks_for(n_symbols: int, block: int = BLOCK) -> int:
    """Blocks into which so many symbols are dealt, each of up to ``block`` of them or, where they are many, four times as many."""
    return max(1, min(-(-n_symbols // block), ENOUGH_BLOCKS), -(-n_symbols // (4 * block)))


def closest_peers(returns: DataFrame, peers: int = PEERS, min_common: int = MIN_COMMON, block: int = BLOCK) -> DataFrame:
    """``symbol, rank, peer, correlation, n_common``: the symbols with the greatest correlation to each one.

    Correlations are rounded to 9 decimals; of equal ones the peer first in
    code-point order comes first.
    """
    ship_package()
    series = returns.groupBy("symbol").agg(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), "return")).alias("series"))
    series = series.select("symbol", F.col("series.day").alias("days"), F.col("series.return").alias("returns"))
    blocks = blocks_for(returns.select("symbol").distinct().count(), block)
    own, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)), F.col("other")
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "*", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol").reset_index(drop=True)
        first = min(map(min, rows["days"]))
        table = np.full((len(rows), max(map(max, rows["days"])) - first + 1), np.nan)
        for i, (days, values) in enumerate(zip(rows["days"], rows["returns"])):
            table[i, np.asarray(days) - first] = values
        symbols, in_low = rows["symbol"].to_numpy(object), (rows["own"] == rows["low"]).to_numpy()
        in_high = (rows["own"] == rows["high"]).to_numpy()
        found, n = correlations(table[in_low], table[in_high], min_common)
        is_same = rows["low"].eq(rows["high"]).any()
        if is_same:
            found = (found + found.T) / 2
            np.fill_diagonal(found, np.nan)
        sides = [(symbols[in_low], symbols[in_high], found, n)]
        if not is_same:
            sides.append((symbols[in_high], symbols[in_low], found.T, n.T))
        parts = []
        for names, others, values, common in sides:
            values = np.round(values, DECIMALS)
            order = np.argsort(-values, axis=1, kind="stable")[:, :peers]  # NaN comes last
            at = np.repeat(np.arange(len(names)), order.shape[1]), order.ravel()
            parts.append(pd.DataFrame({"symbol": names[at[0]], "peer": others[at[1]], "correlation": values[at], "n_common": common[at]}))
        return pd.concat(parts).dropna(subset=["correlation"])

    candidates = dealt.groupBy("low", "high").applyInPandas(compare, "symbol string, peer string, correlation double, n_common long")
    closest = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    return (candidates.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= peers)
            .select("symbol", "rank", "peer", "correlation", "n_common"))
