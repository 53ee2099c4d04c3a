"""Technical indicators as per-symbol window functions.

Every frame counts rows, not days, and ends at the current row.  All windows
share one partitioning (``symbol``) and one order (``date``), so Spark runs
them over a single exchange and a single sort; the stacked window operators
differ only in their frames.

Semantics kept on purpose:

* moving averages count partial windows (``ma50 = ma200`` on the first 50 rows);
* RSI uses plain 14-row means, not Wilder smoothing; the first row's missing
  change counts as a gain and loss of 0, so RSI is 50 on the first 13 rows;
  a window with gains and no losses gives 100, a flat one 50;
* the band deviation is the sample deviation of up to 20 closes, 0 below two;
* ``indicators`` computes on the given closes first, then forward fills every
  column and zero fills what is left, so a second pass over its output sees
  the filled closes (and differs from the first where closes were missing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ohlcflow.schemas import BAR_VALUE_COLUMNS, INDICATOR_COLUMNS

MA_FAST = 50
MA_SLOW = 200
BB_WINDOW = 20
BB_WIDTH = 2.0
RSI_WINDOW = 14
RSI_NEUTRAL = 50.0
#: Longer windows are joined from windows of so many rows, where their length is a multiple of it.
PIECE = MA_FAST


def by_symbol(key: str | list[str] = "symbol", order: str | list[str] = "date") -> WindowSpec:
    """Window over one key (a symbol, a request, ...) in time order."""
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order_cols)


def trailing(n: int, key: str = "symbol", order: str | list[str] = "date") -> WindowSpec:
    """The current row and up to n - 1 preceding rows."""
    return by_symbol(key, order).rowsBetween(-(n - 1), 0)


def time_index(df: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Zero-based position ``t`` of each row within its key's history."""
    return df.withColumn("t", (F.row_number().over(by_symbol(key, order)) - 1).cast("bigint"))


def price_change(df: DataFrame, key: str = "symbol", order: str = "date", value: str = "close") -> DataFrame:
    """``change`` = value minus the previous row's value; NULL on the first row."""
    return df.withColumn("change", F.col(value) - F.lag(value).over(by_symbol(key, order)))


def gain_loss(df: DataFrame, change: str = "change") -> DataFrame:
    """Split a change into a non-negative gain and loss; a NULL change gives 0 and 0."""
    d = F.col(change)
    return df.withColumns({
        "gain": F.when(d > 0, d).otherwise(F.lit(0.0)),
        "loss": F.when(d < 0, -d).otherwise(F.lit(0.0)),
    })


def moving_average(df: DataFrame, windows: dict[str, int] | None = None, key: str = "symbol",
                   order: str = "date", value: str = "close") -> DataFrame:
    """Simple means of up to n values (NULLs skipped; NULL when the frame has none).

    A window of 200 rows is four of 50 rows that follow each other, so a row
    costs 50 additions instead of 200.  As nothing is ever subtracted, the sums
    stay as precise as plain ones.
    """
    windows = windows or {"ma50": MA_FAST, "ma200": MA_SLOW, "ma20": BB_WINDOW}
    joined = {name: n for name, n in windows.items() if n > PIECE and n % PIECE == 0}
    out = df.withColumns({name: F.avg(value).over(trailing(n, key, order)) for name, n in windows.items() if name not in joined})
    if not joined:
        return out
    rows, piece = by_symbol(key, order), trailing(PIECE, key, order)
    out = out.withColumns({"_sum": F.sum(value).over(piece), "_count": F.count(value).over(piece)})

    def total(part: str, n: int) -> Column:
        return sum((F.coalesce(F.lag(part, i).over(rows), F.lit(0)) for i in range(PIECE, n, PIECE)), F.coalesce(part, F.lit(0)))

    return out.withColumns({name: F.when(total("_count", n) > 0, total("_sum", n) / total("_count", n))
                            for name, n in joined.items()}).drop("_sum", "_count")


def avg_gain_loss(df: DataFrame, n: int = RSI_WINDOW, key: str = "symbol", order: str = "date") -> DataFrame:
    """Plain n-row means of ``gain`` and ``loss``; NULL on the first n - 1 rows."""
    w = trailing(n, key, order)
    full = F.row_number().over(by_symbol(key, order)) >= n
    return df.withColumns({
        "avg_gain": F.when(full, F.avg("gain").over(w)),
        "avg_loss": F.when(full, F.avg("loss").over(w)),
    })


def rsi_from_means(avg_gain: Column, avg_loss: Column) -> Column:
    """RSI from the mean gain and loss, with the zero cases made explicit.

    ``100 - 100 / (1 + g / l)`` when l > 0; 100 when only gains; 50 when the
    window is flat or not yet full.
    """
    return (
        F.when(avg_gain.isNull() | avg_loss.isNull(), F.lit(RSI_NEUTRAL))
        .when(avg_loss > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss))
        .when(avg_gain > 0, F.lit(100.0))
        .otherwise(F.lit(RSI_NEUTRAL))
    )


def rolling_std(df: DataFrame, n: int = BB_WINDOW, key: str = "symbol", order: str = "date",
                value: str = "close", name: str = "bb_std") -> DataFrame:
    """Sample deviation of up to n values; 0 with fewer than two."""
    return df.withColumn(name, F.coalesce(F.stddev_samp(value).over(trailing(n, key, order)), F.lit(0.0)))


def _with_change(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    d = F.col(value) - F.lag(value).over(by_symbol(key, order))
    return df.withColumns({
        "_gain": F.when(d > 0, d).otherwise(F.lit(0.0)),
        "_loss": F.when(d < 0, -d).otherwise(F.lit(0.0)),
    })


def raw_indicators(df: DataFrame, key: str = "symbol", order: str = "date", value: str = "close") -> DataFrame:
    """The seven indicator columns on the given closes, before any filling.

    ``rsi`` is already 50 where undefined and ``bb_std`` already 0 below two
    closes; moving averages and bands stay NULL where no close is in the frame.
    """
    staged = _with_change(df, key, order, value)
    w14 = trailing(RSI_WINDOW, key, order)
    full = F.row_number().over(by_symbol(key, order)) >= RSI_WINDOW
    std = F.coalesce(F.stddev_samp(value).over(trailing(BB_WINDOW, key, order)), F.lit(0.0))
    out = staged.withColumns({
        "_avg_gain": F.when(full, F.avg("_gain").over(w14)),
        "_avg_loss": F.when(full, F.avg("_loss").over(w14)),
        "bb_std": std,
    })
    out = moving_average(out, {"ma50": MA_FAST, "ma200": MA_SLOW, "bb_mid": BB_WINDOW}, key, order, value)
    out = out.withColumns({
        "rsi": rsi_from_means(F.col("_avg_gain"), F.col("_avg_loss")),
        "bb_upper": F.col("bb_mid") + F.lit(BB_WIDTH) * F.col("bb_std"),
        "bb_lower": F.col("bb_mid") - F.lit(BB_WIDTH) * F.col("bb_std"),
    })
    return out.drop("_gain", "_loss", "_avg_gain", "_avg_loss")


def bollinger_bands(df: DataFrame, key: str = "symbol", order: str = "date", value: str = "close") -> DataFrame:
    """bb_mid (20-row mean), bb_std and the bands two deviations away."""
    mid = F.avg(value).over(trailing(BB_WINDOW, key, order))
    std = F.coalesce(F.stddev_samp(value).over(trailing(BB_WINDOW, key, order)), F.lit(0.0))
    out = df.withColumns({"bb_mid": mid, "bb_std": std})
    return out.withColumns({
        "bb_upper": F.col("bb_mid") + F.lit(BB_WIDTH) * F.col("bb_std"),
        "bb_lower": F.col("bb_mid") - F.lit(BB_WIDTH) * F.col("bb_std"),
    })


def rsi(df: DataFrame, key: str = "symbol", order: str = "date", value: str = "close") -> DataFrame:
    staged = _with_change(df, key, order, value)
    w14 = trailing(RSI_WINDOW, key, order)
    full = F.row_number().over(by_symbol(key, order)) >= RSI_WINDOW
    out = staged.withColumn(
        "rsi", rsi_from_means(F.when(full, F.avg("_gain").over(w14)), F.when(full, F.avg("_loss").over(w14)))
    )
    return out.drop("_gain", "_loss")


def forward_fill(df: DataFrame, columns: list[str] | None = None, key: str = "symbol",
                 order: str = "date") -> DataFrame:
    """NULLs take the latest earlier non-NULL value of the same column and key."""
    columns = [c for c in (columns or BAR_VALUE_COLUMNS) if c in df.columns]
    upto = by_symbol(key, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in columns})


def fill_constant(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """RSI NULL becomes 50, the band deviation 0, and every other NULL value 0."""
    columns = [c for c in (columns or BAR_VALUE_COLUMNS + INDICATOR_COLUMNS) if c in df.columns]
    fills = {}
    for c in columns:
        default = RSI_NEUTRAL if c == "rsi" else 0.0
        fills[c] = F.coalesce(F.col(c), F.lit(default))
    return df.withColumns(fills)


def indicators(df: DataFrame, key: str = "symbol", order: str = "date", value: str = "close") -> DataFrame:
    """Bars plus ma50, ma200, rsi, bb_mid, bb_std, bb_upper, bb_lower, filled.

    Indicators are computed on the given closes, then every column (bar and
    indicator alike) is forward filled within the key and what is still NULL
    becomes 0.  Output ``close`` is the filled close.  Later rows never change
    earlier ones.
    """
    value_cols = [c for c in BAR_VALUE_COLUMNS if c in df.columns] + INDICATOR_COLUMNS
    raw = raw_indicators(df, key, order, value)
    filled = forward_fill(raw, value_cols, key, order)
    return fill_constant(filled, value_cols)


def second_pass(indicator_rows: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Indicators recomputed over already filled bars (what a forecast step sees)."""
    bars = indicator_rows.drop(*INDICATOR_COLUMNS)
    return indicators(bars, key, order)
