"""Days on which a price series crosses its own indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.operators.indicators import by_symbol, indicators

#: Values that differ by at most this share of the larger one count as equal.
EQUAL_WITHIN = 1e-9


def exceeds(a: Column, b: Column) -> Column:
    return a - b > EQUAL_WITHIN * F.greatest(F.abs(a), F.abs(b))


def trading_signals(bars: DataFrame) -> DataFrame:
    """``symbol, date, signal, close`` for each day with a signal; ``bars`` need a close on every row.

    ``golden_cross`` and ``death_cross``: the fast moving average goes above or
    below the slow one; days on which they are equal don't interrupt a side.
    ``above_bands`` and ``below_bands``: the close leaves the Bollinger bands.
    Signals depend on earlier bars only, and a symbol's first bar has none.
    """
    window = by_symbol()
    earlier = window.rowsBetween(Window.unboundedPreceding, -1)
    side = F.when(exceeds(F.col("ma50"), F.col("ma200")), 1).when(exceeds(F.col("ma200"), F.col("ma50")), -1)
    rows = indicators(bars).withColumns({
        "side": side, "above": exceeds(F.col("close"), F.col("bb_upper")), "below": exceeds(F.col("bb_lower"), F.col("close"))})
    rows = rows.withColumns({
        "side_before": F.last("side", ignorenulls=True).over(earlier), "above_before": F.lag("above").over(window),
        "below_before": F.lag("below").over(window)})
    signals = {
        "golden_cross": "side = 1 AND side_before = -1", "death_cross": "side = -1 AND side_before = 1",
        "above_bands": "above AND NOT above_before", "below_bands": "below AND NOT below_before"}
    found = F.array_compact(F.array(*[F.when(F.expr(test), F.lit(name)) for name, test in signals.items()]))
    return rows.select("symbol", "date", F.explode(found).alias("signal"), "close")
