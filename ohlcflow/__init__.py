"""ohlcflow: price-series analytics as Spark DataFrame transforms.

Daily OHLCV bars for any number of symbols go in; technical indicators,
per-symbol linear models, recursive and trend forecasts, portfolio
projections, reports and live tick state come out.  Every step is a lazy
DataFrame transform keyed by ``symbol`` so that the work spreads over a
cluster by symbol, and no bar data passes through the Spark driver.
"""

from ohlcflow.schemas import BAR_COLUMNS, FEATURE_COLUMNS, FEATURE_NAMES, INDICATOR_COLUMNS

__all__ = ["BAR_COLUMNS", "FEATURE_COLUMNS", "FEATURE_NAMES", "INDICATOR_COLUMNS"]
