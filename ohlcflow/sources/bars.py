"""Readers for the bar sources and the cleaning steps every bar table goes through.

``scan_bars`` is the bar set all analyses start from: the provider's daily
bars (deduplicated, NaN turned into NULL, volume as double) unioned with the
long form of the multi-ticker provider frames.  It is hash-partitioned by
``symbol`` once, and the key deduplication runs on that partitioning, so the
per-symbol windows downstream need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcflow.functions.columns import nan_to_null
from ohlcflow.schemas import (
    BAR_COLUMNS,
    BAR_SCHEMA,
    BAR_VALUE_COLUMNS,
    DAILY_BARS_SCHEMA,
    PRICE_COLUMNS,
    PROVIDER_FRAMES_SCHEMA,
)

KNOWN_RAW_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]
#: Bars that one task holds, on average.  The windows over them take some 100 MB.
BARS_PER_TASK = 100_000


def read_daily_bars(spark: SparkSession, path: str) -> DataFrame:
    """Raw provider bars read with their declared schema."""
    return spark.read.schema(DAILY_BARS_SCHEMA).parquet(path)


def read_provider_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROVIDER_FRAMES_SCHEMA).parquet(path)


def empty_bars(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], BAR_SCHEMA)


def select_ohlcv(raw: DataFrame) -> DataFrame:
    """Keep the known bar columns that exist, in source order; values and types unchanged."""
    keep = [c for c in raw.columns if c in KNOWN_RAW_COLUMNS]
    return raw.select(*keep)


def parse_dates(raw: DataFrame) -> DataFrame:
    """Bar date as a calendar date; the load time stays a UTC instant."""
    out = raw.withColumn("date", F.to_date(F.col("date")))
    if "loaded_at" in raw.columns:
        out = out.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    return out


def cast_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast the numeric bar (and indicator) columns present to double, NaN becoming NULL."""
    names = columns or (BAR_VALUE_COLUMNS + ["ma50", "ma200", "rsi", "bb_upper", "bb_lower"])
    present = [c for c in names if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present})


def bad_print_reason(open_: Column, high: Column, low: Column, close: Column, adj_close: Column) -> Column:
    """Why a bar is a bad print, or NULL when it is acceptable.

    A bar is bad when any non-NULL price is zero or negative, or when high
    and low are both set and high < low.  A NULL close alone is not bad.
    """
    reason = F.lit(None).cast("string")
    reason = F.when(high.isNotNull() & low.isNotNull() & (high < low), F.lit("high_below_low")).otherwise(reason)
    for name, c in reversed(list(zip(PRICE_COLUMNS, [open_, high, low, close, adj_close]))):
        reason = F.when(c.isNotNull() & (c <= 0), F.lit(f"non_positive_{name}")).otherwise(reason)
    return reason


def clean_daily_bars(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Daily bars with NaN prices as NULL and volume as double (no deduplication yet)."""
    cols = [F.col("symbol"), F.col("date")] + [nan_to_null(c).alias(c) for c in BAR_VALUE_COLUMNS]
    if keep_loaded_at:
        cols.append(F.col("loaded_at"))
    return raw.select(*cols)


def flatten_ticker_columns(frames: DataFrame) -> DataFrame:
    """Long bars from multi-ticker frames: one row per (ticker, date) and frame.

    Position i of every value array belongs to ``tickers[i]``.  Positions
    where all six values are NULL give no row.  Overlapping frames repeat a
    (ticker, date) with equal values; ``dedupe_bars`` keeps one of them.
    """
    zipped = F.arrays_zip(
        F.col("tickers").alias("symbol"),
        F.col("open").alias("open"),
        F.col("high").alias("high"),
        F.col("low").alias("low"),
        F.col("close").alias("close"),
        F.col("adj_close").alias("adj_close"),
        F.col("volume").alias("volume"),
    )
    long = frames.select(F.col("date"), F.inline(zipped))
    out = long.select(
        "symbol", "date",
        *[nan_to_null(c).alias(c) for c in BAR_VALUE_COLUMNS],
    )
    any_value = F.lit(False)
    for c in BAR_VALUE_COLUMNS:
        any_value = any_value | F.col(c).isNotNull()
    return out.where(F.col("symbol").isNotNull() & any_value)


def tasks_for(n_bars: int, spark: SparkSession) -> int:
    """Tasks over which so many bars are spread, so that none holds more as the table grows."""
    return max(spark.sparkContext.defaultParallelism, -(-n_bars // BARS_PER_TASK))


def dedupe_bars(bars: DataFrame, partitioned: bool = True, tasks: int | None = None) -> DataFrame:
    """One row per (symbol, date).  Repeated keys are exact copies, so any one is kept.

    With ``partitioned`` the rows are hash-partitioned by symbol first, into
    ``tasks`` partitions if given; the deduplication then runs without its own
    exchange and the partitioning is reused by every per-symbol window and
    aggregate that follows.
    """
    if partitioned:
        bars = bars.repartition(tasks, "symbol") if tasks else bars.repartition("symbol")
    return bars.dropDuplicates(["symbol", "date"])


def scan_bars(daily_bars: DataFrame | None, frames: DataFrame | None, partitioned: bool = True,
              tasks: int | None = None) -> DataFrame:
    """Union of the cleaned daily bars and the flattened provider frames, keyed by (symbol, date)."""
    parts = []
    if daily_bars is not None:
        parts.append(clean_daily_bars(daily_bars).select(*BAR_COLUMNS))
    if frames is not None:
        parts.append(flatten_ticker_columns(frames).select(*BAR_COLUMNS))
    if not parts:
        raise ValueError("scan_bars needs at least one source")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return dedupe_bars(union, partitioned=partitioned, tasks=tasks)


def load_bars(spark: SparkSession, daily_bars_path: str | None, frames_path: str | None,
              partitioned: bool = True) -> DataFrame:
    """Read both provider sources from Parquet and return ``scan_bars`` of them."""
    daily = read_daily_bars(spark, daily_bars_path) if daily_bars_path else None
    frames = read_provider_frames(spark, frames_path) if frames_path else None
    n_bars = daily.count() if daily is not None else 0
    if frames is not None:
        n_bars += frames.agg(F.sum(F.size("tickers"))).first()[0] or 0
    return scan_bars(daily, frames, partitioned=partitioned, tasks=tasks_for(n_bars, spark))


def adjust_prices(bars: DataFrame) -> DataFrame:
    """``bars`` with all prices on the scale of the adjusted close.

    Symbols without any adjusted close keep their prices.
    """
    adjusts = F.max(F.col("adj_close").isNotNull()).over(Window.partitionBy("symbol"))
    factor = F.when(F.col("close") != 0, F.col("adj_close") / F.col("close"))
    price = {c: F.when(F.col("_adjusts"), F.col(c) * factor).otherwise(F.col(c)) for c in ("open", "high", "low")}
    price["close"] = F.when(F.col("_adjusts"), F.col("adj_close")).otherwise(F.col("close"))
    price["adj_close"] = price["close"]
    return bars.withColumn("_adjusts", adjusts).withColumns(price).drop("_adjusts")


def sound_adjusted_bars(bars: DataFrame) -> DataFrame:
    """Adjusted bars whose close is positive and was within the day's range as given."""
    given = F.col("close")
    is_sound = (given > 0) & F.coalesce(given >= F.col("low"), F.lit(True)) & F.coalesce(given <= F.col("high"), F.lit(True))
    adjusted = adjust_prices(bars.withColumn("_is_sound", is_sound))
    return adjusted.where(F.col("_is_sound") & (F.col("close") > 0)).drop("_is_sound")
