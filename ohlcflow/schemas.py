"""Declared schemas of the input tables and the column lists shared by operators."""

from pyspark.sql import types as T

# Value columns of a clean daily bar, in table order.
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
BAR_VALUE_COLUMNS = PRICE_COLUMNS + ["volume"]
BAR_COLUMNS = ["symbol", "date"] + BAR_VALUE_COLUMNS

# Indicator columns added by ``operators.indicators.indicators``.
INDICATOR_COLUMNS = ["ma50", "ma200", "rsi", "bb_mid", "bb_std", "bb_upper", "bb_lower"]

# The nine model features, in model order, as table columns and as displayed names.
FEATURE_COLUMNS = ["open", "high", "low", "volume", "ma50", "ma200", "rsi", "bb_upper", "bb_lower"]
FEATURE_NAMES = ["Open", "High", "Low", "Volume", "MA50", "MA200", "RSI", "BB_Upper", "BB_Lower"]

DAILY_BARS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

BAR_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("action", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

PROVIDER_FRAMES_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
    T.StructField("open", T.ArrayType(T.DoubleType())),
    T.StructField("high", T.ArrayType(T.DoubleType())),
    T.StructField("low", T.ArrayType(T.DoubleType())),
    T.StructField("close", T.ArrayType(T.DoubleType())),
    T.StructField("adj_close", T.ArrayType(T.DoubleType())),
    T.StructField("volume", T.ArrayType(T.LongType())),
])

TICKS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("tick_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

ANALYSIS_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("mode", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("forecast_days", T.IntegerType()),
    T.StructField("investment", T.DoubleType()),
])

MODEL_SPECS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("trained_at", T.TimestampType()),
])

BAR_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in BAR_VALUE_COLUMNS]
)

INDICATOR_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS])
