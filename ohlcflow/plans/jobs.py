"""One job per table this library produces, each taking (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(daily_bars, provider_frames, bar_updates, ticks, analysis_requests,
model_specs).  Each job returns a lazy DataFrame; jobs that write tables
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.columns import direction
from ohlcflow.functions.split import split_label
from ohlcflow.operators import forecast as FC
from ohlcflow.operators import indicators as I
from ohlcflow.operators import regression as R
from ohlcflow.operators import signals
from ohlcflow.operators.accuracy import backtest, model_accuracy, walk_forward_accuracy
from ohlcflow.operators.peers import closest_peers, daily_returns
from ohlcflow.plans import common as C
from ohlcflow.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS, FEATURE_COLUMNS, INDICATOR_COLUMNS
from ohlcflow.sources import bars as B
from ohlcflow.sources import storage as S
from ohlcflow.sources.bars import adjust_prices, sound_adjusted_bars
from ohlcflow.sources.model_specs import read_model_specs
from ohlcflow.sources.requests import period_rows, read_requests, requested_symbols

SYMBOL = ["symbol"]
DEFAULT_DAYS = 7
DEFAULT_INVESTMENT = 10000.0


# ---------------------------------------------------------------- sources

def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bars of both provider sources, one row per (symbol, date)."""
    return C.bars(spark, data_dir)


def select_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known bar columns of the raw table, in source order, every row kept."""
    return B.select_ohlcv(spark.read.parquet(C.source(data_dir, "daily_bars")))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar date as a calendar date and the load time as a timestamp, every row kept."""
    return B.parse_dates(C.raw_daily_bars(spark, data_dir)).select("symbol", "date", "loaded_at")


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric bar columns as doubles with NaN turned into NULL, every row kept."""
    return B.cast_numeric(C.raw_daily_bars(spark, data_dir)).select(*BAR_COLUMNS)


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and completeness of each symbol's history, with raw row and repeat counts."""
    bars = C.bars(spark, data_dir)
    per_symbol = bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(F.col("close").isNull()).alias("n_null_close"),
    )
    raw = C.raw_daily_bars(spark, data_dir).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows_raw"),
        F.count_distinct("date").alias("_raw_keys"),
    )
    out = per_symbol.join(raw, "symbol", "left")
    return out.select(
        "symbol", "first_date", "last_date", "n_bars", "n_null_close",
        F.coalesce("n_rows_raw", F.lit(0).cast("long")).alias("n_rows_raw"),
        F.coalesce(F.col("n_rows_raw") - F.col("_raw_keys"), F.lit(0).cast("long")).alias("n_repeats"),
    )


def last_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bar of every symbol with its bar count."""
    return FC.last_bar(C.bars(spark, data_dir))


def chart_series_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical candlesticks with their direction, values as given."""
    bars = C.bars(spark, data_dir)
    return bars.select("symbol", "date", "open", "high", "low", "close",
                       direction(F.col("close"), F.col("open")).alias("direction"))


# ---------------------------------------------------------------- requests

def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised requests with ``valid`` and the first failing check as ``reason``."""
    return C.validated_requests(spark, data_dir)


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested tickers without any bar, with the number of requests naming each."""
    req = requested_symbols(read_requests(spark, C.source(data_dir, "analysis_requests")))
    have = C.bars(spark, data_dir).select("symbol")
    return req.join(have, "symbol", "left_anti").select("symbol", "requests")


def filter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the symbols named by at least one valid request."""
    valid = C.validated_requests(spark, data_dir).where("valid").select("symbol")
    return C.bars(spark, data_dir).join(valid, "symbol", "left_semi").select(*BAR_COLUMNS)


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request, its symbol's bars inside the requested trailing period."""
    valid = C.validated_requests(spark, data_dir).where("valid")
    return period_rows(valid, C.bars(spark, data_dir)).select(*BAR_COLUMNS, "request_id")


def request_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators over exactly each valid request's period (warm-up restarts at its first bar)."""
    valid = C.validated_requests(spark, data_dir).where("valid")
    rows = period_rows(valid, C.bars(spark, data_dir)).select(*BAR_COLUMNS, "request_id")
    out = I.indicators(rows.repartition("request_id"), key=["request_id", "symbol"])
    return out.select(*BAR_COLUMNS, *INDICATOR_COLUMNS, "request_id")


def request_indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history behind each request's forecast: indicators over the filled closes of its period."""
    return I.second_pass(request_indicators(spark, data_dir), key=["request_id", "symbol"]).select(
        "request_id", *BAR_COLUMNS, *INDICATOR_COLUMNS)


def light_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candlesticks and the historical RSI behind each light-mode request, over its period alone."""
    light = C.validated_requests(spark, data_dir).where("valid AND mode = 'light'")
    return light_history_of(period_rows(light, C.bars(spark, data_dir)).repartition("request_id"))


def light_history_of(rows: DataFrame) -> DataFrame:
    """``light_history`` of given bars with their ``request_id``."""
    return I.rsi(rows, key=["request_id", "symbol"]).select(
        "request_id", "symbol", "date", "open", "high", "low", "close",
        direction(F.col("close"), F.col("open")).alias("direction"), "rsi")


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with all prices on the scale of the adjusted close, so that a split is no price jump."""
    return adjust_prices(C.bars(spark, data_dir)).select("symbol", "date", "open", "high", "low", "close", "volume")


def trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a symbol's moving averages cross or its close leaves the Bollinger bands, without split jumps and bad prints."""
    return signals.trading_signals(sound_adjusted_bars(C.bars(spark, data_dir)))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten symbols whose daily returns move most closely with each symbol's own, so that overlapping holdings show."""
    return closest_peers(daily_returns(sound_adjusted_bars(C.bars(spark, data_dir))))


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What investing by each day's next-close forecast would have returned, against holding the shares."""
    return backtest(sound_adjusted_bars(C.bars(spark, data_dir)))


def supplied_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every supplied model on the bars after its training, and on the days that all models of its symbol share."""
    specs = read_model_specs(spark, C.source(data_dir, "model_specs"))
    return model_accuracy(specs, C.bars(spark, data_dir))


# ---------------------------------------------------------------- indicators

def _per_symbol(spark: SparkSession, data_dir: str, fn, columns: list[str]) -> DataFrame:
    return fn(C.bars(spark, data_dir)).select("symbol", "date", *columns)


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_symbol(spark, data_dir, I.time_index, ["t"])


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_symbol(spark, data_dir, I.price_change, ["change"])


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_symbol(spark, data_dir, lambda b: I.gain_loss(I.price_change(b)), ["gain", "loss"])


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_symbol(spark, data_dir, I.moving_average, ["ma50", "ma200", "ma20"])


def avg_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_symbol(spark, data_dir, lambda b: I.avg_gain_loss(I.gain_loss(I.price_change(b))),
                       ["avg_gain", "avg_loss"])


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_symbol(spark, data_dir, I.rsi, ["rsi"])


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_symbol(spark, data_dir, I.rolling_std, ["bb_std"])


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_symbol(spark, data_dir, I.bollinger_bands, ["bb_mid", "bb_std", "bb_upper", "bb_lower"])


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_symbol(spark, data_dir, I.forward_fill, BAR_VALUE_COLUMNS)


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators on the given closes, then constant fills only (nothing carried forward)."""
    cols = BAR_VALUE_COLUMNS + INDICATOR_COLUMNS
    return _per_symbol(spark, data_dir, lambda b: I.fill_constant(I.raw_indicators(b), cols), cols)


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages, RSI and Bollinger bands of every bar, forward and zero filled."""
    return C.indicator_rows(spark, data_dir).select(*BAR_COLUMNS, *INDICATOR_COLUMNS)


# ---------------------------------------------------------------- models

def _features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    bars = C.bars(spark, data_dir)
    first = I.indicators(bars)
    symbols = bars.select("symbol").distinct()
    return first, C.model_features(first, SYMBOL), symbols


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine features of every indicator row as one array, with the same day's close as label."""
    return R.assemble_features(C.indicator_rows(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of every bar, from a hash of its key."""
    bars = C.bars(spark, data_dir)
    return bars.select("symbol", "date", split_label(F.col("symbol"), F.col("date")).alias("split"))


def fit_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol regression of the close on the same day's features over the training rows."""
    _, feats, symbols = _features(spark, data_dir)
    return C.same_day_models(feats, SYMBOL, symbols).select(
        "symbol", "intercept", "coefficients", "feature_cols", "n_train")


def predict_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, symbols = _features(spark, data_dir)
    models = C.same_day_models(feats, SYMBOL, symbols)
    return C.same_day_scores(feats, models, SYMBOL).select("symbol", "date", "label", "prediction")


def _same_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, symbols = _features(spark, data_dir)
    models = C.same_day_models(feats, SYMBOL, symbols)
    metrics = R.regression_metrics(C.same_day_scores(feats, models, SYMBOL))
    return symbols.join(metrics, "symbol", "left")


def eval_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _same_day_metrics(spark, data_dir)
    return m.select("symbol", "rmse", F.coalesce("n_test", F.lit(0).cast("long")).alias("n_test"))


def eval_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    return _same_day_metrics(spark, data_dir).select("symbol", "r2")


def sample_predictions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The 20 earliest test predictions of each symbol, rank 1 for the earliest."""
    scored = predict_same_day(spark, data_dir)
    w = I.by_symbol()
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("symbol", "rank", "date", "prediction", "label")


def next_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    first = C.indicator_rows(spark, data_dir)
    w = I.by_symbol()
    staged = first.withColumns({"target_next_close": F.lead("close").over(w), "_nd": F.lead("date").over(w)})
    return staged.where(F.col("_nd").isNotNull()).select("symbol", "date", "target_next_close")


def fit_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol regression of the next bar's close on today's features, all rows."""
    first, _, symbols = _features(spark, data_dir)
    return C.next_day_models(first, SYMBOL, symbols).select(
        "symbol", "intercept", "coefficients", "feature_cols", "n_train")


def pooled_same_day_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One same-day model over all symbols' training rows, with pooled test metrics."""
    _, feats, _ = _features(spark, data_dir)
    train = feats.where(F.col("split") == "train")
    model = R.fit_linear(train, len(FEATURE_COLUMNS), [])
    # The pooled model is one row; it joins every test row on a constant key.
    one = F.lit(1).alias("_one")
    test = feats.where(F.col("split") == "test").select("*", one)
    live = model.where(F.col("coefficients").isNotNull()).select("intercept", "coefficients", one)
    scored = test.join(F.broadcast(live), "_one")
    scored = scored.withColumn("prediction", F.col("intercept") + R.dot(F.col("coefficients"), F.col("features")))
    metrics = R.regression_metrics(scored, []).select("*", one)
    return model.select("*", one).join(metrics, "_one", "left").select(
        "intercept", "coefficients", "n_train",
        F.coalesce("n_test", F.lit(0).cast("long")).alias("n_test"),
        F.when(F.col("n_test") > 0, F.col("rmse")).alias("rmse"), "r2")


def predict_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    first, _, symbols = _features(spark, data_dir)
    models = C.next_day_models(first, SYMBOL, symbols)
    return FC.score_last_row(first, models).select("symbol", "date", "next_date", "predicted_close")


def resolve_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current supplied model per symbol, coefficients mapped onto the nine features."""
    return C.current_models(spark, data_dir)


def predict_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    first = C.indicator_rows(spark, data_dir)
    models = C.current_models(spark, data_dir)
    scored = FC.score_last_row(first, models)
    return scored.join(models.select("symbol", "model_id"), "symbol").select(
        "symbol", "model_id", "next_date", "predicted_close")


# ---------------------------------------------------------------- forecasts

def fit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of close against bar position, per symbol."""
    return FC.fit_trend(C.bars(spark, data_dir)).select("symbol", "slope", "intercept", "n_bars", "n_fit")


def future_dates(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    last = C.bars(spark, data_dir).groupBy("symbol").agg(F.max("date").alias("date"))
    return FC.future_dates(last, days)


def forecast_trend(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    trend = FC.fit_trend(C.bars(spark, data_dir))
    return FC.forecast_trend(trend, days).select("symbol", "date", "predicted_close", "rsi")


def portfolio_trend(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS,
                    investment: float = DEFAULT_INVESTMENT) -> DataFrame:
    trend = FC.fit_trend(C.bars(spark, data_dir))
    fc = FC.forecast_trend(trend, days)
    value = FC.portfolio_value(F.lit(investment), F.col("last_close"), F.col("predicted_close"))
    return fc.select("symbol", "date", "predicted_close", value.alias("portfolio_value"))


def synthetic_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first forecast bar of every symbol."""
    first, _, symbols = _features(spark, data_dir)
    return _synthetic_bars(first, C.next_day_models(first, SYMBOL, symbols))


def _synthetic_bars(first: DataFrame, models: DataFrame) -> DataFrame:
    scored = FC.score_last_row(first, models)
    last = F.struct(*[F.col(c) for c in ["date"] + BAR_VALUE_COLUMNS])
    bar = FC.synthetic_bar(last, F.col("predicted_close"))
    return scored.select("symbol", bar.alias("b")).select("symbol", "b.*")


def _recursive(spark: SparkSession, data_dir: str, days: int, supplied: bool = False) -> DataFrame:
    first, _, symbols = _features(spark, data_dir)
    # The first pass feeds the model fit, the forecast state and the history
    # rows; writing it once to reliable storage keeps it from being computed
    # three times.
    S.shared_dir(spark)
    first = first.checkpoint(eager=True)
    symbols = first.select("symbol").distinct()
    first = C.dealt_by_symbol(first, first)
    if supplied:
        models = C.current_models(spark, data_dir).join(symbols, "symbol", "left_semi")
    else:
        models = C.next_day_models(first, SYMBOL, symbols)
    return FC.forecast_recursive(first, models, days)


def append_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """History plus the first synthetic bar, indicators recomputed over the whole series."""
    S.shared_dir(spark)
    first = _features(spark, data_dir)[0].checkpoint(eager=True)
    models = C.next_day_models(C.dealt_by_symbol(first, first), SYMBOL, first.select("symbol").distinct())
    series = (first.select(*BAR_COLUMNS, F.lit(False).alias("predicted"))
              .unionByName(_synthetic_bars(first, models).withColumn("predicted", F.lit(True))))
    return I.indicators(C.dealt_by_symbol(series, first)).select(*BAR_COLUMNS, *INDICATOR_COLUMNS, "predicted")


def forecast_recursive(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """History and seven recursively predicted bars per symbol, indicators recomputed every step."""
    return _recursive(spark, data_dir, days)


def forecast_with_model(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """The recursive forecast driven by each symbol's current supplied model."""
    return _recursive(spark, data_dir, days, supplied=True)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward error of the next-day model and of the trend line, per symbol."""
    return walk_forward_accuracy(C.bars(spark, data_dir))


def forecast_table(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    return FC.forecast_table(_recursive(spark, data_dir, days))


def portfolio_projection(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS,
                         investment: float = DEFAULT_INVESTMENT) -> DataFrame:
    """Value of an investment bought at the last filled close along the recursive forecast."""
    fc = _recursive(spark, data_dir, days)
    last_close = fc.where(~F.col("predicted")).groupBy("symbol").agg(
        F.max_by("close", "date").alias("last_close"))
    table = FC.forecast_table(fc).join(last_close, "symbol")
    value = FC.portfolio_value(F.lit(investment), F.col("last_close"), F.col("predicted_close"))
    return table.select("symbol", "date", "predicted_close", value.alias("portfolio_value"))


def chart_series(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Candlesticks with overlays over history and predicted bars."""
    fc = _recursive(spark, data_dir, days)
    return fc.select("symbol", "date", "open", "high", "low", "close",
                     F.coalesce(direction(F.col("close"), F.col("open")), F.lit(0)).alias("direction"),
                     "ma50", "ma200", "bb_upper", "bb_lower", "predicted")
