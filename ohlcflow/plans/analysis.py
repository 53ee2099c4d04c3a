"""End-to-end analyses: model training for every symbol, and dashboard requests.

A request names a symbol, a trailing period, a horizon and an investment.
Every request is analysed over exactly its own period, so requests are the
key of the windows, fits and forecasts here (``request_id`` with its
``symbol``).  The bar rows of all requests are produced by one join and
hash-partitioned by request, which spreads a heavily requested symbol over
many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.columns import direction
from ohlcflow.functions.text import fixed, iso_date
from ohlcflow.operators import forecast as FC
from ohlcflow.operators import indicators as I
from ohlcflow.operators import regression as R
from ohlcflow.plans import common as C
from ohlcflow.plans.jobs import light_history_of
from ohlcflow.schemas import BAR_COLUMNS, FEATURE_NAMES, INDICATOR_SCHEMA
from ohlcflow.sources import storage as S
from ohlcflow.sources.requests import period_rows

REQUEST_KEY = ["request_id", "symbol"]
SYMBOL = ["symbol"]


# ---------------------------------------------------------------- training

def model_table(first_pass: DataFrame, symbols: DataFrame) -> DataFrame:
    """Two rows per symbol: the same-day model with hold-out metrics, and the next-day model."""
    feats = C.model_features(first_pass, SYMBOL)
    solved = C.solve_both(first_pass, feats, SYMBOL)
    same = C.same_day_from(solved, SYMBOL, symbols)
    metrics = R.regression_metrics(C.same_day_scores(feats, same, SYMBOL))
    same = same.join(metrics, "symbol", "left").select(
        "symbol", F.lit("same_day").alias("model"), "intercept", "coefficients", "feature_cols", "n_train",
        "rmse", "r2")
    nxt = C.next_day_from(solved, SYMBOL, symbols).select(
        "symbol", F.lit("next_day").alias("model"), "intercept", "coefficients", "feature_cols", "n_train",
        F.lit(None).cast("double").alias("rmse"), F.lit(None).cast("double").alias("r2"))
    return same.unionByName(nxt)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators over each symbol's full history, then both models; writes both tables."""
    bars = C.bars(spark, data_dir)
    ind_path = S.table_path(spark, data_dir, "indicators")
    models_path = S.table_path(spark, data_dir, "models")
    S.write_table(I.indicators(bars), ind_path, ["symbol"])
    first = S.read_table(spark, ind_path, INDICATOR_SCHEMA).repartition("symbol")
    symbols = first.select("symbol").distinct()
    S.write_table(model_table(first, symbols), models_path)
    return spark.read.parquet(models_path)


# ---------------------------------------------------------------- requests

def _requests(spark: SparkSession, data_dir: str, mode: str, once: bool = True) -> DataFrame:
    """The valid requests of a mode; ``once`` writes them, so that later uses don't validate them again."""
    valid = C.validated_requests(spark, data_dir)
    valid = valid.where(F.col("valid") & (F.col("mode") == F.lit(mode)))
    if not once:
        return valid
    S.shared_dir(spark)
    return valid.checkpoint(eager=True)


def request_history(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Each request's bars inside its period, partitioned by request."""
    rows = period_rows(requests, bars).select(*BAR_COLUMNS, "request_id")
    return rows.repartition("request_id")


def _materialise(spark: SparkSession, df: DataFrame, path: str | None) -> DataFrame:
    """Write ``df`` to ``path`` and read it back (cuts lineage); lazy pass-through without a path."""
    if path is None:
        return df
    S.write_table(df, path)
    return spark.read.parquet(path)


def full_analysis_frames(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> dict[str, DataFrame]:
    """Every output of the full analysis, keyed by name.

    With ``stage_dir`` the per-request indicator rows, the models and the
    forecast series are written there once and every output is derived from
    them; without it everything stays one lazy plan.
    """
    def stage(name: str) -> str | None:
        return f"{stage_dir}/{name}" if stage_dir else None

    req = _requests(spark, data_dir, "full", once=stage_dir is not None)
    hist = request_history(req, C.bars(spark, data_dir))
    first = _materialise(spark, I.indicators(hist, key=REQUEST_KEY), stage("indicators"))
    if stage_dir:
        first = first.repartition("request_id")
    keys = req.select(*REQUEST_KEY)
    feats = C.model_features(first, REQUEST_KEY)
    if stage_dir:
        solved = C.solve_both(first, feats, REQUEST_KEY)
        same = C.same_day_from(solved, REQUEST_KEY, keys)
        nxt = C.next_day_from(solved, REQUEST_KEY, keys)
    else:
        same = C.same_day_models(feats, REQUEST_KEY, keys)
        nxt = C.next_day_models(first, REQUEST_KEY, keys)
    scored = _materialise(spark, C.same_day_scores(feats, same, REQUEST_KEY), stage("same_day_scores"))
    metrics = R.regression_metrics(scored, REQUEST_KEY)
    nxt = nxt.join(req.select("request_id", "forecast_days"), "request_id")
    series = _materialise(spark, FC.forecast_recursive(first, nxt, "forecast_days", key=REQUEST_KEY),
                          stage("series"))
    last_close = series.where(~F.col("predicted")).groupBy(*REQUEST_KEY).agg(
        F.max_by("close", "date").alias("last_close"))
    table = FC.forecast_table(series, REQUEST_KEY)
    result = (table.join(metrics.select(*REQUEST_KEY, "rmse", "r2"), REQUEST_KEY, "left")
              .join(last_close, REQUEST_KEY, "left")
              .join(req.select("request_id", "investment"), "request_id"))
    value = FC.portfolio_value(F.col("investment"), F.col("last_close"), F.col("predicted_close"))
    forecasts = result.withColumn("portfolio_value", value)
    result = forecasts.select("request_id", "symbol", "date", "predicted_close", "bb_upper", "bb_lower", "rsi",
                              "rmse", "r2", "portfolio_value")
    chart = series.select("request_id", "symbol", "date", "open", "high", "low", "close",
                          F.coalesce(direction(F.col("close"), F.col("open")), F.lit(0)).alias("direction"),
                          "ma50", "ma200", "bb_upper", "bb_lower", "predicted")
    samples = scored.withColumn(
        "rank", F.row_number().over(I.by_symbol(REQUEST_KEY)).cast("int")).where(F.col("rank") <= 20)
    return {"result": result, "forecasts": forecasts, "chart": chart,
            "samples": samples.select("request_id", "symbol", "rank", "date", "prediction", "label")}


def full_analysis(spark: SparkSession, data_dir: str, write_outputs: bool = True) -> DataFrame:
    """Per valid full-mode request: recursive forecast with bands, RSI, fit metrics and portfolio value.

    With ``write_outputs`` the forecast table, its CSV export, the report
    lines, the chart series and the sample predictions are written too.
    """
    if not write_outputs:
        return full_analysis_frames(spark, data_dir)["result"]
    frames = full_analysis_frames(spark, data_dir, S.new_run_dir(spark, data_dir, "full_analysis_stage"))
    path = S.table_path(spark, data_dir, "full_analysis")
    S.write_table(frames["result"], path)
    result = spark.read.parquet(path)
    S.write_table(frames["chart"], S.table_path(spark, data_dir, "full_analysis_chart"))
    S.write_table(frames["samples"], S.table_path(spark, data_dir, "full_analysis_samples"))
    table = result.select(F.col("request_id").cast("string").alias("folder"), "date", "predicted_close",
                          "bb_upper", "bb_lower", "rsi")
    write_forecast_csv(table, S.table_path(spark, data_dir, "full_analysis_csv"), "folder")
    lines = full_report_lines(result, REQUEST_KEY)
    S.write_table(lines, S.table_path(spark, data_dir, "full_analysis_report"))
    return result


def light_analysis_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    req = _requests(spark, data_dir, "light")
    hist = request_history(req, C.bars(spark, data_dir)).checkpoint(eager=True)
    trend = FC.fit_trend(hist, key=REQUEST_KEY).join(req.select("request_id", "forecast_days", "investment"),
                                                     "request_id")
    fc = FC.forecast_trend(trend, F.col("forecast_days"), key=REQUEST_KEY)
    fc = fc.join(req.select("request_id", "investment"), "request_id")
    value = FC.portfolio_value(F.col("investment"), F.col("last_close"), F.col("predicted_close"))
    forecasts = fc.withColumn("portfolio_value", value)
    result = forecasts.select("request_id", "symbol", "date", "predicted_close", "rsi", "portfolio_value")
    return {"result": result, "forecasts": forecasts, "chart": light_history_of(hist)}


def light_analysis(spark: SparkSession, data_dir: str, write_outputs: bool = True) -> DataFrame:
    """Per valid light-mode request: trend forecast, constant RSI 50 and portfolio value."""
    frames = light_analysis_frames(spark, data_dir)
    if not write_outputs:
        return frames["result"]
    path = S.table_path(spark, data_dir, "light_analysis")
    S.write_table(frames["result"], path)
    result = spark.read.parquet(path)
    S.write_table(frames["chart"], S.table_path(spark, data_dir, "light_analysis_chart"))
    table = result.select(F.col("request_id").cast("string").alias("folder"), "date", "predicted_close", "rsi")
    write_trend_csv(table, S.table_path(spark, data_dir, "light_analysis_csv"), "folder")
    lines = light_report_lines(result, REQUEST_KEY)
    S.write_table(lines, S.table_path(spark, data_dir, "light_analysis_report"))
    return result


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasts of all valid requests beside the closes that followed, where there are any.

    ``actual_value`` is what the request's investment was worth at that close.
    """
    stage_dir = S.new_run_dir(spark, data_dir, "forecast_outcomes_stage")
    columns = ["request_id", "symbol", "date", "predicted_close", "portfolio_value", "investment", "last_close"]
    full = full_analysis_frames(spark, data_dir, stage_dir)["forecasts"].select(F.lit("full").alias("mode"), *columns)
    light = light_analysis_frames(spark, data_dir)["forecasts"].select(F.lit("light").alias("mode"), *columns)
    actual = C.bars(spark, data_dir).where("close IS NOT NULL").select("symbol", "date", F.col("close").alias("actual_close"))
    value = FC.portfolio_value(F.col("investment"), F.col("last_close"), F.col("actual_close"))
    return full.unionByName(light).join(actual, ["symbol", "date"]).select(
        "request_id", "mode", "symbol", "date", "predicted_close", "actual_close", "portfolio_value",
        F.when(F.col("portfolio_value").isNotNull(), value).alias("actual_value"))


# ---------------------------------------------------------------- exports and reports

FORECAST_CSV_HEADER = ["Date", "Predicted_Close", "BB_Upper", "BB_Lower", "RSI"]
TREND_CSV_HEADER = ["Date", "Predicted_Close", "RSI"]


def _write_csv(table: DataFrame, path: str, folder: str, columns: list[str], header: list[str]) -> None:
    """UTF-8 CSV with a header, one folder per ``folder`` value, rows in date order."""
    out = table.select(folder, iso_date(F.col("date")).alias(header[0]),
                       *[F.col(c).alias(h) for c, h in zip(columns, header[1:])])
    # Doubles are written in Java's shortest round-trip form, so reading the
    # files back gives the written values exactly.
    (S.spread(out, folder).sortWithinPartitions(folder, header[0])
        .write.mode("overwrite").partitionBy(folder)
        .option("header", True).option("encoding", "UTF-8").csv(path))


def write_forecast_csv(table: DataFrame, path: str, folder: str = "symbol") -> None:
    _write_csv(table, path, folder, ["predicted_close", "bb_upper", "bb_lower", "rsi"], FORECAST_CSV_HEADER)


def write_trend_csv(table: DataFrame, path: str, folder: str = "symbol") -> None:
    _write_csv(table, path, folder, ["predicted_close", "rsi"], TREND_CSV_HEADER)


def read_forecast_csv(spark: SparkSession, path: str, header: list[str], names: list[str]) -> DataFrame:
    """Read an export back: the folder value becomes ``symbol``, columns get table names."""
    schema = "symbol string, " + ", ".join(
        [f"`{h}` {'date' if h == 'Date' else 'double'}" for h in header])
    df = spark.read.option("header", True).schema(schema).csv(path)
    return df.select("symbol", *[F.col(f"`{h}`").alias(n) for h, n in zip(header, names)])


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """line_no from 1 per key over (block, order) ranks."""
    w = I.by_symbol(keys, ["_block", "_order"])
    return rows.withColumn("line_no", F.row_number().over(w).cast("int"))


def full_report_lines(table: DataFrame, keys: list[str], metrics: DataFrame | None = None) -> DataFrame:
    """Title, metrics, header, then one line per forecast day (2 decimals)."""
    sym = F.col("symbol")
    firsts = table.select(*keys, *(["rmse", "r2"] if metrics is None else [])).dropDuplicates(keys)
    if metrics is not None:
        firsts = firsts.join(metrics, "symbol", "left")
    title = firsts.select(*keys, F.lit(0).alias("_block"), F.lit(None).cast("date").alias("_order"),
                          F.concat(F.lit("Stock Report - "), sym).alias("line"))
    stats = firsts.select(*keys, F.lit(1).alias("_block"), F.lit(None).cast("date").alias("_order"),
                          F.concat(F.lit("RMSE: "), fixed(F.col("rmse"), 4), F.lit(", R²: "),
                                   fixed(F.col("r2"), 4)).alias("line"))
    head = firsts.select(*keys, F.lit(2).alias("_block"), F.lit(None).cast("date").alias("_order"),
                         F.lit("Date | Predicted Close | BB Upper | BB Lower | RSI").alias("line"))
    body = table.select(*keys, F.lit(3).alias("_block"), F.col("date").alias("_order"),
                        F.concat_ws(" | ", iso_date(F.col("date")), fixed(F.col("predicted_close"), 2),
                                    fixed(F.col("bb_upper"), 2), fixed(F.col("bb_lower"), 2),
                                    fixed(F.col("rsi"), 2)).alias("line"))
    lines = title.unionByName(stats).unionByName(head).unionByName(body)
    return _numbered(lines, keys).select(*keys, "line_no", "line")


def light_report_lines(table: DataFrame, keys: list[str]) -> DataFrame:
    """Title, header, then one line per trend forecast day (2 decimals); no metrics."""
    firsts = table.select(*keys).dropDuplicates(keys)
    title = firsts.select(*keys, F.lit(0).alias("_block"), F.lit(None).cast("date").alias("_order"),
                          F.concat(F.lit("Stock Report - "), F.col("symbol")).alias("line"))
    head = firsts.select(*keys, F.lit(1).alias("_block"), F.lit(None).cast("date").alias("_order"),
                         F.lit("Date | Predicted Close | RSI").alias("line"))
    body = table.select(*keys, F.lit(2).alias("_block"), F.col("date").alias("_order"),
                        F.concat_ws(" | ", iso_date(F.col("date")), fixed(F.col("predicted_close"), 2),
                                    fixed(F.col("rsi"), 2)).alias("line"))
    lines = title.unionByName(head).unionByName(body)
    return _numbered(lines, keys).select(*keys, "line_no", "line")


def write_report_text(lines: DataFrame, path: str, folder: str = "symbol") -> None:
    """Report text files, one folder per key, lines in order."""
    (S.spread(lines, folder).sortWithinPartitions(folder, "line_no").select(folder, "line")
          .write.mode("overwrite").partitionBy(folder).text(path))


# ---------------------------------------------------------------- per-symbol outputs

def _symbol_forecast(spark: SparkSession, data_dir: str, days: int = 7) -> tuple[DataFrame, DataFrame]:
    bars = C.bars(spark, data_dir)
    S.shared_dir(spark)
    first = I.indicators(bars).checkpoint(eager=True)
    symbols = first.select("symbol").distinct()
    first = C.dealt_by_symbol(first, first)
    models = C.next_day_models(first, SYMBOL, symbols)
    return first, FC.forecast_recursive(first, models, days)


def export_forecast_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's forecast table written as CSV (one folder per symbol) and read back."""
    _, series = _symbol_forecast(spark, data_dir)
    path = S.table_path(spark, data_dir, "forecast_csv")
    write_forecast_csv(FC.forecast_table(series), path)
    names = ["date", "predicted_close", "bb_upper", "bb_lower", "rsi"]
    return read_forecast_csv(spark, path, FORECAST_CSV_HEADER, names)


def export_trend_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's trend forecast written as CSV (one folder per symbol) and read back."""
    trend = FC.fit_trend(C.bars(spark, data_dir))
    table = FC.forecast_trend(trend, 7).select("symbol", "date", "predicted_close", "rsi")
    path = S.table_path(spark, data_dir, "trend_csv")
    write_trend_csv(table, path)
    return read_forecast_csv(spark, path, TREND_CSV_HEADER, ["date", "predicted_close", "rsi"])


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines per symbol: title, same-day metrics, header and the forecast days."""
    first, series = _symbol_forecast(spark, data_dir)
    symbols = first.select("symbol").distinct()
    feats = C.model_features(first, SYMBOL)
    same = C.same_day_models(feats, SYMBOL, symbols)
    metrics = R.regression_metrics(C.same_day_scores(feats, same, SYMBOL)).select("symbol", "rmse", "r2")
    lines = full_report_lines(FC.forecast_table(series), SYMBOL, metrics)
    path = S.table_path(spark, data_dir, "forecast_report")
    S.write_table(lines, path)
    write_report_text(spark.read.parquet(path), S.table_path(spark, data_dir, "forecast_report_text"))
    return spark.read.parquet(path)


def forecast_report_light(spark: SparkSession, data_dir: str) -> DataFrame:
    trend = FC.fit_trend(C.bars(spark, data_dir))
    S.shared_dir(spark)
    # Titles, headers and forecast lines come from one small table, so the bars are read once.
    table = FC.forecast_trend(trend, 7).checkpoint(eager=True)
    lines = light_report_lines(table, SYMBOL)
    path = S.table_path(spark, data_dir, "forecast_report_light")
    S.write_table(lines, path)
    write_report_text(spark.read.parquet(path), S.table_path(spark, data_dir, "forecast_report_light_text"))
    return spark.read.parquet(path)


