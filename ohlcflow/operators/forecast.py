"""Forecasts: trend lines, next-day scoring and the recursive multi-day forecast.

The recursive forecast appends one synthetic bar per step and recomputes the
indicators each time.  Rather than re-running the windows over the whole
history ``days`` times (which would also grow the plan with every step), each
key keeps a bounded state -- the latest 200 closes, the series length and
the last row -- and Spark's ``aggregate`` higher-order function folds the
steps over ``sequence(1, days)``.  The indicator values of each synthetic
row are exactly those a full recomputation would give, because every window
is at most 200 rows long and trails the current row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.functions import arrays
from ohlcflow.functions.columns import dot, safe_ratio
from ohlcflow.operators.indicators import (
    BB_WIDTH,
    BB_WINDOW,
    MA_FAST,
    MA_SLOW,
    RSI_WINDOW,
    by_symbol,
    second_pass,
)
from ohlcflow.schemas import BAR_VALUE_COLUMNS, FEATURE_COLUMNS, INDICATOR_COLUMNS
from ohlcflow.sources.storage import spread

ROW_COLUMNS = ["date"] + BAR_VALUE_COLUMNS + INDICATOR_COLUMNS
STATE_DEPTH = MA_SLOW


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def last_bar(bars: DataFrame, key: str | list[str] = "symbol", order: str = "date") -> DataFrame:
    """The row with the greatest date per key, all columns as they are, plus ``n_bars``."""
    keys = _keys(key)
    values = [c for c in bars.columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order))
    out = bars.groupBy(*keys).agg(latest.alias("_last"), F.count(F.lit(1)).alias("n_bars"))
    return out.select(*keys, *[F.col("_last")[c].alias(c) for c in values], "n_bars")


def future_dates(last: DataFrame, days: int | Column = 7, key: str | list[str] = "symbol") -> DataFrame:
    """Rows step = 1..days with date = last date + step calendar days."""
    keys = _keys(key)
    n = days if isinstance(days, Column) else F.lit(int(days))
    steps = F.explode(F.sequence(F.lit(1), n))
    out = last.where(n >= 1).select(*keys, F.col("date").alias("_last_date"), steps.alias("step"))
    return out.select(*keys, F.col("step").cast("int").alias("step"),
                      F.date_add(F.col("_last_date"), F.col("step")).alias("date"))


def fit_trend(bars: DataFrame, key: str | list[str] = "symbol", order: str = "date") -> DataFrame:
    """Least-squares line of close on the zero-based bar position ``t``.

    Bars with a NULL close keep their position but do not enter the fit.
    One close gives slope 0 and intercept that close; none gives NULLs.
    """
    keys = _keys(key)
    t = (F.row_number().over(by_symbol(keys, order)) - 1).cast("double")
    staged = bars.withColumn("_t", t)
    g = staged.groupBy(*keys).agg(
        F.regr_slope("close", "_t").alias("_slope"),
        F.regr_intercept("close", "_t").alias("_intercept"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count("close").alias("n_fit"),
        F.max_by("close", "_t").alias("last_close"),
        F.max("date").alias("last_date"),
        F.first("close", ignorenulls=True).alias("_any_close"),
    )
    slope = F.when(F.col("n_fit") == 1, F.lit(0.0)).when(F.col("n_fit") > 1, F.col("_slope"))
    intercept = F.when(F.col("n_fit") == 1, F.col("_any_close")).when(F.col("n_fit") > 1, F.col("_intercept"))
    return g.select(*keys, slope.alias("slope"), intercept.alias("intercept"), "n_bars", "n_fit",
                    "last_close", "last_date")


def forecast_trend(trend: DataFrame, days: int | Column = 7, key: str | list[str] = "symbol",
                   rsi: float = 50.0) -> DataFrame:
    """Extend each trend line: predicted_close = intercept + slope * (n_bars - 1 + k), RSI constant."""
    keys = _keys(key)
    n = days if isinstance(days, Column) else F.lit(int(days))
    live = trend.where(F.col("slope").isNotNull() & F.col("intercept").isNotNull() & (n >= 1))
    staged = live.select("*", F.explode(F.sequence(F.lit(1), n)).alias("_k"))
    return staged.select(
        *keys,
        F.date_add(F.col("last_date"), F.col("_k")).alias("date"),
        (F.col("intercept") + F.col("slope") * (F.col("n_bars") - F.lit(1) + F.col("_k"))).alias("predicted_close"),
        F.lit(rsi).alias("rsi"),
        F.col("last_close"),
    )


def score_last_row(indicator_rows: DataFrame, models: DataFrame, key: str | list[str] = "symbol") -> DataFrame:
    """Score each key's last indicator row: predicted_close for the next calendar day."""
    keys = _keys(key)
    last = last_bar(indicator_rows, keys)
    feats = F.array(*[F.col(c) for c in FEATURE_COLUMNS])
    joined = last.join(models.select(*keys, "intercept", "coefficients"), keys, "inner")
    return joined.select(
        *keys, "date",
        F.date_add("date", 1).alias("next_date"),
        (F.col("intercept") + dot(F.col("coefficients"), feats)).alias("predicted_close"),
        *[F.col(c) for c in BAR_VALUE_COLUMNS],
    )


def synthetic_bar(last_row: Column, prediction: Column) -> Column:
    """Next bar from a prediction: open is the last close, close and adj_close the prediction."""
    prev = last_row["close"]
    return F.struct(
        F.date_add(last_row["date"], 1).alias("date"),
        prev.alias("open"),
        F.greatest(prev, prediction).alias("high"),
        F.least(prev, prediction).alias("low"),
        prediction.alias("close"),
        prediction.alias("adj_close"),
        F.coalesce(last_row["volume"], F.lit(0.0)).alias("volume"),
    )


def _row_with_indicators(bar: Column, closes: Column, n_rows: Column) -> Column:
    """A full row (bar plus the seven indicators) for the last element of ``closes``."""
    def build(bands: Column) -> Column:
        mid, std = bands["mean"], bands["std"]
        return F.struct(
            bar["date"].alias("date"),
            *[bar[c].alias(c) for c in BAR_VALUE_COLUMNS],
            arrays.mean(arrays.tail(closes, MA_FAST)).alias("ma50"),
            arrays.mean(arrays.tail(closes, MA_SLOW)).alias("ma200"),
            arrays.rsi_last(closes, n_rows, RSI_WINDOW).alias("rsi"),
            mid.alias("bb_mid"),
            std.alias("bb_std"),
            (mid + F.lit(BB_WIDTH) * std).alias("bb_upper"),
            (mid - F.lit(BB_WIDTH) * std).alias("bb_lower"),
        )

    return arrays.let(arrays.mean_and_std(arrays.tail(closes, BB_WINDOW)), build)


def forecast_state(first_pass: DataFrame, key: str | list[str] = "symbol", order: str = "date",
                   depth: int = STATE_DEPTH) -> DataFrame:
    """Per key: the series length, its latest ``depth`` filled closes and its last full row.

    ``first_pass`` holds ``indicators`` rows (filled bars).  The last row's
    indicators are recomputed over the filled closes -- what a second
    indicator pass would give -- from the same bounded close array the fold
    extends, so no second window pass over the history is needed.  Only the
    trailing ``depth`` rows of each key are kept before the grouping, and the
    grouping reuses the windows' partitioning.
    """
    keys = _keys(key)
    w = by_symbol(keys, order)
    n_all = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    staged = first_pass.withColumns({"_rn": F.row_number().over(w), "_n": n_all})
    recent = staged.where(F.col("_rn") > F.col("_n") - F.lit(depth))
    bar = F.struct(*[F.col(c).alias(c) for c in ["date"] + BAR_VALUE_COLUMNS])
    g = recent.groupBy(*keys).agg(
        F.max("_n").alias("n_rows"),
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("d"), F.col("close").alias("c")))).alias("_hist"),
        F.max_by(bar, F.col(order)).alias("_bar"),
    )
    g = g.select(*keys, "n_rows", F.transform("_hist", lambda x: x["c"]).alias("closes"), "_bar")
    return g.select(*keys, "n_rows", "closes",
                    _row_with_indicators(F.col("_bar"), F.col("closes"), F.col("n_rows")).alias("last_row"))


def fold_forecast(state: DataFrame, models: DataFrame, days: int | str | Column = 7,
                  key: str | list[str] = "symbol") -> DataFrame:
    """Predicted rows of the recursive forecast, one per key and step.

    Each step scores the current last row (features in model order), appends
    the synthetic bar and computes its indicators over the closes so far, so
    a predicted row's bands and RSI include its own close.
    """
    keys = _keys(key)
    carried = [days] if isinstance(days, str) else []
    n = F.col(days) if isinstance(days, str) else days if isinstance(days, Column) else F.lit(int(days))
    joined = state.join(models.select(*keys, "intercept", "coefficients", *carried), keys, "inner")
    joined = spread(joined.where(n >= 1), *keys)
    empty_rows = F.slice(F.array(F.col("last_row")), 2, 1)
    init = F.struct(
        F.col("closes").alias("closes"),
        F.col("n_rows").cast("long").alias("n"),
        F.col("last_row").alias("last"),
        empty_rows.alias("out"),
    )

    def step(acc, _k):
        last = acc["last"]
        feats = F.array(*[last[c] for c in FEATURE_COLUMNS])
        prediction = F.col("intercept") + dot(F.col("coefficients"), feats)

        def with_prediction(p: Column) -> Column:
            closes = arrays.tail(F.concat(acc["closes"], F.array(p)), STATE_DEPTH)
            n_next = acc["n"] + F.lit(1)

            def with_closes(cl: Column) -> Column:
                row = _row_with_indicators(synthetic_bar(last, p), cl, n_next)
                return arrays.let(row, lambda r: F.struct(
                    cl.alias("closes"),
                    n_next.alias("n"),
                    r.alias("last"),
                    F.concat(acc["out"], F.array(r)).alias("out"),
                ))

            return arrays.let(closes, with_closes)

        return arrays.let(prediction, with_prediction)

    folded = joined.select(*keys, F.aggregate(F.sequence(F.lit(1), n), init, step)["out"].alias("_rows"))
    return folded.select(*keys, F.inline("_rows")).withColumn("predicted", F.lit(True))


def forecast_recursive(first_pass: DataFrame, models: DataFrame, days: int | str | Column = 7,
                       key: str | list[str] = "symbol", order: str = "date") -> DataFrame:
    """History and ``days`` predicted rows per key, indicators as a full recomputation gives.

    ``first_pass`` is ``indicators`` over the bars; the model is never refitted.
    ``days`` is a number of days, or the name of a column of ``models``
    holding each key's own horizon.
    History rows carry the indicators recomputed over the filled history.
    """
    keys = _keys(key)
    filled = second_pass(first_pass, keys, order)
    state = forecast_state(first_pass, keys, order)
    predicted = fold_forecast(state, models, days, keys)
    history = filled.select(*keys, *ROW_COLUMNS).withColumn("predicted", F.lit(False))
    has_model = models.select(*keys).distinct()
    history = history.join(has_model, keys, "left_semi")
    return history.unionByName(predicted)


def forecast_table(forecast: DataFrame, key: str | list[str] = "symbol") -> DataFrame:
    """Predicted rows only, with the five displayed columns."""
    keys = _keys(key)
    return forecast.where(F.col("predicted")).select(
        *keys, "date", F.col("close").alias("predicted_close"), "bb_upper", "bb_lower", "rsi"
    )


def portfolio_value(investment: Column, last_close: Column, predicted_close: Column) -> Column:
    """Value of ``investment`` bought at ``last_close`` (fractional shares) at ``predicted_close``."""
    return safe_ratio(investment, last_close) * predicted_close
