"""Walk-forward accuracy: what each past forecast would have said, against the close that followed.

A symbol's daily history is bounded by the calendar, so one task holds it
whole.  The models of all steps come from running means and covariances, so
the history is read once, however many steps refit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.functions.columns import dot, utc_date
from ohlcflow.functions.shipping import ship_package
from ohlcflow.operators.indicators import by_symbol, indicators, second_pass
from ohlcflow.operators.regression import CONSTANT_TOLERANCE, RANK_TOLERANCE, regression_metrics, solve_normal_equations
from ohlcflow.schemas import FEATURE_COLUMNS
from ohlcflow.sources.model_specs import known_coefficients

#: A forecast is a rise if it exceeds the close by more than this share.
LEAST_RISE = 1e-6
START_CASH = 10_000.0
BACKTEST_SCHEMA = "symbol string, model string, n_steps long, n_held long, final_value double, hold_value double"
ACCURACY_SCHEMA = "symbol string, model string, n_scored long, rmse double, r2 double"


def running_moments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and population covariances of the first 1, 2, ... rows."""
    n = np.arange(1, len(rows) + 1)[:, None]
    means = np.cumsum(rows, axis=0) / n
    apart = rows[1:] - means[:-1]
    grown = (n[:-1] / n[1:])[:, :, None] * apart[:, :, None] * apart[:, None, :]
    spread = np.concatenate([np.zeros((1, rows.shape[1], rows.shape[1])), np.cumsum(grown, axis=0)])
    return means, spread / n[:, :, None]


def next_day_steps(fitted: np.ndarray, scored: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """Forecast of the close after bars 2, 3, ...: fitted on the ``fitted`` features before, applied to the bar's ``scored`` ones."""
    means, covariances = running_moments(np.column_stack([fitted[:-1], closes[1:]]))
    slopes = solve_steps(means, covariances)
    return means[:, -1] + np.einsum("ij,ij->i", slopes, scored[1:] - means[:, :-1])


def solve_steps(means: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    """Coefficients of every step's regression of the last column on the others, from running moments."""
    mx, cxx, cxy = means[:, :-1], covariances[:, :-1, :-1], covariances[:, :-1, -1]
    variance = np.einsum("ijj->ij", cxx)
    varies = variance > CONSTANT_TOLERANCE * np.maximum(np.abs(mx), 1.0) ** 2
    per_deviation = np.where(varies, 1 / np.sqrt(np.where(varies, variance, 1.0)), 0.0)
    values, vectors = np.linalg.eigh(cxx * per_deviation[:, :, None] * per_deviation[:, None, :])
    keep = values > RANK_TOLERANCE * np.maximum(values.max(axis=1, keepdims=True), 1e-300)
    along = np.einsum("ijk,ij->ik", vectors, cxy * per_deviation) / np.where(keep, values, np.inf)
    slopes = np.einsum("ijk,ik->ij", vectors, along) * per_deviation
    for i in np.flatnonzero(keep.sum(axis=1) != varies.sum(axis=1)):  # collinear features have many solutions
        slopes[i] = solve_normal_equations(i + 1, means[i, -1], mx[i], cxx[i], cxy[i])[1]
    return slopes


def trend_steps(given: np.ndarray) -> np.ndarray:
    """Forecast of the close after bars 2, 3, ... from the line through the given closes so far; NaN before the first."""
    at = np.flatnonzero(~np.isnan(given))
    if not len(at):
        return np.full(len(given) - 1, np.nan)
    means, covariances = running_moments(np.column_stack([at, given[at]]).astype(float))
    slopes = np.divide(covariances[:, 0, 1], covariances[:, 0, 0], out=np.zeros(len(at)), where=covariances[:, 0, 0] > 0)
    known = np.cumsum(~np.isnan(given))[1:] - 1
    ahead = np.arange(2, len(given) + 1)
    return np.where(known >= 0, means[known, 1] + slopes[known] * (ahead - means[known, 0]), np.nan)


def _errors(forecasts: np.ndarray, actuals: np.ndarray) -> dict:
    counted = ~np.isnan(forecasts) & ~np.isnan(actuals)
    forecasts, actuals = forecasts[counted], actuals[counted]
    if not len(actuals):
        return {"n_scored": 0, "rmse": None, "r2": None}
    squares = np.sum((forecasts - actuals) ** 2)
    varies = actuals.min() < actuals.max()
    return {"n_scored": len(actuals), "rmse": np.sqrt(squares / len(actuals)),
            "r2": 1 - squares / np.sum((actuals - actuals.mean()) ** 2) if varies else None}


def _forecasts(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """Each model's forecasts after all bars from the second to the last but one."""
    if len(rows) < 3:
        return {"next_day": np.array([]), "trend": np.array([])}
    next_day = next_day_steps(np.vstack(rows["fitted"]), np.vstack(rows["scored"]), rows["close"].to_numpy(float))
    return {"next_day": next_day[:-1], "trend": trend_steps(rows["given_close"].to_numpy(float))[:-1]}


def _symbol_accuracy(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date")
    actuals = rows["given_close"].to_numpy(float)[2:]
    out = [{"symbol": rows["symbol"].iloc[0], "model": model} | _errors(steps, actuals) for model, steps in _forecasts(rows).items()]
    return pd.DataFrame(out).astype({"rmse": float, "r2": float})


def _feature_history(bars: DataFrame) -> DataFrame:
    """Bars with the features that models are fitted on, and those that they score.

    Models are fitted on the first indicator pass and score the second, as the
    recursive forecast does.
    """
    features = F.array(*FEATURE_COLUMNS)
    first = indicators(bars.withColumn("given_close", F.col("close")))
    rows = second_pass(first.withColumn("fitted", features)).withColumn("scored", features)
    return rows.select("symbol", "date", "close", "given_close", "fitted", "scored")


def walk_forward_accuracy(bars: DataFrame) -> DataFrame:
    """Per symbol and model, the error of the next close forecast after every bar from the second on.

    Each forecast sees only the bars up to its own and is fitted anew.  Steps
    whose next close is missing don't count; without any, the errors are NULL.
    """
    ship_package()
    return _feature_history(bars).groupBy("symbol").applyInPandas(_symbol_accuracy, ACCURACY_SCHEMA)


def _symbol_backtest(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date")
    closes = rows["close"].to_numpy(float)[1:]
    out = []
    for model, steps in _forecasts(rows).items() if len(closes) > 1 else ():
        held = steps - closes[:-1] > LEAST_RISE * closes[:-1]
        out.append({"symbol": rows["symbol"].iloc[0], "model": model, "n_steps": len(steps), "n_held": int(held.sum()),
                    "final_value": START_CASH * np.prod(np.where(held, closes[1:] / closes[:-1], 1.0)),
                    "hold_value": START_CASH * closes[-1] / closes[0]})
    return pd.DataFrame(out, columns=["symbol", "model", "n_steps", "n_held", "final_value", "hold_value"])


def backtest(bars: DataFrame) -> DataFrame:
    """Per symbol and model, the value of a stake that is in shares only on days with a forecast rise, and of one that always is.

    The forecasts are those of ``walk_forward_accuracy``.  ``bars`` need a
    positive close on every row.  Symbols with fewer than three bars have no step.
    """
    ship_package()
    return _feature_history(bars).groupBy("symbol").applyInPandas(_symbol_backtest, BACKTEST_SCHEMA)


def model_accuracy(specs: DataFrame, bars: DataFrame) -> DataFrame:
    """Per supplied model, its errors on the bars after its training that have a next close.

    ``n_common`` and ``rmse_common`` cover only bars after the latest training
    of any of the symbol's models, so that these can be compared.
    """
    window = by_symbol()
    rows = (indicators(bars.withColumn("given_close", F.col("close"))).withColumn("label", F.lead("given_close").over(window))
            .where("label IS NOT NULL").select("symbol", "date", "label", F.array(*FEATURE_COLUMNS).alias("features")))
    latest = Window.partitionBy("symbol")
    models = known_coefficients(specs).withColumns({
        "trained": utc_date("trained_at"), "all_trained": F.max(utc_date("trained_at")).over(latest),
        "current": F.struct("trained_at", "model_id") == F.max(F.struct("trained_at", "model_id")).over(latest)})
    scored = (models.select("model_id", "symbol", "intercept", "coefficients", "trained", "all_trained").join(rows, "symbol")
              .where(F.col("date") > F.col("trained"))
              .select("model_id", "label", (F.col("date") > F.col("all_trained")).alias("is_common"),
                      (F.col("intercept") + dot(F.col("coefficients"), F.col("features"))).alias("prediction")))
    error = F.pow(F.col("prediction") - F.col("label"), F.lit(2))
    common = F.when(F.col("is_common"), error)
    errors = regression_metrics(scored, ["model_id"]).join(
        scored.groupBy("model_id").agg(F.count(common).alias("n_common"), F.sqrt(F.avg(common)).alias("rmse_common")), "model_id")
    return models.select("model_id", "symbol", "current").join(errors, "model_id", "left").select(
        "model_id", "symbol", "current", F.coalesce("n_test", F.lit(0)).alias("n_scored"), "rmse", "r2",
        F.coalesce("n_common", F.lit(0)).alias("n_common"), "rmse_common")
