"""Per-key least-squares regression without a loop on the Spark driver.

A fit per symbol is two steps:

1. ``fit_moments``: one grouped aggregation computes, per key, the row count,
   the feature and label means, and the population covariances of every
   feature pair and of each feature with the label.  These are algebraic
   aggregates, so Spark combines them map-side before the shuffle and the
   shuffled data is one small row per key and partition.
2. ``solve_moments``: a grouped pandas function solves each key's small
   normal equations (at most 9 x 9) on the executors.

The solution is ordinary least squares with an intercept.  Constant features
get a coefficient of 0.  When the remaining features are collinear (short
histories make ``ma50`` equal ``ma200``) the minimum-norm solution on centred
data is returned, as a rank-revealing least-squares solver would.  Rank is
decided on the correlation matrix so that the very different units of volume
and prices do not hide or fake a dependency.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ohlcflow.functions.columns import dot
from ohlcflow.functions.shipping import ship_package
from ohlcflow.functions.split import split_label
from ohlcflow.schemas import FEATURE_COLUMNS, FEATURE_NAMES

# Relative eigenvalue below which a direction of the correlation matrix is
# treated as an exact linear dependency.
RANK_TOLERANCE = 1e-10
# A feature whose variance is this small relative to its magnitude is constant.
CONSTANT_TOLERANCE = 1e-24


def assemble_features(df: DataFrame, features: list[str] | None = None, label: str = "close",
                      keep: list[str] | None = None) -> DataFrame:
    """``features`` array<double> in model order and ``label``; missing feature columns count as 0."""
    features = features or FEATURE_COLUMNS
    keep = keep if keep is not None else ["symbol", "date"]
    arr = F.array(*[F.col(c).cast("double") if c in df.columns else F.lit(0.0) for c in features])
    return df.select(*keep, arr.alias("features"), F.col(label).cast("double").alias("label"))


def with_split(df: DataFrame, seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    return df.withColumn("split", split_label(F.col("symbol"), F.col("date"), seed, train_fraction))


def _moment_columns(k: int) -> list[Column]:
    x = [F.col("features")[i] for i in range(k)]
    y = F.col("label")
    cols = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.var_pop(y).alias("vy")]
    cols += [F.avg(x[i]).alias(f"mx{i}") for i in range(k)]
    cols += [F.covar_pop(x[i], y).alias(f"cxy{i}") for i in range(k)]
    cols += [F.covar_pop(x[i], x[j]).alias(f"cxx{i}_{j}") for i in range(k) for j in range(i, k)]
    return cols


def fit_moments(rows: DataFrame, k: int = len(FEATURE_COLUMNS), keys: list[str] | None = None) -> DataFrame:
    """Per-key count, means and covariances of ``features`` (length k) and ``label``.

    With no keys the moments are pooled over all rows (one output row).
    """
    keys = keys if keys is not None else ["symbol"]
    if keys:
        return rows.groupBy(*keys).agg(*_moment_columns(k))
    return rows.agg(*_moment_columns(k))


def solve_normal_equations(n: float, my: float, mx: np.ndarray, cxx: np.ndarray, cxy: np.ndarray):
    """Intercept and coefficients from the moments of one key.

    ``cxx`` is the k x k population covariance of the features and ``cxy``
    their covariance with the label.  Returns (intercept, coefficients).
    """
    k = len(mx)
    beta = np.zeros(k)
    if n is None or n <= 0:
        return None, None
    var = np.diag(cxx).copy()
    scale = np.maximum(np.abs(mx), 1.0) ** 2
    active = np.where(var > CONSTANT_TOLERANCE * scale)[0]
    if active.size:
        c = cxx[np.ix_(active, active)]
        d = np.sqrt(var[active])
        corr = c / np.outer(d, d)
        rhs = cxy[active] / d
        w, v = np.linalg.eigh((corr + corr.T) / 2.0)
        keep = w > RANK_TOLERANCE * max(w.max(), 1e-300)
        # A particular solution in scaled units, then back to original units.
        gamma = v[:, keep] @ ((v[:, keep].T @ rhs) / w[keep])
        b = gamma / d
        if not keep.all():
            # Remove the component along the null space of the covariance in
            # original units, which gives the minimum-norm coefficients.
            null = v[:, ~keep] / d[:, None]
            q, _ = np.linalg.qr(null)
            b = b - q @ (q.T @ b)
        beta[active] = b
    intercept = float(my - beta @ mx)
    return intercept, beta


MODEL_SCHEMA = T.StructType([
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("n_train", T.LongType()),
])


def _solve_frame(pdf: pd.DataFrame, k: int, keys: list[str]) -> pd.DataFrame:
    out = {key: pdf[key].tolist() for key in keys}
    intercepts, coefs, counts = [], [], []
    iu = [(i, j) for i in range(k) for j in range(i, k)]
    for row in pdf.itertuples(index=False):
        r = row._asdict()
        n = int(r["n"]) if r["n"] is not None and not pd.isna(r["n"]) else 0
        counts.append(n)
        if n <= 0:
            intercepts.append(None)
            coefs.append(None)
            continue
        mx = np.array([r[f"mx{i}"] for i in range(k)], dtype=float)
        cxy = np.array([r[f"cxy{i}"] for i in range(k)], dtype=float)
        cxx = np.zeros((k, k))
        for i, j in iu:
            cxx[i, j] = cxx[j, i] = r[f"cxx{i}_{j}"]
        intercept, beta = solve_normal_equations(n, float(r["my"]), mx, cxx, cxy)
        intercepts.append(intercept)
        coefs.append([float(x) for x in beta])
    out["intercept"] = intercepts
    out["coefficients"] = coefs
    out["n_train"] = counts
    return pd.DataFrame(out)


def solve_moments(moments: DataFrame, k: int = len(FEATURE_COLUMNS), keys: list[str] | None = None) -> DataFrame:
    """Models (intercept, coefficients, n_train) from ``fit_moments`` output.

    The solve runs in ``mapInPandas`` on the executors over the moments table,
    which holds one small row per key; nothing is collected to the Spark driver.
    """
    keys = keys if keys is not None else ["symbol"]
    key_fields = [moments.schema[key] for key in keys]
    schema = T.StructType(key_fields + list(MODEL_SCHEMA.fields))

    def solve(batches):
        for pdf in batches:
            yield _solve_frame(pdf, k, keys)

    ship_package()
    return moments.mapInPandas(solve, schema)


def fit_linear(rows: DataFrame, k: int = len(FEATURE_COLUMNS), keys: list[str] | None = None) -> DataFrame:
    """Least-squares fit of ``label`` on ``features`` per key (or pooled with keys=[])."""
    return solve_moments(fit_moments(rows, k, keys), k, keys)


def with_feature_names(models: DataFrame, names: list[str] | None = None) -> DataFrame:
    names = names or FEATURE_NAMES
    return models.withColumn("feature_cols", F.array(*[F.lit(n) for n in names]))


def predict(rows: DataFrame, models: DataFrame, key: str | list[str] = "symbol") -> DataFrame:
    """Join each row to its key's model and add ``prediction`` = intercept + coefficients . features."""
    keys = [key] if isinstance(key, str) else list(key)
    m = models.select(*keys, "intercept", "coefficients").where(F.col("coefficients").isNotNull())
    joined = rows.join(m, keys, "inner")
    return joined.withColumn("prediction", F.col("intercept") + dot(F.col("coefficients"), F.col("features")))


def regression_metrics(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """rmse, r2 and n_test per key over scored rows (``prediction`` and ``label``).

    r2 = 1 - SSE / SST with SST about the mean label of the same rows; NULL
    when there is no row or SST is 0.  Both metrics come from one aggregate.
    """
    keys = keys if keys is not None else ["symbol"]
    err = F.col("prediction") - F.col("label")
    aggs = [
        F.count(F.lit(1)).alias("n_test"),
        F.avg(err * err).alias("_mse"),
        F.var_pop("label").alias("_vy"),
    ]
    g = scored.groupBy(*keys).agg(*aggs) if keys else scored.agg(*aggs)
    return g.select(
        *keys,
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_vy") > 0, F.lit(1.0) - F.col("_mse") / F.col("_vy")).alias("r2"),
        F.col("n_test"),
    )


def next_day_rows(indicator_rows: DataFrame, features: list[str] | None = None,
                  keys: list[str] | None = None, key: str | list[str] = "symbol") -> DataFrame:
    """Features of each row with the next row's filled close as ``label``; each key's last row dropped."""
    from ohlcflow.operators.indicators import by_symbol

    w = by_symbol(key)
    staged = indicator_rows.withColumns({
        "target_next_close": F.lead("close").over(w),
        "_next_date": F.lead("date").over(w),
    })
    staged = staged.where(F.col("_next_date").isNotNull())
    return assemble_features(staged, features, label="target_next_close", keep=keys)
