"""Per-symbol fits on the given tables against a brute-force NumPy solve of the same rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ohlcflow.operators import regression as R
from ohlcflow.plans import common as C
from ohlcflow.plans import jobs


def brute_force(x: np.ndarray, y: np.ndarray):
    design = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    return beta[0], beta[1:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_day_fit_matches_lstsq(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    feats = C.model_features(C.indicator_rows(spark, folder), ["symbol"]).where(F.col("split") == "train")
    rows = feats.toPandas()
    models = jobs.fit_same_day(spark, folder).toPandas().set_index("symbol")
    for sym, g in rows.groupby("symbol"):
        x = np.vstack(g.features.to_numpy())
        y = g.label.to_numpy()
        b0, b = brute_force(x, y)
        pred_mine = models.loc[sym, "intercept"] + x @ np.asarray(models.loc[sym, "coefficients"])
        pred_ref = b0 + x @ b
        # Compare fitted values: coefficients of near-collinear features are
        # ill-determined, the least-squares fit is not.
        scale_y = max(np.abs(y).max(), 1.0)
        assert np.abs(pred_mine - pred_ref).max() <= 1e-6 * scale_y, sym
        assert models.loc[sym, "n_train"] == len(y)


def test_next_day_rows_pair_with_next_close(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = C.indicator_rows(spark, folder)
    targets = jobs.next_day_target(spark, folder).toPandas()
    closes = first.select("symbol", "date", "close").toPandas().sort_values(["symbol", "date"])
    closes["next"] = closes.groupby("symbol").close.shift(-1)
    merged = targets.merge(closes, on=["symbol", "date"])
    assert len(merged) == len(targets) == closes.next.notna().sum()
    assert np.allclose(merged.target_next_close, merged["next"])


def test_pooled_fit_is_one_row(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = jobs.pooled_same_day_fit(spark, folder).toPandas()
    assert len(out) == 1 and out.n_train.iloc[0] > 0 and out.n_test.iloc[0] > 0
    assert len(out.coefficients.iloc[0]) == 9
