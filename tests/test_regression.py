"""Grouped least squares against NumPy, and the small-input and collinear cases."""

from __future__ import annotations

import numpy as np
import pytest

from ohlcflow.operators import regression as R


def rows_frame(spark, data):
    return spark.createDataFrame(data, "symbol string, features array<double>, label double")


def test_matches_numpy_lstsq(spark):
    rng = np.random.default_rng(7)
    data = []
    expected = {}
    for s in ["A", "B", "C"]:
        x = rng.normal(size=(60, 3)) * [1.0, 1e6, 50.0]
        y = 3.0 + x @ np.array([0.5, 2e-6, -0.1]) + rng.normal(scale=0.01, size=60)
        data += [(s, [float(v) for v in row], float(t)) for row, t in zip(x, y)]
        design = np.column_stack([np.ones(60), x])
        expected[s] = np.linalg.lstsq(design, y, rcond=None)[0]
    models = R.fit_linear(rows_frame(spark, data), k=3).toPandas().set_index("symbol")
    for s, beta in expected.items():
        assert models.loc[s, "intercept"] == pytest.approx(beta[0], rel=1e-8)
        assert np.allclose(models.loc[s, "coefficients"], beta[1:], rtol=1e-7)
        assert models.loc[s, "n_train"] == 60


def test_one_and_two_rows(spark):
    data = [("ONE", [1.0, 2.0], 10.0), ("TWO", [1.0, 2.0], 12.0), ("TWO", [3.0, 5.0], 12.0)]
    models = R.fit_linear(rows_frame(spark, data), k=2).toPandas().set_index("symbol")
    assert models.loc["ONE", "intercept"] == 10.0 and list(models.loc["ONE", "coefficients"]) == [0.0, 0.0]
    assert models.loc["TWO", "intercept"] == pytest.approx(12.0)
    assert np.allclose(models.loc["TWO", "coefficients"], [0.0, 0.0])


def test_collinear_features_get_minimum_norm(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=40)
    z = rng.normal(size=40)
    y = 1.0 + 2.0 * x + 0.5 * z
    data = [("S", [float(a), float(a), float(b), 7.0], float(t)) for a, b, t in zip(x, z, y)]
    m = R.fit_linear(rows_frame(spark, data), k=4).toPandas().iloc[0]
    coefs = np.array(m["coefficients"])
    assert coefs[0] == pytest.approx(coefs[1]) and coefs[0] == pytest.approx(1.0)
    assert coefs[2] == pytest.approx(0.5) and coefs[3] == 0.0
    assert m["intercept"] == pytest.approx(1.0)


def test_metrics_example(spark):
    scored = spark.createDataFrame([("S", 1.0, 1.0), ("S", 2.0, 2.0), ("S", 3.0, 4.0)],
                                   "symbol string, label double, prediction double")
    m = R.regression_metrics(scored).toPandas().iloc[0]
    assert m["rmse"] == pytest.approx(0.577350, abs=1e-6)
    assert m["r2"] == pytest.approx(0.5)
    assert m["n_test"] == 3


def test_constant_label_gives_null_r2(spark):
    scored = spark.createDataFrame([("S", 2.0, 1.0), ("S", 2.0, 3.0)], "symbol string, label double, prediction double")
    assert R.regression_metrics(scored).first()["r2"] is None
