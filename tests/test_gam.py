"""Penalised smooth terms on made-up data: a vanishing weight reproduces the unpenalised
fit, a huge weight shrinks a second-order-penalised smooth to a straight line, and the
selected weight gives an effective degrees of freedom between those limits."""

import math

import numpy as np
import pytest

from linkflow.operators import models as M


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(11)
    x = rng.uniform(0, 3, 600)
    z = rng.uniform(0, 1, 600)
    y = np.sin(2 * x) + 0.5 * z + rng.normal(0, 0.2, 600)
    pdf = [(float(a), float(b), float(c)) for a, b, c in zip(x, z, y)]
    return spark.createDataFrame(pdf, "x double, z double, y double"), x, y


def _fitted(spark, fit, df):
    return np.array([r[0] for r in df.select(fit.linear_predictor()).collect()])


def test_small_weight_equals_unpenalised_least_squares(spark, data):
    df, x, y = data
    fit = M.fit(df, "y", [M.intercept(), M.smooth("x", 0.0, 3.0, k=8, lam=1e-9)], family="gaussian", method=None)
    X = np.column_stack([np.ones(len(x))] + [np.array(v) for v in zip(*[
        [r[i] for i in range(8)] for r in df.select(*M.bspline_columns(df["x"], 0.0, 3.0, 8)).collect()])])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    assert np.allclose(_fitted(spark, fit, df), X @ beta, atol=1e-5)


def test_huge_weight_gives_straight_line(spark, data):
    df, x, y = data
    fit = M.fit(df, "y", [M.intercept(), M.smooth("x", 0.0, 3.0, k=8, lam=1e9)], family="gaussian", method=None)
    a, b = np.polyfit(x, y, 1)
    assert np.allclose(_fitted(spark, fit, df), a * x + b, atol=1e-3)


def test_reml_weight_between_limits(spark, data):
    df, _, _ = data
    fit = M.fit(df, "y", [M.intercept(), M.smooth("x", 0.0, 3.0, k=10)], family="gaussian", method="REML")
    edf = fit.term_edf["s(x)"]
    assert 1.5 < edf < 9.0
    assert math.isfinite(fit.deviance)


def test_thin_plate_smooth_fits_a_plane_exactly(spark, data):
    df, x, _ = data
    plane = df.selectExpr("x", "z", "1 + 2 * x - 3 * z AS y")
    knots = [(a, b) for a in (0.5, 1.5, 2.5) for b in (0.2, 0.5, 0.8)]
    t = M.smooth2d("x", (0.0, 3.0), "z", (0.0, 1.0), knots)
    fit = M.fit(plane, "y", [M.intercept(), t], family="gaussian", method="REML")
    want = np.array([r[0] for r in plane.select("y").collect()])
    assert np.allclose(_fitted(spark, fit, plane), want, atol=1e-6)


def test_smooths_without_effect_become_straight_beside_one_that_bends(spark):
    rng = np.random.default_rng(5)
    x, u, v = rng.uniform(0, 1, (3, 800))
    y = np.sin(9 * x) + rng.normal(0, 0.3, 800)
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(x, u, v, y)], "x double, u double, v double, y double")
    fit = M.fit(df, "y", [M.intercept(), *[M.smooth(c, 0.0, 1.0, k=12) for c in "xuv"]], family="gaussian", method="REML")
    assert 5 < fit.term_edf["s(x)"] < 10
    assert fit.term_edf["s(u)"] < 2.5 and fit.term_edf["s(v)"] < 2.5
