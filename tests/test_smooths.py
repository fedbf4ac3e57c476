"""Smooths of several variables and of factors, on made-up data, against plain numpy."""

import math

import numpy as np
import pytest

from linkflow.operators import models as M
from linkflow.operators import smooths as S

UNIT = [S.Margin(v, 0.0, 1.0) for v in "xyz"]


def table(spark, **columns):
    return spark.createDataFrame([tuple(v.item() if hasattr(v, "item") else v for v in r) for r in zip(*columns.values())], list(columns))


def fitted(fit, df):
    return np.array([r[0] for r in df.select(fit.linear_predictor()).collect()])


def test_basis_equals_the_sql_one(spark):
    x = np.linspace(-0.5, 3.5, 41)
    sql = np.array([list(r) for r in table(spark, x=x).select(*M.bspline_columns(S.F.col("x"), 0.0, 3.0, 7)).collect()])
    assert np.allclose(S.Margin("x", 0.0, 3.0, 7).basis(x), sql)


def test_three_variable_tensor_fits_a_known_surface(spark):
    x, y, z = np.random.default_rng(1).uniform(0, 1, (3, 1500))
    df = table(spark, x=x, y=y, z=z, t=1 + 2 * x * y - 3 * y * z + 4 * x * y * z)
    fit = M.fit(df, "t", [M.intercept(), S.tensor(*UNIT)], family="gaussian")
    assert np.allclose(fitted(fit, df), 1 + 2 * x * y - 3 * y * z + 4 * x * y * z, atol=1e-4)
    assert df.limit(1).selectExpr("x", "cast(null as double) y", "z").select(fit.linear_predictor()).first()[0] is None


def test_interaction_vanishes_on_additive_data(spark):
    x, y, z = np.random.default_rng(2).uniform(0, 1, (3, 1500))
    noise = np.random.default_rng(3).normal(0, 0.1, 1500)
    mains = [M.intercept(), *[M.smooth(v, 0.0, 1.0, k=5) for v in "xy"]]
    for product, low, high in ((0, 0, 2.5), (2, 2, 16)):
        df = table(spark, x=x, y=y, t=np.sin(4 * x) + y * y + product * np.sin(5 * x) * y + noise)
        term = S.interaction(df, *UNIT[:2])
        fit = M.fit(df, "t", [*mains, term], family="gaussian")
        assert low <= fit.term_edf["ti(x,y)"] < high
        own = np.array([list(r) for r in df.select(*term.exprs).collect()])
        part = own @ fit.beta[-own.shape[1]:]
        assert (part.std() < 0.03) == (product == 0)
        assert abs(own.mean(0)).max() < 0.02  # no column holds a main effect's level


def test_factor_smooth_equals_a_dense_fit_and_shrinks_small_levels(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 1, 900)
    level = np.where(np.arange(900) < 450, "a", np.where(np.arange(900) < 895, "b", "c"))
    y = np.sin(5 * x) + np.where(level == "b", x, 0) + np.where(level == "c", 5, 0) + rng.normal(0, 0.3, 900)
    df = table(spark, x=x, level=level, y=y)
    common, own = M.smooth("x", 0.0, 1.0, k=8), S.factor_smooth(S.Margin("x", 0.0, 1.0, 6), "level", list("abc"))
    fit = M.fit(df, "y", [M.intercept(), common, own], family="gaussian")
    # the same penalised least squares, solved at once on the whole matrix
    one, several = S.Margin("x", 0.0, 1.0, 8).basis(x), S.Margin("x", 0.0, 1.0, 6).basis(x)
    z = np.linalg.qr(one.mean(0)[:, None], mode="complete")[0][:, 1:]
    X = np.hstack([np.ones((900, 1)), one @ z, *[several * (level == v)[:, None] for v in "abc"]])
    penalty = np.zeros((X.shape[1],) * 2)
    penalty[1:8, 1:8] = fit.lambdas["s(x)"][0] * z.T @ common.penalties[0] @ z
    penalty[8:, 8:] = sum(w * s for w, s in zip(fit.lambdas[own.name], own.penalties))
    assert np.allclose(fitted(fit, df), X @ np.linalg.solve(X.T @ X + penalty, X.T @ y), atol=1e-5)
    assert fit.converged and fit.term_edf["fs(x,level)"] < 7


def test_columns_made_in_python_are_made_once(spark, monkeypatch):
    plans, write = [], M.Scratch.write
    monkeypatch.setattr(M.Scratch, "write", lambda self, df, *name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(self, df, *name))
    df = spark.createDataFrame([(i / 50, "ab"[i % 2], i % 7 / 1.0) for i in range(50)] + [(None, "a", 1.0), (0.5, None, 1.0), (0.5, "a", None)], "x double, level string, y double")
    fit = M.fit(df, "y", [M.intercept(), S.factor_smooth(S.Margin("x", 0.0, 1.0, 6), "level", list("ab"))], family="gaussian")
    assert fit.nobs == 50
    assert [p.count("ArrowEvalPython") for p in plans] == [1]


@pytest.mark.parametrize("seed", [5, 6])
def test_chosen_weights_are_no_worse_than_a_fine_grid(seed):
    rng = np.random.default_rng(seed)
    x, u = rng.uniform(0, 1, (2, 400))
    y = np.sin(7 * x) + u + rng.normal(0, 0.3, 400)
    centred = [b @ np.linalg.qr(b.mean(0)[:, None], mode="complete")[0][:, 1:] for b in (S.Margin("x", 0.0, 1.0, 12).basis(v) for v in (x, u))]
    z = [np.linalg.qr(S.Margin("x", 0.0, 1.0, 12).basis(v).mean(0)[:, None], mode="complete")[0][:, 1:] for v in (x, u)]
    X = np.hstack([np.ones((400, 1)), *centred])
    terms = [M.Term("1", "intercept", ["1"], []), *[M.Term(n, "smooth", [], [], [M.difference_penalty(12)]) for n in "xu"]]
    penal = [[], *[[q.T @ M.difference_penalty(12) @ q] for q in z]]
    blocks, keep = [[0], list(range(1, 12)), list(range(12, 23))], np.ones(23, bool)
    G, r, n = X.T @ X, X.T @ y, len(y)
    score = lambda a, b: M._criterion(G, r, y @ y, n, M._penalty(23, terms, penal, blocks, {"x": [a], "u": [b]}), keep, "REML",
                                      M._penalty_logdet(terms, penal, blocks, keep, {"1": [], "x": [a], "u": [b]}))
    lam = M._select_lambdas(G, r, y @ y, n, terms, penal, blocks, keep, {"1": [], "x": [1.0], "u": [1.0]}, "REML")
    best = score(lam["x"][0], lam["u"][0])
    grid = np.logspace(-4, 6, 41)
    assert best <= min(score(a, b) for a in grid for b in grid) + 1e-3
    step = 1e-3
    assert abs(score(lam["x"][0] * math.exp(step), lam["u"][0]) - score(lam["x"][0] * math.exp(-step), lam["u"][0])) / (2 * step) < 1e-3
