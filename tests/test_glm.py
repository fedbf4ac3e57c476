"""The Gamma log-link traffic model against a brute-force fit: the same training rows are
fitted in numpy by iteratively reweighted least squares and the coefficients, standard
errors and fit statistics compared."""

import math
import os

import numpy as np
import pytest

from linkflow.plans import modelling as MD
from tests.conftest import data_dir


def _design(pdf, county):
    cols, names = [np.ones(len(pdf))], ["(Intercept)"]
    factors = dict(MD.FACTORS)
    if county:
        lv = sorted(pdf["county"].unique())
        factors["county"] = "30" if "30" in lv else lv[0]
    for f, ref in factors.items():
        for lv in sorted(pdf[f].unique()):
            if lv != ref:
                cols.append((pdf[f] == lv).to_numpy(float))
                names.append(f"{f}_{lv}")
    x, u = pdf["log_length_km"].to_numpy(float), pdf["urban_ratio"].to_numpy(float)
    cols += [x, u, x * u]
    names += ["log_length_km", "urban_ratio", "log_length_km:urban_ratio"]
    return np.column_stack(cols), names


def _irls(X, y):
    b = np.linalg.lstsq(X, np.log(y), rcond=None)[0]
    for _ in range(100):
        eta = X @ b
        mu = np.exp(eta)
        z = eta + (y - mu) / mu
        nb = np.linalg.lstsq(X, z, rcond=None)[0]
        if np.max(np.abs(nb - b)) < 1e-12 * (1 + np.max(np.abs(b))):
            b = nb
            break
        b = nb
    mu = np.exp(X @ b)
    n, p = X.shape
    phi = np.sum(((y - mu) / mu) ** 2) / (n - p)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * phi)
    dev = 2 * np.sum(-np.log(y / mu) + (y - mu) / mu)
    return b, se, phi, dev


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.1")


@pytest.mark.parametrize("county", [False, True])
def test_gamma_glm_matches_brute_force(spark, root, county):
    tm = MD.TrafficModels(spark, root)
    pdf = tm.rows(county).toPandas()
    X, names = _design(pdf, county)
    keep = np.linalg.matrix_rank(X) == X.shape[1]
    assert keep, "the sf0.1 training rows give a full-rank design"
    b, se, phi, dev = _irls(X, pdf["adt"].to_numpy(float))
    q = MD.fit_gamma_glm_county if county else MD.fit_gamma_glm
    got = {r["term"]: r for r in q(spark, root).collect()}
    assert set(got) == set(names)
    for j, name in enumerate(names):
        assert abs(got[name]["estimate"] - b[j]) <= 1e-5 * max(abs(b[j]), se[j]), name
        assert math.isclose(got[name]["std_error"], se[j], rel_tol=1e-5), name
    stats = {r["model"]: r for r in MD.model_fit_statistics(spark, root).collect()}
    s = stats["county" if county else "plain"]
    assert s["nobs"] == len(pdf) and s["df"] == len(names)
    assert math.isclose(s["deviance"], dev, rel_tol=1e-6)
    assert math.isclose(s["dispersion"], phi, rel_tol=1e-6)


def test_predictions_and_errors_are_consistent(spark, root):
    p = MD.predict_test_adt(spark, root).toPandas()
    e = {r["model"]: r for r in MD.evaluate_predictions(spark, root).collect()}
    assert e["plain"]["rows"] == len(p)
    diff = (p["predicted"] - p["adt"]).abs()
    assert math.isclose(e["plain"]["sum_abs_diff"], float(diff.sum()), rel_tol=1e-12)
    rel = diff / p["adt"]
    assert math.isclose(e["plain"]["mean_rel_complete"], float(rel.dropna().mean()), rel_tol=1e-9)
