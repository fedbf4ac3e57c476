"""Generalized linear and penalised additive models fitted with Spark passes.

Model terms become Spark column expressions (treatment dummies, numerics, products and
cubic B-spline bases), so rows never leave the executors. Each iteration of penalised
IRLS is one pass: every task sums its rows' X'WX, X'Wz and fit statistics with numpy,
Spark adds the partial sums in a group-by, and only the p x p system reaches the driver.

Families: Gamma with log link (working weights are 1) and Gaussian with identity link.
Columns that are linear combinations of earlier columns are aliased: they get a null
estimate, as in R's ``glm``. Smoothing weights are fixed or chosen by GCV or REML on the
working model at every iteration (performance iteration).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow.session import Scratch


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# ---- scalar helpers (driver side, on p-sized results only) -------------------------------

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularized incomplete beta function (Lentz's method)."""
    tiny, qab, qap, qam = 1e-300, a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        de = d * c
        h *= de
        if abs(de - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    if t is None or not np.isfinite(t) or df <= 0:
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def norm_ppf(p: float) -> float:
    """Standard normal quantile (rational approximation refined by one Newton step)."""
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02, 1.383577518672690e+02,
         -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02, 6.680131188771972e+01,
         -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00, -2.549732539343734e+00,
         4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    elif p > 1 - lo:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    else:
        q = p - 0.5
        r = q * q
        x = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / \
            (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    e = 0.5 * math.erfc(-x / math.sqrt(2)) - p
    u = e * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
    return x - u / (1 + x * u / 2)


# ---- terms ------------------------------------------------------------------------------

def _bspline_kernel(u: Column) -> Column:
    """Cubic B-spline kernel on [0, 4] (equally spaced knots)."""
    return (F.when((u >= 0) & (u < 1), u * u * u / 6)
            .when((u >= 1) & (u < 2), (-3 * u * u * u + 12 * u * u - 12 * u + 4) / 6)
            .when((u >= 2) & (u < 3), (3 * u * u * u - 24 * u * u + 60 * u - 44) / 6)
            .when((u >= 3) & (u <= 4), (4 - u) * (4 - u) * (4 - u) / 6)
            .otherwise(F.lit(0.0)))


def bspline_columns(x: Column, lo: float, hi: float, k: int) -> list[Column]:
    """``k`` cubic B-spline basis values of ``x`` on equally spaced knots over [lo, hi]."""
    nseg = k - 3
    h = (hi - lo) / nseg if hi > lo else 1.0
    xc = F.least(F.greatest(x, F.lit(lo)), F.lit(hi))
    return [_bspline_kernel((xc - F.lit(lo + (j - 3) * h)) / F.lit(h)) for j in range(k)]


def difference_penalty(k: int, order: int = 2) -> np.ndarray:
    d = np.diff(np.eye(k), n=order, axis=0)
    return d.T @ d


@dataclass
class Term:
    """One model term: its column names, Spark expressions, penalties and constraint."""
    name: str
    kind: str                       # 'intercept' | 'factor' | 'numeric' | 'smooth'
    columns: list[str]
    exprs: list[Column]
    penalties: list[np.ndarray] = field(default_factory=list)
    center: bool = False
    lam: list[float] | None = None
    k: int = 0
    shrunk: bool = False            # the penalties leave no direction free, so no column is redundant


def intercept() -> Term:
    return Term("(Intercept)", "intercept", ["(Intercept)"], [F.lit(1.0)])


def factor(name: str, levels: Sequence, ref) -> Term:
    """Treatment dummies for every level except ``ref`` (null input gives null dummies)."""
    cols, exprs = [], []
    for lv in levels:
        if lv == ref:
            continue
        cols.append(f"{name}_{lv}")
        exprs.append(F.when(_c(name).isNull(), F.lit(None).cast("double"))
                     .otherwise(F.when(_c(name) == F.lit(lv), 1.0).otherwise(0.0)))
    return Term(name, "factor", cols, exprs)


def numeric(name: str) -> Term:
    return Term(name, "numeric", [name], [_c(name).cast("double")])


def product(a: str, b: str) -> Term:
    return Term(f"{a}:{b}", "numeric", [f"{a}:{b}"], [_c(a).cast("double") * _c(b).cast("double")])


def smooth(x: str, lo: float, hi: float, k: int = 10, lam: float | None = None) -> Term:
    """Penalised cubic regression spline s(x) (P-spline, second-order difference penalty)."""
    cols = [f"s({x}).{j + 1}" for j in range(k)]
    return Term(f"s({x})", "smooth", cols, bspline_columns(_c(x), lo, hi, k), [difference_penalty(k)],
                center=True, lam=None if lam is None else [lam], k=k)


def smooth_by(x: str, lo: float, hi: float, by: str, levels: Sequence, k: int = 8) -> list[Term]:
    """One smooth of ``x`` per level of the factor ``by`` (each with its own weight)."""
    out = []
    base = bspline_columns(_c(x), lo, hi, k)
    for lv in levels:
        ind = F.when(_c(by) == F.lit(lv), 1.0).otherwise(0.0)
        name = f"s({x}):{by}{lv}"
        out.append(Term(name, "smooth", [f"{name}.{j + 1}" for j in range(k)], [b * ind for b in base],
                        [difference_penalty(k)], center=True, k=k))
    return out


def _tp_kernel(r2):
    """Thin-plate radial function r^2 log r of a squared distance (0 at r = 0)."""
    return np.where(r2 > 0, r2 * np.log(np.where(r2 > 0, r2, 1.0)) / 2, 0.0)


def smooth2d(x: str, xr: tuple[float, float], z: str, zr: tuple[float, float],
             knots: Sequence[tuple[float, float]]) -> Term:
    """Isotropic two-dimensional thin-plate smooth s(x, z) on a set of knots (Wood 2003).

    Both inputs are scaled to [0, 1] by their ranges. Columns are the radial functions
    ``r^2 log r`` to every knot, projected onto the null space of the knots' linear
    polynomials (so the radial part adds no linear trend), followed by the polynomial
    part 1, x and z. The penalty is the bending energy of the radial part; the
    polynomial part is unpenalised, and the sum-to-zero constraint of the fit removes
    its constant. The knots are usually a grid of quantiles of the two inputs.
    """
    kx = np.array([(a - xr[0]) / ((xr[1] - xr[0]) or 1.0) for a, _ in knots])
    kz = np.array([(b - zr[0]) / ((zr[1] - zr[0]) or 1.0) for _, b in knots])
    k = len(knots)
    T_ = np.column_stack([np.ones(k), kx, kz])
    q, _ = np.linalg.qr(T_, mode="complete")
    ZT = q[:, 3:]
    E = _tp_kernel((kx[:, None] - kx[None, :]) ** 2 + (kz[:, None] - kz[None, :]) ** 2)
    xs = (_c(x).cast("double") - F.lit(xr[0])) / F.lit((xr[1] - xr[0]) or 1.0)
    zs = (_c(z).cast("double") - F.lit(zr[0])) / F.lit((zr[1] - zr[0]) or 1.0)
    radial = []
    for j in range(k):
        r2 = (xs - F.lit(float(kx[j]))) ** 2 + (zs - F.lit(float(kz[j]))) ** 2
        radial.append(F.when(r2 > 0, r2 * F.log(F.when(r2 > 0, r2).otherwise(F.lit(1.0))) / 2).otherwise(F.lit(0.0)))
    exprs = []
    for c in range(ZT.shape[1]):
        e = None
        for j in range(k):
            if abs(ZT[j, c]) > 1e-14:
                t = radial[j] * F.lit(float(ZT[j, c]))
                e = t if e is None else e + t
        exprs.append(e if e is not None else F.lit(0.0))
    exprs += [F.lit(1.0), xs, zs]
    m = ZT.shape[1]
    S = np.zeros((m + 3, m + 3))
    S[:m, :m] = ZT.T @ E @ ZT
    S = (S + S.T) / 2
    name = f"s({x},{z})"
    return Term(name, "smooth", [f"{name}.{j + 1}" for j in range(m + 3)], exprs, [S], center=True, k=m + 3)


# ---- the distributed pass -------------------------------------------------------------

def _pass(df: DataFrame, y: str, exprs: list[Column], beta: np.ndarray | None, family: str,
          weight: str | None = None) -> dict:
    """One pass over complete rows: X'WX, X'Wz, z'Wz and the deviance's curvature at the current coefficients plus fit
    statistics (deviance, Pearson chi-square, sums for the log-likelihood)."""
    p = len(exprs)
    b = np.zeros(p) if beta is None else np.nan_to_num(beta)
    rows = df.select(F.array(*exprs).alias("x"), _c(y).cast("double").alias("y"),
                     (_c(weight).cast("double") if weight else F.lit(1.0)).alias("pw"))
    first = beta is None
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.DoubleType())])

    def part(batches):
        xtx, hess = np.zeros((p, p)), np.zeros((p, p))
        xtz = np.zeros(p)
        score = np.zeros(p)
        s = np.zeros(8)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.stack(pdf["x"].to_numpy())
            yy = pdf["y"].to_numpy(dtype=float)
            pw = pdf["pw"].to_numpy(dtype=float)
            if family == "gamma":
                if first:
                    eta = np.log(yy)
                    mu = yy
                else:
                    eta = X @ b
                    mu = np.exp(eta)
                z = eta + (yy - mu) / mu
                w = pw
                bend = pw * yy / mu
                dev = 2 * pw * (-np.log(yy / mu) + (yy - mu) / mu)
                pear = pw * ((yy - mu) / mu) ** 2
                ll = np.array([np.sum(pw * np.log(yy / mu)), np.sum(pw * yy / mu), np.sum(pw * np.log(yy))])
            else:
                eta = X @ b if not first else np.zeros(len(yy))
                mu = eta
                z = yy
                w = bend = pw
                dev = pw * (yy - mu) ** 2
                pear = dev
                ll = np.zeros(3)
            Xw = X * w[:, None]
            xtx += X.T @ Xw
            hess += X.T @ (X * bend[:, None])
            xtz += Xw.T @ z
            score += Xw.T @ (z - eta)
            s += np.array([np.sum(w * z * z), np.sum(dev), np.sum(pear), np.sum(pw), *ll, len(yy)])
        vals = np.concatenate([xtx.ravel(), xtz, s, score, hess.ravel()])
        yield pd.DataFrame({"k": np.arange(len(vals), dtype=np.int32), "v": vals})

    tot = rows.mapInPandas(part, schema).groupBy("k").agg(F.sum("v").alias("v")).collect()
    v = np.zeros(2 * p * p + 2 * p + 8)
    for r in tot:
        v[r["k"]] = r["v"]
    s = v[p * p + p:p * p + p + 8]
    return {"xtx": v[:p * p].reshape(p, p), "xtz": v[p * p:p * p + p], "score": v[p * p + p + 8:p * p + 2 * p + 8],
            "hess": v[p * p + 2 * p + 8:].reshape(p, p),
            "ztz": s[0], "dev": s[1],
            "pearson": s[2], "sumw": s[3], "sum_log_ratio": s[4], "sum_ratio": s[5], "sum_log_y": s[6],
            "n": int(round(s[7]))}


# ---- fitting ------------------------------------------------------------------------------

@dataclass
class Fit:
    """A fitted model: coefficients in raw column space (null where aliased) and statistics."""
    family: str
    terms: list[Term]
    columns: list[str]
    beta: np.ndarray
    cov: np.ndarray
    aliased: np.ndarray
    nobs: int
    df: int
    edf: float
    deviance: float
    pearson: float
    dispersion: float
    loglik: float
    converged: bool
    iterations: int
    lambdas: dict
    term_edf: dict
    xtx: np.ndarray
    extras: dict = field(default_factory=dict)

    def exprs(self) -> list[Column]:
        return [e for t in self.terms for e in t.exprs]

    def linear_predictor(self) -> Column:
        """eta as a Spark expression; null when any used input column is null."""
        out = F.lit(0.0)
        for e, b, a in zip(self.exprs(), self.beta, self.aliased):
            if a:
                continue
            out = out + e * F.lit(float(b))
        return out

    def response(self) -> Column:
        eta = self.linear_predictor()
        return F.exp(eta) if self.family == "gamma" else eta


def _alias_mask(xtx: np.ndarray, tol: float = 1e-7) -> np.ndarray:
    """Columns linearly dependent on earlier columns (sequential Gram-Schmidt on X'X)."""
    p = xtx.shape[0]
    keep: list[int] = []
    aliased = np.zeros(p, dtype=bool)
    for j in range(p):
        gjj = xtx[j, j]
        if gjj <= 0:
            aliased[j] = True
            continue
        if keep:
            g = xtx[np.ix_(keep, keep)]
            r = gjj - xtx[j, keep] @ np.linalg.solve(g, xtx[keep, j])
        else:
            r = gjj
        if r <= tol * gjj:
            aliased[j] = True
        else:
            keep.append(j)
    return aliased


def _constraint_basis(means: np.ndarray) -> np.ndarray:
    """Null space Z of the sum-to-zero constraint means @ beta = 0 (k x (k-1))."""
    k = len(means)
    q, _ = np.linalg.qr(means.reshape(k, 1), mode="complete")
    return q[:, 1:]


def _penalty_logdet(terms: list[Term], penal: list, red_idx: list, keep: np.ndarray, lam: dict) -> tuple[float, int]:
    """Log of the product of the penalty's non-zero eigenvalues, and their number.

    Taken term by term within the space that the term's penalties reach whatever their weights, so that a
    small weight beside large ones still counts."""
    total, rank = 0.0, 0
    for t, pens, idx in zip(terms, penal, red_idx):
        use = keep[idx]
        if not pens or not use.any():
            continue
        pens = [s[np.ix_(use, use)] for s in pens]
        values, vectors = np.linalg.eigh(sum(s / max(np.linalg.norm(s), 1e-300) for s in pens))
        reach = vectors[:, values > 1e-9 * max(values.max(initial=0), 1e-300)]
        total += np.linalg.slogdet(sum(w * reach.T @ s @ reach for w, s in zip(lam[t.name], pens)))[1]
        rank += reach.shape[1]
    return float(total), rank


def fit(df: DataFrame, y: str, terms: list[Term], family: str = "gamma", method: str | None = "REML",
        max_iter: int = 50, tol: float | None = None, weight: str | None = None) -> Fit:
    """Fit by (penalised) IRLS. Rows with a null response or null model input are dropped;
    a Gamma response must be positive. ``method`` chooses smoothing weights ('REML', 'GCV')
    for smooths without a fixed weight.

    Iteration stops when the (penalised) deviance changes by at most ``tol`` relative;
    the default is 1e-12 for unpenalised models (coefficients to about 1e-9) and 1e-8
    when smoothing weights are re-selected each step."""
    if tol is None:
        tol = 1e-8 if any(t.penalties for t in terms) else 1e-12
    exprs = [e for t in terms for e in t.exprs]
    cols = [c for t in terms for c in t.columns]
    names = [f"__x{i}" for i in range(len(exprs))]
    data = df.select(*[e.alias(n) for e, n in zip(exprs, names)], _c(y).alias("__y"),
                     *([_c(weight).alias("__pw")] if weight else []))
    data = data.na.drop(subset=["__y"])
    if family == "gamma":
        data = data.where(_c("__y") > 0)
    # The model columns are evaluated once and written; every IRLS pass then reads plain
    # columns instead of re-evaluating (and re-compiling) the basis expressions. Incomplete rows are
    # only marked here, as a filter would evaluate the columns again, in Python workers of its own.
    data = data.withColumn("__known", F.forall(F.array(*[_c(n) for n in names]), lambda v: v.isNotNull()))
    data = Scratch(df.sparkSession, "fit").write(data, "design").where("__known").drop("__known")
    xexprs = [_c(n) for n in names]
    p = len(xexprs)
    # constraints and penalty blocks in raw coordinates
    smooth_idx, offset = [], 0
    for t in terms:
        smooth_idx.append(list(range(offset, offset + len(t.columns))))
        offset += len(t.columns)
    means = None
    if any(t.center for t in terms):
        m = data.agg(*[F.avg(c) for c in xexprs]).first()
        means = np.array([float(v or 0.0) for v in m])
    zblocks, penal = [], []
    for t, idx in zip(terms, smooth_idx):
        if t.center:
            z = _constraint_basis(means[idx])
        else:
            z = np.eye(len(idx))
        zblocks.append(z)
        penal.append([z.T @ s @ z for s in t.penalties])
    Z = _block_diag(zblocks)
    q = Z.shape[1]
    red_idx, off = [], 0
    for z in zblocks:
        red_idx.append(list(range(off, off + z.shape[1])))
        off += z.shape[1]

    lam = {t.name: list(t.lam) if t.lam else [1.0] * len(t.penalties) for t in terms if t.penalties}
    converged, it, halvings = False, 0, 0
    st, aliased_red = None, None
    beta_raw = beta_red = None            # coefficients the next pass is evaluated at
    prev_raw = prev_red = None            # the last accepted coefficients
    obj_prev = dev_prev = None
    S = np.zeros((q, q))
    for it in range(1, max_iter + 1):
        st = _pass(data, "__y", xexprs, beta_raw, family, "__pw" if weight else None)
        if st["n"] == 0:
            return _empty_fit(family, terms, cols, lam, st["xtx"], smooth_idx, red_idx, Z)
        if beta_red is not None:
            b = np.nan_to_num(beta_red)
            obj = st["dev"] + b @ S @ b
            if dev_prev is not None:  # the weights may have changed since, so both sides get the same penalty
                a = np.nan_to_num(prev_red)
                obj_prev = dev_prev + a @ S @ a
            if obj_prev is not None and obj > obj_prev * (1 + 1e-10) + 1e-10 and halvings < 30 and prev_red is not None:
                halvings += 1
                beta_red = (beta_red + prev_red) / 2
                beta_raw = Z @ np.nan_to_num(beta_red)
                continue
            if obj_prev is not None and abs(obj - obj_prev) <= tol * (abs(obj) + 0.1):
                converged = True
            dev_prev = st["dev"]
        halvings = 0
        prev_raw, prev_red = beta_raw, beta_red
        G = Z.T @ st["xtx"] @ Z
        r = Z.T @ st["xtz"]
        if aliased_red is None:
            held = {t.name: [np.trace(G) / max(q, 1) if t.shrunk else 0.0] * len(t.penalties) for t in terms}
            aliased_red = _alias_mask(G + _penalty(q, terms, penal, red_idx, held))
        keep = ~aliased_red
        if method and any(t.penalties and not t.lam for t in terms):
            lam = _select_lambdas(G, r, st["ztz"], st["n"], terms, penal, red_idx, keep, lam, method)
        S = _penalty(q, terms, penal, red_idx, lam)
        A = (G + S)[np.ix_(keep, keep)]
        if prev_red is None:
            beta_red = np.full(q, np.nan)
            beta_red[keep] = np.linalg.solve(A, r[keep])
        else:
            # A Newton step with the curvature at the current coefficients: near the optimum
            # each step doubles the number of right digits.
            cur = np.nan_to_num(prev_red)
            A = (Z.T @ st["hess"] @ Z + S)[np.ix_(keep, keep)]
            rhs = (Z.T @ st["score"] - S @ cur)[keep]
            beta_red = np.full(q, np.nan)
            beta_red[keep] = cur[keep] + np.linalg.solve(A, rhs)
        beta_raw = Z @ np.nan_to_num(beta_red)
        if converged:
            # one more step from the converged pass, then statistics at those coefficients
            st = _pass(data, "__y", xexprs, beta_raw, family, "__pw" if weight else None)
            break
        if not any(t.penalties for t in terms) and family == "gaussian":
            st = _pass(data, "__y", xexprs, beta_raw, family, "__pw" if weight else None)
            converged = True
            break
    G = Z.T @ st["xtx"] @ Z
    S = _penalty(q, terms, penal, red_idx, lam)
    keep = ~aliased_red
    A = (G + S)[np.ix_(keep, keep)]
    Ainv = np.linalg.inv(A)
    Fm = Ainv @ G[np.ix_(keep, keep)]
    edf_all = np.zeros(q)
    edf_all[keep] = np.diag(Fm)
    n = st["n"]
    df_par = int(keep.sum())
    edf = float(edf_all.sum())
    resid_df = n - edf
    pearson = st["pearson"]
    dispersion = (pearson if family == "gamma" else st["dev"]) / resid_df if resid_df > 0 else float("nan")
    cov_red = np.full((q, q), np.nan)
    cov_red[np.ix_(keep, keep)] = Ainv * dispersion
    beta_out = Z @ np.nan_to_num(beta_red)
    cov_out = Z @ np.nan_to_num(cov_red) @ Z.T
    aliased_raw = np.zeros(p, dtype=bool)
    for t, idx, z, ridx in zip(terms, smooth_idx, zblocks, red_idx):
        if not t.center:
            aliased_raw[idx] = aliased_red[ridx]
    if not np.isfinite(dispersion) or dispersion <= 0:
        ll = float("nan")
    elif family == "gamma":
        shape = 1.0 / dispersion
        ll = (n * (shape * math.log(shape) - math.lgamma(shape)) + shape * st["sum_log_ratio"]
              - shape * st["sum_ratio"] - st["sum_log_y"])
    else:
        sigma2 = st["dev"] / n
        ll = -n / 2 * (math.log(2 * math.pi * sigma2) + 1)
    term_edf = {t.name: float(edf_all[ridx].sum()) for t, ridx in zip(terms, red_idx)}
    return Fit(family, terms, cols, beta_out, cov_out, aliased_raw, n, df_par, edf, st["dev"], pearson, dispersion,
               ll, converged, it, lam, term_edf, st["xtx"], {"Z": Z, "red_idx": red_idx, "raw_idx": smooth_idx})


def _empty_fit(family, terms, cols, lam, xtx, raw_idx, red_idx, Z) -> Fit:
    """A fit over no rows: every estimate and statistic is null."""
    p = len(cols)
    nan = float("nan")
    return Fit(family, terms, cols, np.full(p, np.nan), np.full((p, p), np.nan), np.ones(p, dtype=bool), 0, 0, 0.0,
               nan, nan, nan, nan, False, 0, lam, {t.name: 0.0 for t in terms}, xtx,
               {"Z": Z, "red_idx": red_idx, "raw_idx": raw_idx})


def _block_diag(blocks: list[np.ndarray]) -> np.ndarray:
    rows = sum(b.shape[0] for b in blocks)
    cols = sum(b.shape[1] for b in blocks)
    out = np.zeros((rows, cols))
    r = c = 0
    for b in blocks:
        out[r:r + b.shape[0], c:c + b.shape[1]] = b
        r += b.shape[0]
        c += b.shape[1]
    return out


def _penalty(q: int, terms: list[Term], penal: list, red_idx: list, lam: dict) -> np.ndarray:
    S = np.zeros((q, q))
    for t, pens, idx in zip(terms, penal, red_idx):
        for s, lv in zip(pens, lam.get(t.name, [])):
            S[np.ix_(idx, idx)] += lv * s
    return S


def _criterion(G, r, ztz, n, S, keep, method, pens_logdet):
    A = (G + S)[np.ix_(keep, keep)]
    try:
        L = np.linalg.cholesky(A)
    except np.linalg.LinAlgError:
        return np.inf
    b = np.linalg.solve(A, r[keep])
    Gk = G[np.ix_(keep, keep)]
    rss = max(ztz - 2 * b @ r[keep] + b @ Gk @ b, 1e-300)
    if method == "GCV":
        tr = np.trace(np.linalg.solve(A, Gk))
        return n * rss / max(n - tr, 1e-9) ** 2
    pen = b @ S[np.ix_(keep, keep)] @ b
    logdet_s, rank_s = pens_logdet
    mp = int(keep.sum()) - rank_s
    dp = max(rss + pen, 1e-300)
    phi = dp / max(n - mp, 1)
    return (dp / (2 * phi) + (n - mp) / 2 * math.log(2 * math.pi * phi)
            + np.sum(np.log(np.diag(L))) - logdet_s / 2)


def _select_lambdas(G, r, ztz, n, terms, penal, red_idx, keep, lam, method):
    """Smoothing weights: those of the highest restricted likelihood by Fellner-Schall steps (Wood and
    Fasiolo, 2017), or those of the lowest GCV score on a grid."""
    lam = {k: list(v) for k, v in lam.items()}
    q = G.shape[0]
    scale = max(np.trace(G) / max(q, 1), 1e-12)
    free = [(t.name, j) for t in terms if t.penalties and not t.lam for j in range(len(t.penalties))]
    for name, j in free:
        if lam[name][j] == 1.0:
            lam[name][j] = scale

    def score(lm):
        S = _penalty(q, terms, penal, red_idx, lm)
        return _criterion(G, r, ztz, n, S, keep, method, _penalty_logdet(terms, penal, red_idx, keep, lm))

    if method == "REML":
        return _highest_likelihood(G, r, ztz, n, terms, penal, red_idx, keep, lam, scale, score)
    for _ in range(3):
        for name, j in free:
            best, bv = None, np.inf
            for g in np.logspace(-6, 6, 25):
                trial = {k: list(v) for k, v in lam.items()}
                trial[name][j] = g * scale
                v = score(trial)
                if v < bv:
                    best, bv = g * scale, v
            lam[name][j] = best
    return lam


def _highest_likelihood(G, r, ztz, n, terms, penal, red_idx, keep, lam, scale, score, steps: int = 300):
    """Each step multiplies a weight by the ratio that would make the likelihood's slope zero if all
    else stayed, and steps end once they gain nothing. Weights stay within a factor of 10 ** 6 of
    ``scale``: beyond, a term is a straight line or free."""
    blocks = []                      # of each term: its columns, its penalties, and the space they reach
    for t, pens, idx in zip(terms, penal, red_idx):
        use = keep[idx]
        if pens and not t.lam and use.any():
            pens = [s[np.ix_(use, use)] for s in pens]
            values, vectors = np.linalg.eigh(sum(s / max(np.linalg.norm(s), 1e-300) for s in pens))
            blocks.append((t.name, np.asarray(idx)[use], pens, vectors[:, values > 1e-9 * max(values.max(initial=0), 1e-300)]))
    rank = _penalty_logdet(terms, penal, red_idx, keep, lam)[1]
    free = max(n - (int(keep.sum()) - rank), 1)
    at = np.cumsum(keep) - 1
    now = score(lam)
    for _ in range(steps):
        S = _penalty(len(keep), terms, penal, red_idx, lam)[np.ix_(keep, keep)]
        inverse = np.linalg.pinv(G[np.ix_(keep, keep)] + S, hermitian=True)
        b = inverse @ r[keep]
        phi = max(ztz - b @ r[keep], 1e-300) / free
        before, lam = lam, {k: list(v) for k, v in lam.items()}
        for name, idx, pens, reach in blocks:
            own, weights = at[idx], before[name]
            total = np.linalg.pinv(reach.T @ sum(w * s for w, s in zip(weights, pens)) @ reach, hermitian=True)
            for j, s in enumerate(pens):
                wanted = np.sum(total * (reach.T @ s @ reach)) - np.sum(inverse[np.ix_(own, own)] * s)
                ratio = phi * max(wanted, 1e-12) / max(b[own] @ s @ b[own], 1e-300)
                lam[name][j] = float(np.clip(weights[j] * np.clip(ratio, 0.02, 50), scale * 1e-6, scale * 1e6))
        last, now = now, score(lam)
        if not now < last - 1e-7:
            return before
    return lam


# ---- results as DataFrames ---------------------------------------------------------------

def coefficient_table(spark, fit_: Fit, terms_filter: Sequence[str] | None = None) -> DataFrame:
    """(term, estimate, std_error, t_value, p_value); aliased columns have null values."""
    rows = []
    rdf = fit_.nobs - fit_.edf
    for j, name in enumerate(fit_.columns):
        kind = _term_of(fit_, j).kind
        if terms_filter is not None and kind not in terms_filter:
            continue
        if fit_.aliased[j]:
            rows.append((name, None, None, None, None))
            continue
        est = float(fit_.beta[j])
        se = _num(math.sqrt(max(fit_.cov[j, j], 0.0)))
        tv = est / se if se else None
        pv = _num(t_two_sided(tv, rdf)) if tv is not None else None
        rows.append((name, est, se, tv, pv))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, p_value double")


def _num(v):
    return None if v is None or not np.isfinite(v) else float(v)


def _term_of(fit_: Fit, j: int) -> Term:
    off = 0
    for t in fit_.terms:
        if j < off + len(t.columns):
            return t
        off += len(t.columns)
    raise IndexError(j)


def glance(spark, fits: dict[str, Fit]) -> DataFrame:
    """One row of fit statistics per model."""
    rows = []
    for name, f in fits.items():
        if f.nobs == 0:
            rows.append((name, 0, 0, None, None, None, None, None))
            continue
        aic = -2 * f.loglik + 2 * (f.df + 1)
        bic = -2 * f.loglik + math.log(f.nobs) * (f.df + 1)
        rows.append((name, f.nobs, f.df, _num(f.deviance), _num(f.dispersion), _num(f.loglik), _num(aic), _num(bic)))
    return spark.createDataFrame(rows, "model string, nobs bigint, df int, deviance double, dispersion double, "
                                       "loglik double, aic double, bic double")


def smooth_table(spark, fit_: Fit) -> DataFrame:
    """Per smooth term: basis size k', effective degrees of freedom, weights, convergence."""
    rows = []
    for t, ridx in zip(fit_.terms, fit_.extras["red_idx"]):
        if t.kind != "smooth":
            continue
        rows.append((t.name, len(ridx), fit_.term_edf[t.name], [float(v) for v in fit_.lambdas.get(t.name, [])],
                     fit_.converged, fit_.iterations))
    return spark.createDataFrame(rows, "term string, k_prime int, edf double, lambdas array<double>, "
                                       "converged boolean, iterations int")


def concurvity_table(spark, fit_: Fit) -> DataFrame:
    """Pairwise 'observed' concurvity of smooth terms: the share of term i's fitted values that
    term j's basis can reproduce, from the X'X blocks of the final pass (no extra data pass)."""
    xtx = fit_.xtx
    raw = fit_.extras["raw_idx"]
    rows = []
    sm = [(t, idx) for t, idx in zip(fit_.terms, raw) if t.kind == "smooth"]
    for ti, ii in sm:
        bi = np.nan_to_num(fit_.beta[ii])
        denom = bi @ xtx[np.ix_(ii, ii)] @ bi
        for tj, jj in sm:
            if ti.name == tj.name:
                continue
            gjj = xtx[np.ix_(jj, jj)]
            gji = xtx[np.ix_(jj, ii)] @ bi
            num = gji @ np.linalg.pinv(gjj) @ gji
            rows.append((ti.name, tj.name, float(num / denom) if denom > 0 else None))
    return spark.createDataFrame(rows, "term string, other string, concurvity double")
