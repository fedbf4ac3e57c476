"""Traffic-model queries: tidy link documents, training and hold-out sets, Gamma log-link
models, additive models with smooth terms, predictions and error reports.

The directed link documents carry one list per field; lists are unnested in parallel and
county lists give one row per county. Counts by metering direction come from the yearly
counts joined to the counters' headings. Counters are held out as whole groups (all
years and directions), chosen by a seeded hash so the split is the same on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.operators import aggregates as A
from linkflow.operators import models as M
from linkflow.operators import smooths as SM
from linkflow.operators import ordering as O
from linkflow.operators import relational as R
from linkflow.plans.counters import counts_by_direction, latest_counts
from linkflow.session import Scratch
from linkflow.sources.tables import Tables

LIST_FIELDS = ["length", "road_class_lowest", "min_lanes", "public_transport_only", "urban_ratio", "is_ferry",
               "speed_highest", "road_category", "start_node", "end_node", "tourist_road", "with_metering",
               "is_invalid", "primary_trp"]
# Road categories kept for the traffic model: European, national and county roads.
MODEL_CATEGORIES = ["EUROPAVEG", "RIKSVEG", "FYLKESVEG"]
FACTORS = {"year": 2022, "lanes_min": 2, "class_low": 3, "speed_high": 80}
NUMERICS = ["log_length_km", "urban_ratio"]
HOLDOUT_N = 250
HOLDOUT_SEED = 1
TEST_YEAR = 2022


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# ---- tidy links and counts -------------------------------------------------------------

def unnest_docs(docs: DataFrame) -> DataFrame:
    """Distinct documents with all list fields except county_ids unnested in parallel."""
    d = docs.dropDuplicates(["doc_id"]).select(
        "doc_id", *[F.col(f"fields.{f}").alias(f) for f in LIST_FIELDS], F.col("fields.county_ids").alias("county_ids"))
    return R.unnest_parallel(d, LIST_FIELDS, keep_empty=True, pos="pos").withColumn("pos", _c("pos").cast("int"))


def tidy(docs: DataFrame) -> DataFrame:
    """One model-ready row per directed link and county id, with recoded factors."""
    u = unnest_docs(docs).withColumn("county_id", F.explode("county_ids"))
    u = u.where(_c("road_category").isin(MODEL_CATEGORIES))
    cls = F.when(_c("road_class_lowest").isin(7, 8, 9), F.lit(6)).otherwise(_c("road_class_lowest"))
    cls = F.when(_c("road_category").isin("EUROPAVEG", "RIKSVEG") & cls.isin(4, 5, 6), F.lit(3)).otherwise(cls)
    speed = F.when(_c("speed_highest") == 20, F.lit(30)).otherwise(_c("speed_highest"))
    return u.select("doc_id", F.substring("county_id", 1, 2).alias("county"), _c("primary_trp").alias("trp_id"),
                    "with_metering", "road_category", cls.cast("int").alias("class_low"),
                    _c("min_lanes").alias("lanes_min"), speed.cast("int").alias("speed_high"), "urban_ratio",
                    F.log(F.lit(1.0) + _c("length") / F.lit(1000.0)).alias("log_length_km"), "is_ferry")


TIDY_COLUMNS = ["doc_id", "county", "trp_id", "with_metering", "road_category", "class_low", "lanes_min",
                "speed_high", "urban_ratio", "log_length_km", "is_ferry"]


def direction_counts(t: Tables) -> DataFrame:
    return counts_by_direction(t.counter_aadt, t.counter_directions).select(
        "trp_id", "with_metering", "year", "adt", "se_mean")


def with_counts(links: DataFrame, counts: DataFrame) -> DataFrame:
    """Tidy rows with the counts of their counter in the same direction, and nulls where there are none.

    Most links have no counter. Their id takes the place of the missing one in the join, which spreads
    them over all tasks and matches nothing."""
    place = F.coalesce(_c("trp_id"), F.concat(F.lit("without counter "), _c("doc_id")))
    found = counts.withColumnsRenamed({"trp_id": "__trp", "with_metering": "__with"})
    return (links.withColumn("__place", place)
            .join(found, (F.col("__place") == F.col("__trp")) & (_c("with_metering") == F.col("__with")), "left")
            .drop("__place", "__trp", "__with"))


def holdout_counters(t: Tables, n: int = HOLDOUT_N, seed: int = HOLDOUT_SEED) -> DataFrame:
    """``n`` counters with heading-matched counts, chosen by a seeded hash."""
    return O.sample_groups(direction_counts(t), "trp_id", n, seed)


def training_rows(t: Tables, holdout: DataFrame) -> DataFrame:
    """Every tidy row with the counts (all years) of its counter when that counter is not held out."""
    counts = direction_counts(t).join(holdout, "trp_id", "left_anti")
    return with_counts(tidy(t.link_docs), counts).withColumn("adt", F.nullif(_c("adt"), F.lit(0)))


def test_rows(t: Tables, holdout: DataFrame, year: int = TEST_YEAR) -> DataFrame:
    """Counts of held-out counters in ``year`` joined to their tidy link rows."""
    counts = direction_counts(t).join(holdout, "trp_id", "left_semi").where(_c("year") == year)
    return (counts.join(tidy(t.link_docs), ["trp_id", "with_metering"])
            .withColumn("adt", F.nullif(_c("adt"), F.lit(0))))


def model_rows(train: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Training rows usable by the model: positive count and every model input present."""
    need = ["adt", *FACTORS, *NUMERICS, *extra]
    return train.where(_c("adt") > 0).na.drop(subset=need)


# ---- model specification ---------------------------------------------------------------

def _levels(df: DataFrame, col: str) -> list:
    return sorted(r[0] for r in df.select(col).where(_c(col).isNotNull()).distinct().collect())


def glm_terms(rows: DataFrame, county: bool = False) -> tuple[list[M.Term], dict]:
    """Intercept, treatment-coded factors (chosen reference levels), numerics and their product."""
    terms = [M.intercept()]
    names = [*FACTORS, *(["county"] if county else [])]
    found = rows.agg(*[F.array_sort(F.collect_set(f)).alias(f) for f in names]).first()
    levels = {f: found[f] for f in names}
    for f, ref in FACTORS.items():
        terms.append(M.factor(f, levels[f], ref))
    if county:
        lv = levels["county"]
        terms.append(M.factor("county", lv, "30" if "30" in lv else (lv[0] if lv else None)))
    terms += [M.numeric("log_length_km"), M.numeric("urban_ratio"), M.product("log_length_km", "urban_ratio")]
    return terms, levels


class TrafficModels:
    """The training data, hold-out set and fitted models of one run, computed once."""

    def __init__(self, spark: SparkSession, root: str, n: int = HOLDOUT_N, seed: int = HOLDOUT_SEED):
        self.spark, self.t = spark, Tables(spark, root)
        self.scratch = Scratch(spark, "models")
        self.holdout = self.scratch.write(holdout_counters(self.t, n, seed), "holdout")
        self.train = self.scratch.write(training_rows(self.t, self.holdout), "train")
        self.test = self.scratch.write(test_rows(self.t, self.holdout), "test")
        self._fits: dict = {}

    def rows(self, county: bool = False) -> DataFrame:
        return model_rows(self.train, ["county"] if county else [])

    def glm(self, county: bool = False):
        key = ("glm", county)
        if key not in self._fits:
            rows = self.rows(county)
            terms, levels = glm_terms(rows, county)
            self._fits[key] = (M.fit(rows, "adt", terms, family="gamma", method=None), levels)
        return self._fits[key]

    def gam_surface(self, method: str = "REML"):
        key = ("gam_surface", method)
        if key not in self._fits:
            rows = self.rows()
            terms, levels = gam_surface_terms(rows)
            self._fits[key] = (M.fit(rows, "adt", terms, family="gamma", method=method), levels)
        return self._fits[key]

    def gam(self, method: str = "REML"):
        key = ("gam", method)
        if key not in self._fits:
            rows = self.rows()
            terms, levels = gam_terms(rows)
            self._fits[key] = (M.fit(rows, "adt", terms, family="gamma", method=method), levels)
        return self._fits[key]


def known_levels(levels: dict) -> Column:
    """True when every factor value of a row occurred in training (null inputs give null)."""
    cond = F.lit(True)
    for f, lv in levels.items():
        if not f.startswith("__"):
            cond = cond & _c(f).isin(lv)
    return cond


def predict(fit: M.Fit, levels: dict, df: DataFrame, out: str = "predicted") -> DataFrame:
    """Response-scale prediction floored to whole vehicles; null for unseen levels or null inputs."""
    return df.withColumn(out, F.when(known_levels(levels), F.floor(fit.response())).cast("long"))


# ---- queries: documents and sets --------------------------------------------------------

def unnest_link_fields(spark: SparkSession, root: str) -> DataFrame:
    """Directed link documents with their list fields unnested in parallel, one row per position."""
    u = unnest_docs(Tables(spark, root).link_docs)
    return u.select("doc_id", "pos", "length", "road_class_lowest", "min_lanes", "urban_ratio", "speed_highest",
                    "road_category", "start_node", "end_node", "with_metering", "is_invalid", "primary_trp",
                    "county_ids")


def tidy_directed_links(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready tidy rows of the directed link documents."""
    return tidy(Tables(spark, root).link_docs).select(*TIDY_COLUMNS)


def directed_link_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Tidy links per combination of model factors, over rows with all model inputs."""
    t = tidy(Tables(spark, root).link_docs)
    t = t.na.drop(subset=["class_low", "lanes_min", "speed_high", "urban_ratio", "log_length_km"])
    return A.count_by(t, ["class_low", "lanes_min", "speed_high"], "links")


def links_with_latest_aadt(spark: SparkSession, root: str) -> DataFrame:
    """Every tidy link with the latest count of its primary counter in the same direction."""
    t = Tables(spark, root)
    latest = latest_counts(direction_counts(t))
    return (with_counts(tidy(t.link_docs), latest)
            .select("doc_id", "county", "trp_id", "with_metering", "year", "adt", "se_mean"))


def holdout_counter_sample(spark: SparkSession, root: str, n: int = HOLDOUT_N, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Counters whose counts are held out of training, chosen reproducibly for a seed."""
    return holdout_counters(Tables(spark, root), n, seed)


def test_set(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out rows: counts of the held-out counters in 2022 joined to their tidy links."""
    t = Tables(spark, root)
    return test_rows(t, holdout_counters(t)).select("trp_id", "with_metering", "year", "adt", "se_mean", "doc_id",
                                                   "county")


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """All tidy links with counts of counters not held out; links without counts kept with nulls."""
    t = Tables(spark, root)
    return training_rows(t, holdout_counters(t)).select("doc_id", "county", "trp_id", "with_metering", "year", "adt",
                                                        "se_mean")


def split_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Training and hold-out count rows add up to all count rows."""
    t = Tables(spark, root)
    counts = direction_counts(t)
    h = holdout_counters(t)
    res = A.check_balance(counts, {"training": counts.join(h, "trp_id", "left_anti"),
                                   "test": counts.join(h, "trp_id", "left_semi")})
    return res.select("total", "training", "test", "gap")


def representativeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of tidy links per factor combination that carry a count."""
    t = Tables(spark, root)
    rows = tidy(t.link_docs).na.drop(subset=["class_low", "lanes_min", "speed_high"])
    counted = (direction_counts(t).where(_c("adt").isNotNull() & (_c("adt") != 0))
               .select("trp_id", "with_metering").distinct())
    keys = ["class_low", "lanes_min", "speed_high"]
    cov = A.coverage(rows, rows.join(counted, ["trp_id", "with_metering"], "left_semi"), keys)
    return cov.select(*keys, F.col("n").cast("long"), "n_with", "ratio",
                      F.bround(F.col("n_with") / (F.col("n_with") + F.col("n")), 2).alias("ratio_as_written"))


def factor_level_summary(spark: SparkSession, root: str) -> DataFrame:
    """Training rows per level of each model factor, with empty levels and missing values."""
    t = Tables(spark, root)
    train = training_rows(t, holdout_counters(t))
    links = tidy(t.link_docs)
    out = None
    for f in ["class_low", "lanes_min", "speed_high", "year"]:
        src = direction_counts(t) if f == "year" else links
        s = A.level_summary(train, f, src)
        s = s.select(F.lit(f).alias("factor"), _c(f).cast("string").alias("level"), F.col("rows").cast("long"))
        out = s if out is None else out.unionByName(s)
    return out


def level_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Lanes against road class among training rows with a count, zero cells included."""
    t = Tables(spark, root)
    train = training_rows(t, holdout_counters(t)).where(_c("adt").isNotNull())
    return A.crosstab(train, "lanes_min", "class_low").select("lanes_min", "class_low", "rows")


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Treatment-coded model matrix of the training rows in long form (one row per row and term)."""
    tm = TrafficModels(spark, root)
    rows = tm.rows()
    terms, _ = glm_terms(rows)
    cols = [(c, e) for term in terms if term.kind != "intercept" for c, e in zip(term.columns, term.exprs)]
    stack = F.array(*[F.struct(F.lit(c).alias("term"), e.alias("value")) for c, e in cols])
    return rows.select("doc_id", "county", "year", "with_metering", F.inline(stack))


# ---- queries: generalized linear models -------------------------------------------------

def fit_gamma_glm(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the Gamma log-link traffic model fitted on the training rows."""
    fit, _ = TrafficModels(spark, root).glm()
    return M.coefficient_table(spark, fit)


def fit_gamma_glm_county(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the Gamma log-link traffic model with county as an extra factor."""
    fit, _ = TrafficModels(spark, root).glm(county=True)
    return M.coefficient_table(spark, fit)


def model_fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Fit statistics of the plain and county models, one row each."""
    tm = TrafficModels(spark, root)
    return M.glance(spark, {"plain": tm.glm()[0], "county": tm.glm(county=True)[0]})


def test_predictions(tm: TrafficModels) -> DataFrame:
    (f1, l1), (f2, l2) = tm.glm(), tm.glm(county=True)
    p = predict(f1, l1, tm.test, "predicted")
    return predict(f2, l2, p, "predicted_county")


def predict_test_adt(spark: SparkSession, root: str) -> DataFrame:
    """Both models' floored predictions on the hold-out rows."""
    p = test_predictions(TrafficModels(spark, root))
    return p.select("trp_id", "with_metering", "doc_id", "county", "adt", "predicted", "predicted_county")


def evaluate(pred: DataFrame, truth: str, models: dict[str, str]) -> DataFrame:
    """Absolute and relative error per model: sums and means over the rows."""
    out = None
    for name, col in models.items():
        diff = F.abs(_c(col) - _c(truth))
        rel = F.try_divide(diff, _c(truth))
        r = pred.agg(F.count(F.lit(1)).alias("rows"), F.sum(diff).cast("double").alias("sum_abs_diff"),
                     F.when(F.count(rel) == F.count(F.lit(1)), F.avg(rel)).alias("mean_rel_diff"),
                     F.avg(rel).alias("mean_rel_complete")).select(F.lit(name).alias("model"), "*")
        out = r if out is None else out.unionByName(r)
    return out


def evaluate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Absolute and relative error of both models on the hold-out rows."""
    p = test_predictions(TrafficModels(spark, root))
    return evaluate(p, "adt", {"plain": "predicted", "county": "predicted_county"}).select(
        "model", F.col("rows").cast("long"), "sum_abs_diff", "mean_rel_diff", "mean_rel_complete")


def predict_all_links(spark: SparkSession, root: str, year: int = TEST_YEAR) -> DataFrame:
    """Traffic for every tidy link in ``year``: the count where there is one, else the model."""
    tm = TrafficModels(spark, root)
    fit, levels = tm.glm()
    obs = (direction_counts(tm.t).where(_c("year") == year)
           .select("trp_id", "with_metering", F.nullif(_c("adt"), F.lit(0)).alias("observed")))
    rows = with_counts(tidy(tm.t.link_docs), obs).withColumn("year", F.lit(year))
    p = predict(fit, levels, rows)
    return p.select("doc_id", "county", "observed", "predicted",
                    F.coalesce(_c("observed").cast("long"), _c("predicted")).alias("aadt"),
                    F.when(_c("observed").isNotNull(), F.lit("count")).when(_c("predicted").isNotNull(), F.lit("model"))
                    .alias("source"))


def residuals(fit: M.Fit, rows: DataFrame) -> DataFrame:
    """Per fitted row: y, eta, fitted, Pearson and deviance residuals (Gamma)."""
    eta = fit.linear_predictor()
    r = rows.withColumn("y", _c("adt").cast("double")).withColumn("eta", eta).withColumn("fitted", F.exp("eta"))
    return (r.withColumn("pearson", (_c("y") - _c("fitted")) / _c("fitted"))
            .withColumn("deviance_residual", F.signum(_c("y") - _c("fitted")) * F.sqrt(F.greatest(F.lit(0.0), 2 * (
                -F.log(_c("y") / _c("fitted")) + (_c("y") - _c("fitted")) / _c("fitted"))))))


def residual_table(spark: SparkSession, root: str) -> DataFrame:
    """Fitted value, linear predictor and residuals of every training row of the plain model."""
    tm = TrafficModels(spark, root)
    fit, _ = tm.glm()
    return residuals(fit, tm.rows()).select("doc_id", "county", "year", "with_metering", "y", "eta", "fitted",
                                            "pearson", "deviance_residual")


def diagnostic_panels(spark: SparkSession, root: str, probs: int = 100, bins: int = 30) -> DataFrame:
    """Data behind the four residual check panels: (panel, x, y).

    'qq': normal quantile against the residual quantile at a probability grid; 'histogram':
    bin centre and count; 'residuals': linear predictor against deviance residual;
    'response': fitted against observed.
    """
    tm = TrafficModels(spark, root)
    fit, _ = tm.glm()
    r = residuals(fit, tm.rows()).select("eta", "fitted", "y", _c("deviance_residual").alias("res"))
    ps = [(i - 0.5) / probs for i in range(1, probs + 1)]
    qs = r.agg(F.percentile_approx("res", ps, 10000).alias("q")).select(F.posexplode("q").alias("i", "y"))
    theo = spark.createDataFrame([(i, M.norm_ppf(p)) for i, p in enumerate(ps)], "i int, x double")
    qq = qs.join(F.broadcast(theo), "i").select(F.lit("qq").alias("panel"), "x", "y")
    lim = r.agg(F.min("res").alias("lo"), F.max("res").alias("hi")).first()
    lo, hi = (lim["lo"] or 0.0), (lim["hi"] or 0.0)
    width = (hi - lo) / bins or 1.0
    hist = (r.withColumn("b", F.least(F.floor((_c("res") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)))
            .groupBy("b").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit("histogram").alias("panel"),
                    (F.lit(lo) + (_c("b") + 0.5) * F.lit(width)).alias("x"), _c("n").cast("double").alias("y")))
    res = r.select(F.lit("residuals").alias("panel"), _c("eta").alias("x"), _c("res").alias("y"))
    resp = r.select(F.lit("response").alias("panel"), _c("fitted").alias("x"), _c("y").alias("y"))
    return qq.unionByName(hist).unionByName(res).unionByName(resp)


def partial_effects(spark: SparkSession, root: str, grid: int = 50) -> DataFrame:
    """Effect of each term of the plain model with a two-standard-error band, plus partial residuals.

    Factor levels give one row each (reference level 0). Numeric terms are evaluated on a
    grid over their observed range with the interaction taken at the other variable's mean.
    Partial residuals (kind 'residual') are the working residual plus the row's term effect.
    """
    tm = TrafficModels(spark, root)
    fit, levels = tm.glm()
    rows = tm.rows()
    idx = {c: j for j, c in enumerate(fit.columns)}
    out = []
    for f, ref in FACTORS.items():
        for lv in levels[f]:
            c = f"{f}_{lv}"
            if lv == ref or c not in idx or fit.aliased[idx[c]]:
                out.append((f, str(lv), None, 0.0 if lv == ref else None, 0.0 if lv == ref else None))
            else:
                j = idx[c]
                out.append((f, str(lv), None, float(fit.beta[j]), math.sqrt(max(fit.cov[j, j], 0.0))))
    st = rows.agg(*[F.min(v).alias(f"{v}_lo") for v in NUMERICS], *[F.max(v).alias(f"{v}_hi") for v in NUMERICS],
                  *[F.avg(v).alias(f"{v}_mean") for v in NUMERICS]).first()
    inter = "log_length_km:urban_ratio"
    for v, other in (("log_length_km", "urban_ratio"), ("urban_ratio", "log_length_km")):
        lo, hi, om = st[f"{v}_lo"], st[f"{v}_hi"], st[f"{other}_mean"]
        if lo is None or om is None:
            continue
        js = [idx[v], idx[inter]]
        b = np.nan_to_num(fit.beta[js])
        V = np.nan_to_num(fit.cov[np.ix_(js, js)])
        for i in range(grid):
            x = lo + (hi - lo) * i / max(grid - 1, 1)
            g = np.array([x, x * om])
            out.append((v, None, float(x), float(g @ b), float(math.sqrt(max(g @ V @ g, 0.0)))))
    gdf = spark.createDataFrame(out, "term string, level string, x double, effect double, se double").select(
        F.lit("grid").alias("kind"), "term", "level", "x", "effect", "se",
        (_c("effect") - 2 * _c("se")).alias("lower"), (_c("effect") + 2 * _c("se")).alias("upper"))
    wres = (_c("adt") - F.exp(fit.linear_predictor())) / F.exp(fit.linear_predictor())
    bi = float(np.nan_to_num(fit.beta[idx[inter]]))
    pres = None
    for v, other in (("log_length_km", "urban_ratio"), ("urban_ratio", "log_length_km")):
        bv = float(np.nan_to_num(fit.beta[idx[v]]))
        eff = _c(v) * F.lit(bv) + _c(v) * F.lit(st[f"{other}_mean"] or 0.0) * F.lit(bi)
        p = rows.select(F.lit("residual").alias("kind"), F.lit(v).alias("term"), F.lit(None).cast("string").alias("level"),
                        _c(v).alias("x"), (wres + eff).alias("effect"), F.lit(None).cast("double").alias("se"),
                        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
        pres = p if pres is None else pres.unionByName(p)
    return gdf.unionByName(pres)


def fit_least_squares(spark: SparkSession, root: str, y: str = "adt", x: str = "log_length_km") -> DataFrame:
    """Ordinary least squares of one numeric column on another over the training rows with a count."""
    tm = TrafficModels(spark, root)
    rows = tm.train.where(_c(y).isNotNull() & _c(x).isNotNull())
    fit = M.fit(rows, y, [M.intercept(), M.numeric(x)], family="gaussian", method=None)
    tss = rows.agg(F.var_pop(_c(y).cast("double")).alias("v"), F.count(F.lit(1)).alias("n")).first()
    r2 = 1 - fit.deviance / (tss["v"] * tss["n"]) if tss["v"] else None
    return M.coefficient_table(spark, fit).withColumn("r_squared", F.lit(r2)).withColumn(
        "sigma", F.lit(math.sqrt(fit.dispersion)))


# ---- queries: additive models ------------------------------------------------------------

def gam_terms(rows: DataFrame) -> tuple[list[M.Term], dict]:
    """Factors plus s(log length), a smooth of urban share per road category, and the
    interaction of the two."""
    terms = [M.intercept()]
    levels = {}
    for f, ref in FACTORS.items():
        lv = _levels(rows, f)
        levels[f] = lv
        terms.append(M.factor(f, lv, ref))
    cats = _levels(rows, "road_category")
    levels["road_category"] = cats
    terms.append(M.factor("road_category", cats, cats[0] if cats else None))
    st = rows.agg(F.min("log_length_km").alias("a"), F.max("log_length_km").alias("b"),
                  F.min("urban_ratio").alias("c"), F.max("urban_ratio").alias("d")).first()
    lr, ur = (st["a"] or 0.0, st["b"] or 1.0), (st["c"] or 0.0, st["d"] or 1.0)
    terms.append(M.smooth("log_length_km", *lr, k=10))
    terms += M.smooth_by("urban_ratio", *ur, by="road_category", levels=cats, k=8)
    terms.append(SM.interaction(rows, SM.Margin("log_length_km", *lr), SM.Margin("urban_ratio", *ur)))
    levels["__ranges"] = {"log_length_km": lr, "urban_ratio": ur}
    return terms, levels


def gam_surface_terms(rows: DataFrame, grid: int = 4) -> tuple[list[M.Term], dict]:
    """Factors plus an isotropic 2-D smooth of log length and urban share, with knots on a
    ``grid`` x ``grid`` lattice of the two inputs' quantiles (a distributed sketch)."""
    terms = [M.intercept()]
    levels = {}
    for f, ref in FACTORS.items():
        lv = _levels(rows, f)
        levels[f] = lv
        terms.append(M.factor(f, lv, ref))
    st = rows.agg(F.min("log_length_km").alias("a"), F.max("log_length_km").alias("b"),
                  F.min("urban_ratio").alias("c"), F.max("urban_ratio").alias("d")).first()
    lr, ur = (st["a"] or 0.0, st["b"] or 1.0), (st["c"] or 0.0, st["d"] or 1.0)
    probs = [(i + 0.5) / grid for i in range(grid)]
    qs = rows.approxQuantile(["log_length_km", "urban_ratio"], probs, 0.001)
    knots = sorted({(a, b) for a in qs[0] for b in qs[1]}) if qs and qs[0] and qs[1] else []
    if len(knots) >= 4:
        terms.append(M.smooth2d("log_length_km", lr, "urban_ratio", ur, knots))
    else:
        terms += [M.numeric("log_length_km"), M.numeric("urban_ratio")]
    levels["__ranges"] = {"log_length_km": lr, "urban_ratio": ur}
    return terms, levels


def _gam_summary(spark: SparkSession, fit: M.Fit) -> DataFrame:
    coefs = M.coefficient_table(spark, fit, terms_filter=("intercept", "factor", "numeric"))
    par = coefs.select("term", F.lit("parametric").alias("kind"), "estimate", "std_error", "p_value",
                       F.lit(None).cast("double").alias("edf"))
    sm = M.smooth_table(spark, fit).select("term", F.lit("smooth").alias("kind"),
                                          F.lit(None).cast("double").alias("estimate"),
                                          F.lit(None).cast("double").alias("std_error"),
                                          F.lit(None).cast("double").alias("p_value"), "edf")
    return par.unionByName(sm)


def fit_additive_model(spark: SparkSession, root: str) -> DataFrame:
    """Gamma log-link additive model with smooth, factor-by and tensor terms (weights by REML)."""
    fit, _ = TrafficModels(spark, root).gam("REML")
    return _gam_summary(spark, fit)


def smoothing_selection(spark: SparkSession, root: str) -> DataFrame:
    """Smoothing weights and effective degrees of freedom chosen by REML and by GCV."""
    tm = TrafficModels(spark, root)
    out = None
    for method in ("REML", "GCV"):
        fit, _ = tm.gam(method)
        s = M.smooth_table(spark, fit).select(F.lit(method).alias("method"), "term", "lambdas", "edf", "converged")
        out = s if out is None else out.unionByName(s)
    return out


def basis_check(spark: SparkSession, root: str) -> DataFrame:
    """Effective degrees of freedom against basis size, and convergence, per smooth term."""
    fit, _ = TrafficModels(spark, root).gam("REML")
    return M.smooth_table(spark, fit).select("term", "k_prime", "edf", (_c("edf") / _c("k_prime")).alias("edf_share"),
                                             "converged", "iterations")


def concurvity(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise concurvity of the smooth terms of the additive model."""
    fit, _ = TrafficModels(spark, root).gam("REML")
    return M.concurvity_table(spark, fit)


def surface_grid(spark: SparkSession, root: str, n: int = 30, too_far: float = 0.1) -> DataFrame:
    """Predicted traffic over a grid of log length and urban share from an additive model
    with an isotropic 2-D thin-plate smooth of the two, other inputs at their reference
    levels; cells farther than ``too_far`` (on the unit-scaled axes) from every data point
    are masked."""
    tm = TrafficModels(spark, root)
    fit, levels = tm.gam_surface("REML")
    rows = tm.rows()
    (a, b), (c, d) = levels["__ranges"]["log_length_km"], levels["__ranges"]["urban_ratio"]
    gx = [a + (b - a) * i / (n - 1) for i in range(n)]
    gz = [c + (d - c) * j / (n - 1) for j in range(n)]
    grid = spark.createDataFrame([(x, z) for x in gx for z in gz], "log_length_km double, urban_ratio double")
    sx, sz = (b - a) or 1.0, (d - c) or 1.0
    res = 1.0 / too_far
    pts = (rows.select(((_c("log_length_km") - a) / sx).alias("u"), ((_c("urban_ratio") - c) / sz).alias("v")).distinct()
           .withColumn("cx", F.floor(_c("u") * res)).withColumn("cy", F.floor(_c("v") * res)))
    g = (grid.withColumn("gu", (_c("log_length_km") - a) / sx).withColumn("gv", (_c("urban_ratio") - c) / sz)
         .withColumn("off", F.explode(F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"))
                                                for i in (-1, 0, 1) for j in (-1, 0, 1)])))
         .withColumn("cx", F.floor(_c("gu") * res) + F.col("off.dx"))
         .withColumn("cy", F.floor(_c("gv") * res) + F.col("off.dy")))
    near = (g.join(pts, ["cx", "cy"])
            .where(F.hypot(_c("gu") - _c("u"), _c("gv") - _c("v")) <= too_far)
            .select("log_length_km", "urban_ratio").distinct().withColumn("__near", F.lit(True)))
    base = grid
    for f, ref in FACTORS.items():
        base = base.withColumn(f, F.lit(ref))
    pred = base.withColumn("eta", fit.linear_predictor()).withColumn("predicted", F.exp("eta"))
    out = pred.join(near, ["log_length_km", "urban_ratio"], "left")
    masked = _c("__near").isNull()
    return out.select("log_length_km", "urban_ratio", F.when(~masked, _c("eta")).alias("eta"),
                      F.when(~masked, _c("predicted")).alias("predicted"), masked.alias("masked"))


# ---- reference SQL (DuckDB dialect, views named after the input tables) -------------------

def _pick(f: str) -> str:
    return (f"CASE WHEN len(fields.{f}) = 1 THEN fields.{f}[1] "
            f"WHEN len(fields.{f}) > 1 THEN fields.{f}[pos + 1] END AS {f}")


UNNEST_CTE = f"""docs AS (SELECT DISTINCT ON (doc_id) doc_id, fields FROM link_docs),
sized AS (SELECT doc_id, fields, greatest(1, {', '.join(f'coalesce(len(fields.{f}), -1)' for f in LIST_FIELDS)}) AS n
          FROM docs),
positions AS (SELECT doc_id, fields, unnest(range(n)) AS pos FROM sized),
unnested AS (SELECT doc_id, CAST(pos AS INTEGER) AS pos, {', '.join(_pick(f) for f in LIST_FIELDS)},
             fields.county_ids AS county_ids FROM positions)"""

TIDY_CTE = f"""{UNNEST_CTE},
tidy AS (SELECT doc_id, substr(cid, 1, 2) AS county, primary_trp AS trp_id, with_metering, road_category,
           CAST(CASE WHEN road_category IN ('EUROPAVEG', 'RIKSVEG') AND c1 IN (4, 5, 6) THEN 3 ELSE c1 END AS INTEGER)
             AS class_low,
           min_lanes AS lanes_min, CAST(CASE WHEN speed_highest = 20 THEN 30 ELSE speed_highest END AS INTEGER)
             AS speed_high,
           urban_ratio, ln(1 + length / 1000) AS log_length_km, is_ferry
         FROM (SELECT *, CASE WHEN road_class_lowest IN (7, 8, 9) THEN 6 ELSE road_class_lowest END AS c1,
                      unnest(county_ids) AS cid FROM unnested)
         WHERE road_category IN ('EUROPAVEG', 'RIKSVEG', 'FYLKESVEG'))"""

COUNTS_CTE = """heads AS (
  SELECT DISTINCT trp_id, heading, with_metering FROM (
    SELECT trp_id, to_heading AS heading, true AS with_metering FROM counter_directions
    UNION ALL SELECT trp_id, from_heading, false FROM counter_directions)),
cd AS (SELECT a.trp_id, h.with_metering, a.year, a.adt, a.se_mean
       FROM (SELECT DISTINCT * FROM counter_aadt) a JOIN heads h USING (trp_id, heading))"""

HOLDOUT_CTE = f"""{COUNTS_CTE},
hold AS (SELECT trp_id FROM (SELECT DISTINCT trp_id FROM cd WHERE trp_id IS NOT NULL)
         ORDER BY md5('{HOLDOUT_SEED}:' || trp_id), trp_id LIMIT {HOLDOUT_N})"""

TRAINING_CTE = f"""{TIDY_CTE}, {HOLDOUT_CTE},
train AS (SELECT t.*, c.year, nullif(c.adt, 0) AS adt, c.se_mean
          FROM tidy t LEFT JOIN (SELECT * FROM cd WHERE trp_id NOT IN (SELECT trp_id FROM hold)) c
            ON c.trp_id = t.trp_id AND c.with_metering = t.with_metering)"""

UNNEST_LINK_FIELDS_SQL = f"""WITH {UNNEST_CTE}
SELECT doc_id, pos, length, road_class_lowest, min_lanes, urban_ratio, speed_highest, road_category, start_node,
       end_node, with_metering, is_invalid, primary_trp, county_ids FROM unnested"""

TIDY_DIRECTED_LINKS_SQL = f"""WITH {TIDY_CTE} SELECT * FROM tidy"""

DIRECTED_LINK_COMBINATIONS_SQL = f"""WITH {TIDY_CTE}
SELECT class_low, lanes_min, speed_high, count(*) AS links FROM tidy
WHERE class_low IS NOT NULL AND lanes_min IS NOT NULL AND speed_high IS NOT NULL AND urban_ratio IS NOT NULL
  AND log_length_km IS NOT NULL
GROUP BY ALL"""

LINKS_WITH_LATEST_AADT_SQL = f"""WITH {TIDY_CTE}, {COUNTS_CTE},
latest AS (SELECT * FROM cd WHERE year = (SELECT max(year) FROM cd c2 WHERE c2.trp_id = cd.trp_id))
SELECT t.doc_id, t.county, t.trp_id, t.with_metering, l.year, nullif(l.adt, 0) AS adt, l.se_mean
FROM tidy t LEFT JOIN latest l ON l.trp_id = t.trp_id AND l.with_metering = t.with_metering"""

HOLDOUT_COUNTER_SAMPLE_SQL = f"WITH {HOLDOUT_CTE} SELECT trp_id FROM hold"

TEST_SET_SQL = f"""WITH {TIDY_CTE}, {HOLDOUT_CTE}
SELECT c.trp_id, c.with_metering, c.year, nullif(c.adt, 0) AS adt, c.se_mean, t.doc_id, t.county
FROM cd c JOIN tidy t ON t.trp_id = c.trp_id AND t.with_metering = c.with_metering
WHERE c.trp_id IN (SELECT trp_id FROM hold) AND c.year = {TEST_YEAR}"""

TRAINING_SET_SQL = f"""WITH {TRAINING_CTE}
SELECT doc_id, county, trp_id, with_metering, year, adt, se_mean FROM train"""

SPLIT_BALANCE_CHECK_SQL = f"""WITH {HOLDOUT_CTE},
s AS (SELECT count(*) AS total, count(*) FILTER (WHERE trp_id NOT IN (SELECT trp_id FROM hold)) AS training,
             count(*) FILTER (WHERE trp_id IN (SELECT trp_id FROM hold)) AS test FROM cd)
SELECT total, training, test, total - training - test AS gap FROM s"""

REPRESENTATIVENESS_SQL = f"""WITH {TIDY_CTE}, {COUNTS_CTE},
counted AS (SELECT DISTINCT trp_id, with_metering FROM cd WHERE adt IS NOT NULL AND adt <> 0),
g AS (SELECT t.class_low, t.lanes_min, t.speed_high, count(*) AS n, count(k.trp_id) AS n_with
      FROM tidy t LEFT JOIN counted k ON k.trp_id = t.trp_id AND k.with_metering = t.with_metering
      WHERE t.class_low IS NOT NULL AND t.lanes_min IS NOT NULL AND t.speed_high IS NOT NULL GROUP BY ALL)
SELECT class_low, lanes_min, speed_high, n, n_with, round_even(n_with / n, 2) AS ratio,
       round_even(n_with / (n_with + n), 2) AS ratio_as_written FROM g"""

FACTOR_LEVEL_SUMMARY_SQL = f"""WITH {TRAINING_CTE},
lv AS (SELECT DISTINCT 'class_low' AS factor, CAST(class_low AS VARCHAR) AS level FROM tidy WHERE class_low IS NOT NULL
       UNION SELECT DISTINCT 'lanes_min', CAST(lanes_min AS VARCHAR) FROM tidy WHERE lanes_min IS NOT NULL
       UNION SELECT DISTINCT 'speed_high', CAST(speed_high AS VARCHAR) FROM tidy WHERE speed_high IS NOT NULL
       UNION SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM cd WHERE year IS NOT NULL),
vals AS (SELECT 'class_low' AS factor, CAST(class_low AS VARCHAR) AS level FROM train
         UNION ALL SELECT 'lanes_min', CAST(lanes_min AS VARCHAR) FROM train
         UNION ALL SELECT 'speed_high', CAST(speed_high AS VARCHAR) FROM train
         UNION ALL SELECT 'year', CAST(year AS VARCHAR) FROM train)
SELECT lv.factor, lv.level, (SELECT count(*) FROM vals v WHERE v.factor = lv.factor AND v.level = lv.level) AS rows
FROM lv
UNION ALL
SELECT factor, NULL, count(*) FILTER (WHERE level IS NULL) FROM vals GROUP BY factor"""

LEVEL_CROSSTAB_SQL = f"""WITH {TRAINING_CTE},
r AS (SELECT * FROM train WHERE adt IS NOT NULL),
a AS (SELECT DISTINCT lanes_min FROM r WHERE lanes_min IS NOT NULL),
b AS (SELECT DISTINCT class_low FROM r WHERE class_low IS NOT NULL)
SELECT a.lanes_min, b.class_low,
       (SELECT count(*) FROM r WHERE r.lanes_min = a.lanes_min AND r.class_low = b.class_low) AS rows
FROM a, b"""

_MODEL_ROWS = """(SELECT * FROM train WHERE adt > 0 AND year IS NOT NULL AND lanes_min IS NOT NULL
  AND class_low IS NOT NULL AND speed_high IS NOT NULL AND log_length_km IS NOT NULL AND urban_ratio IS NOT NULL)"""

DESIGN_MATRIX_SQL = f"""WITH {TRAINING_CTE},
m AS {_MODEL_ROWS},
lv AS (SELECT DISTINCT 'year' AS f, year AS v FROM m WHERE year <> {FACTORS['year']}
       UNION SELECT DISTINCT 'lanes_min', lanes_min FROM m WHERE lanes_min <> {FACTORS['lanes_min']}
       UNION SELECT DISTINCT 'class_low', class_low FROM m WHERE class_low <> {FACTORS['class_low']}
       UNION SELECT DISTINCT 'speed_high', speed_high FROM m WHERE speed_high <> {FACTORS['speed_high']})
SELECT m.doc_id, m.county, m.year, m.with_metering, lv.f || '_' || CAST(lv.v AS VARCHAR) AS term,
       CASE WHEN (lv.f = 'year' AND m.year = lv.v) OR (lv.f = 'lanes_min' AND m.lanes_min = lv.v)
                 OR (lv.f = 'class_low' AND m.class_low = lv.v) OR (lv.f = 'speed_high' AND m.speed_high = lv.v)
            THEN 1.0 ELSE 0.0 END AS value
FROM m, lv
UNION ALL SELECT doc_id, county, year, with_metering, 'log_length_km', log_length_km FROM m
UNION ALL SELECT doc_id, county, year, with_metering, 'urban_ratio', urban_ratio FROM m
UNION ALL SELECT doc_id, county, year, with_metering, 'log_length_km:urban_ratio', log_length_km * urban_ratio FROM m"""
