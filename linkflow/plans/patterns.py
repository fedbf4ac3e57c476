"""Whether the traffic model's residuals still follow something, so that the model needs a smooth term of it.

Neighbours in a pattern have similar residuals. The k-index is the mean squared difference of neighbours over
twice the variance: about 1 without a pattern, less with one. Its p-value is the share of all ways to deal the
residuals out to the counters that give no larger k-index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.operators.nearest import nearest
from linkflow.operators.ordering import dense_index
from linkflow.plans import estimates as ES
from linkflow.plans import modelling as MD
from linkflow.session import Scratch
from linkflow.sources.tables import Tables

DEALS = 4_000
DEALT_AT_MOST = 20_000  # values; beyond, the k-index of random deals is normal to within far less than 0.01
SLACK = 1e-9


def neighbours_in_order(rows: DataFrame, by: str, key: str = "trp_id") -> DataFrame:
    """Pairs (a, b) of keys next to each other in the order of ``by``."""
    placed = dense_index(rows.select(key, by), [F.col(by), F.col(key)], out="at").select("at", F.col(key).alias("a"))
    return placed.join(placed.select((F.col("at") - 1).alias("at"), F.col("a").alias("b")), "at").select("a", "b")


def nearest_others(rows: DataFrame, key: str = "trp_id") -> DataFrame:
    """Pairs (a, b) of each key and the nearest other one by x and y; of equally near ones the smallest."""
    spots = rows.groupBy("x", "y").agg(F.min(key).alias("b"), F.count(F.lit(1)).alias("n"))
    second = rows.join(spots, ["x", "y"]).where(F.col(key) != F.col("b")).groupBy("x", "y").agg(F.min(key).alias("second"))
    shared = (rows.join(spots.where("n > 1"), ["x", "y"]).join(second, ["x", "y"])
              .select(F.col(key).alias("a"), F.when(F.col(key) == F.col("b"), F.col("second")).otherwise(F.col("b")).alias("b")))
    alone = rows.join(spots.where("n = 1").select("x", "y"), ["x", "y"], "left_semi").select(F.col(key).alias("a"), "x", "y")
    return shared.unionByName(nearest(alone, ["a"], rows.select(F.col(key).alias("b"), "x", "y"), "b", elsewhere=True).select("a", "b"))


def _share_of_deals(spark: SparkSession, r: np.ndarray, a: np.ndarray, b: np.ndarray, limit: float, deals: int) -> float:
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            dealt = (np.random.default_rng(int(seed)).permutation(r) for seed in part["id"])
            yield pd.DataFrame({"low": [bool(np.mean((x[a] - x[b]) ** 2) <= limit) for x in dealt]})

    return spark.range(deals).mapInPandas(count, "low boolean").agg(F.avg(F.col("low").cast("double"))).first()[0]


def k_index_test(values: DataFrame, pairs: DataFrame, deals: int = DEALS, dealt_at_most: int = DEALT_AT_MOST) -> tuple[int, float | None, float | None]:
    """The number of ``values`` (trp_id, r), the k-index of ``r`` over ``pairs`` (a, b), and its p-value.

    Up to ``dealt_at_most`` values, the p-value comes from ``deals`` random deals. Beyond, it comes from the mean
    and the variance of all deals, which Cliff and Ord (1981) give for this measure (Geary's c)."""
    spark, scratch = values.sparkSession, Scratch(values.sparkSession, "k-index")
    values = scratch.write(dense_index(values, [F.col("trp_id")], out="i", start=0), "values")
    n, mean, variance = values.agg(F.count("r"), F.avg("r"), F.var_samp("r")).first()
    if n < 3 or variance < 1e-12:
        return n, None, None
    of = lambda key: values.select(F.col("trp_id").alias(key), F.col("i").alias(f"i_{key}"), F.col("r").alias(f"r_{key}"))
    pairs = scratch.write(pairs.join(of("a"), "a").join(of("b"), "b").select("i_a", "i_b", "r_a", "r_b"), "pairs")
    total, squares = pairs.agg(F.count(F.lit(1)), F.avg((F.col("r_a") - F.col("r_b")) ** 2)).first()
    k = squares / (2 * variance)
    if n <= dealt_at_most:
        r = np.array([v["r"] for v in values.select("i", "r").orderBy("i").collect()])
        ends = np.array([tuple(p) for p in pairs.select("i_a", "i_b").collect()])
        return n, k, _share_of_deals(spark, r, ends[:, 0], ends[:, 1], (k + SLACK) * 2 * variance, deals)
    both = pairs.groupBy(F.least("i_a", "i_b"), F.greatest("i_a", "i_b")).count().agg(F.sum(F.col("count") ** 2)).first()[0]
    held = pairs.select(F.explode(F.array("i_a", "i_b")).alias("i")).groupBy("i").count().agg(F.sum(F.col("count") ** 2)).first()[0]
    fourth = values.agg(F.avg((F.col("r") - mean) ** 4)).first()[0] / (variance * (n - 1) / n) ** 2
    spread = ((n - 1) * both * (n**2 - 3 * n + 3 - (n - 1) * fourth) - (n - 1) * held * (n**2 + 3 * n - 6 - (n**2 - n + 2) * fourth) / 4
              + total**2 * (n**2 - 3 - (n - 1) ** 2 * fourth)) / (n * (n - 2) * (n - 3) * total**2)
    return n, k, NormalDist().cdf((k + SLACK - 1) / math.sqrt(spread))


def residual_pattern_tests(spark: SparkSession, root: str) -> DataFrame:
    """Tests whether the residuals of the traffic model still follow link length, urban share or place, one row each.

    Each counter takes part once, with the means over its counted rows."""
    t, scratch = Tables(spark, root), Scratch(spark, "patterns")
    rows = scratch.write(ES.counted_rows(t), "rows")
    fit, _ = ES.fit_counts(rows)
    residuals = MD.residuals(fit, rows).select("trp_id", "doc_id", *MD.NUMERICS, F.col("deviance_residual").alias("r"))
    residuals = residuals.join(ES.link_places(t).drop("height"), "doc_id", "left")
    residuals = residuals.withColumn("x", F.when(F.col("y").isNotNull(), F.col("x"))).withColumn("y", F.when(F.col("x").isNotNull(), F.col("y")))
    means = scratch.write(residuals.groupBy("trp_id").agg(*[F.round(F.avg(c), 6).alias(c) for c in ("r", *MD.NUMERICS, "x", "y")]).where("r is not null"), "counters")
    placed = means.where("x is not null")
    out = [(name, *k_index_test(means.select("trp_id", "r"), neighbours_in_order(means, name))) for name in MD.NUMERICS]
    out.append(("place", *k_index_test(placed.select("trp_id", "r"), nearest_others(placed))))
    return spark.createDataFrame(out, "pattern string, counters long, k_index double, p_value double")
