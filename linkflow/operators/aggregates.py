"""Aggregations: counts, summaries, frequency and contingency tables, reconciliation.

Global statistics are computed as partial aggregates; exact quantiles use a
pre-aggregated value/count table with distributed cumulative positions, so no task
ever holds every value of a column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.operators.ordering import weighted_positions


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key combination (a null key is its own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def min_max_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """min, max and mean of each column per group, ignoring nulls (all-null groups give null)."""
    aggs = []
    for c in cols:
        aggs += [F.min(_c(c)).alias(f"{c}_min"), F.max(_c(c)).alias(f"{c}_max"), F.avg(_c(c)).alias(f"{c}_mean")]
    return df.groupBy(*keys).agg(*aggs)


_FN = {"sum": F.sum, "max": F.max, "min": F.min, "mean": F.avg, "any": F.bool_or, "all": F.bool_and,
       "count": F.count, "first": F.min}


def merge_rows(df: DataFrame, keys: Sequence[str], spec: dict[str, str]) -> DataFrame:
    """Collapse rows per key with a chosen aggregate per column (sum, max, min, mean, any)."""
    return df.groupBy(*keys).agg(*[_FN[fn](_c(c)).alias(c) for c, fn in spec.items()])


def reduce(df: DataFrame, spec: dict[str, tuple[str, str]], na_rm: bool = True) -> DataFrame:
    """Global reductions ``{out: (fn, col)}``; with ``na_rm=False`` one null makes the result null."""
    aggs = []
    for out, (fn, c) in spec.items():
        a = _FN[fn](_c(c))
        if not na_rm:
            a = F.when(F.count(_c(c)) == F.count(F.lit(1)), a)
        aggs.append(a.alias(out))
    return df.agg(*aggs)


def n_distinct(df: DataFrame, col: str, out: str = "n_distinct") -> DataFrame:
    """Distinct values of a column, counting null once when present."""
    return df.agg((F.count_distinct(_c(col)) + F.max(F.when(_c(col).isNull(), 1).otherwise(0))).alias(out))


def freq(df: DataFrame, col: str, reverse: bool = False, name: str = "n") -> DataFrame:
    """Frequency of each non-null value, ordered by value (descending when ``reverse``)."""
    t = df.where(_c(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return t.orderBy(_c(col).desc() if reverse else _c(col))


def crosstab(df: DataFrame, a: str, b: str, name: str = "rows") -> DataFrame:
    """Two-way table of the observed non-null levels of ``a`` and of ``b``, zero cells included.

    Levels of each column are taken on their own (a level seen only next to a null in the
    other column still gets its row); rows with a null in either column are not counted.
    Counts are one aggregation pivoted on the levels of ``b`` (a factor, so a short
    list), turned back into long form.
    """
    b_levels = sorted(r[0] for r in df.where(_c(b).isNotNull()).select(b).distinct().collect())
    btype = df.schema[b].dataType.simpleString()
    if not b_levels:
        return df.select(a, b).withColumn(name, F.lit(0).cast("long")).limit(0)
    wide = df.where(_c(a).isNotNull()).groupBy(a).pivot(b, b_levels).count()
    stack = F.expr("stack({}, {})".format(
        len(b_levels), ", ".join(f"CAST('{v}' AS STRING), `{v}`" for v in b_levels)))
    return (wide.select(_c(a), stack.alias("__b", "__n"))
            .select(_c(a), _c("__b").cast(btype).alias(b), F.coalesce(_c("__n"), F.lit(0)).cast("long").alias(name)))


def level_summary(df: DataFrame, col: str, levels: DataFrame, name: str = "rows") -> DataFrame:
    """Rows per level of a factor with all levels kept (0 when absent), plus one null-level row."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    lv = levels.select(_c(col)).where(_c(col).isNotNull()).distinct()
    known = lv.join(counts, col, "left").withColumn(name, F.coalesce(_c(name), F.lit(0)).cast("long"))
    nulls = df.agg(F.count_if(_c(col).isNull()).alias(name)).select(F.lit(None).cast(df.schema[col].dataType).alias(col), name)
    return known.unionByName(nulls)


def numeric_summary(df: DataFrame, col: str) -> DataFrame:
    """min, quartiles (linear interpolation at 1 + p(n-1)), median, mean, max and null count.

    Quantiles come from a value/count table with distributed cumulative counts, so the
    work is a pre-aggregation plus a range-partitioned scan; only six order statistics
    are looked up.
    """
    spark = df.sparkSession
    base = df.select(_c(col).cast("double").alias("v"))
    st = base.agg(F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"),
                  F.count("v").alias("n"), F.count_if(F.col("v").isNull()).alias("nulls")).first()
    n = st["n"]
    quart = {}
    if n:
        vc = base.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("w"))
        pos = weighted_positions(vc, [F.col("v")], "w")
        wanted = {}
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            h = p * (n - 1)
            wanted[name] = (math.floor(h), math.ceil(h), h - math.floor(h))
        ranks = sorted({r for lo, hi, _ in wanted.values() for r in (lo, hi)})
        rk = spark.createDataFrame([(r,) for r in ranks], "r long")
        at = {row["r"]: row["v"] for row in F.broadcast(rk).join(
            pos, (F.col("r") >= F.col("__start")) & (F.col("r") < F.col("__start") + F.col("w"))).select("r", "v").collect()}
        quart = {name: at[lo] + frac * (at[hi] - at[lo]) for name, (lo, hi, frac) in wanted.items()}
    row = (st["min"], quart.get("q1"), quart.get("median"), st["mean"], quart.get("q3"), st["max"], st["nulls"])
    return spark.createDataFrame([row], "min double, q1 double, median double, mean double, q3 double, max double, "
                                        "nulls bigint")


def duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with more than one row: rows, distinct rows, and whether all copies agree.

    Null keys form their own group, as in ``groupBy``.
    """
    rest = [c for c in df.columns if c not in keys]
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                              F.count_distinct(F.struct(*[_c(c) for c in rest])).alias("distinct_rows"))
    return g.where("rows > 1").withColumn("same", F.col("distinct_rows") == 1)


def check_balance(total: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """One row: total rows, rows per part, and gap = total - sum(parts), which must be 0.

    All inputs are counted in one aggregation over their labelled union.
    """
    names = ["total", *parts]
    tagged = total.select(F.lit("total").alias("__part"))
    for n, p in parts.items():
        tagged = tagged.unionByName(p.select(F.lit(n).alias("__part")))
    out = tagged.groupBy().pivot("__part", names).count()
    out = out.select(*[F.coalesce(_c(n), F.lit(0)).cast("long").alias(n) for n in names])
    gap = F.col("total")
    for n in parts:
        gap = gap - _c(n)
    return out.withColumn("gap", gap)


def coverage(all_rows: DataFrame, some_rows: DataFrame, keys: Sequence[str], digits: int = 2) -> DataFrame:
    """Per key combination: n (all rows), n_with (rows in the subset) and their ratio."""
    n = all_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    w = some_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_with"))
    return (n.join(w, list(keys), "left")
            .withColumn("n_with", F.coalesce("n_with", F.lit(0)).cast("long"))
            .withColumn("ratio", F.bround(F.col("n_with") / F.col("n"), digits)))


def nest(df: DataFrame, keys: Sequence[str], cols: Sequence[str], out: str) -> DataFrame:
    """Rows of a group become one sorted list of structs (distinct members only)."""
    return df.select(*keys, F.struct(*[_c(c) for c in cols]).alias("__s")).distinct().groupBy(*keys).agg(
        F.array_sort(F.collect_list("__s")).alias(out))
