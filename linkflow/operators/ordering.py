"""Ordering, top-per-group, dense numbering, sampling and group-aware splits.

Nothing here funnels a whole table into one task: latest-per-group is an aggregate
plus a semi join, first-per-key is a partial ``min_by`` aggregate, and dense numbering
uses range partitioning with per-partition offsets instead of an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow.session import Scratch


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def latest_per_group(df: DataFrame, by: Sequence[str], order: str, n: int = 1, ties: bool = True) -> DataFrame:
    """Rows holding the largest ``order`` value of their group; ties are all kept.

    For ``n == 1`` with ties this is a partial (map-side combined) max per group joined
    back on (group, value), so a hot group never lands in one task. Larger ``n`` uses a
    ranked window, which Spark plans with a partial window group limit.
    """
    if n == 1 and ties:
        top = df.groupBy(*by).agg(F.max(_c(order)).alias(order))
        return df.join(top, [*by, order], "left_semi")
    w = Window.partitionBy(*by).orderBy(_c(order).desc())
    fn = F.rank() if ties else F.row_number()
    return df.withColumn("__r", fn.over(w)).where(_c("__r") <= n).drop("__r")


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], descending: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order`` tuple.

    Built as a ``min_by``/``max_by`` aggregate over a struct of the row, which Spark
    combines partially before the shuffle. Ties on ``order`` are broken by the whole row.
    """
    rest = [c for c in df.columns if c not in key]
    fn = F.max_by if descending else F.min_by
    sort_key = F.struct(*[_c(c) for c in order], F.struct(*[_c(c) for c in rest]))
    picked = df.groupBy(*key).agg(fn(F.struct(*[_c(c) for c in rest]), sort_key).alias("__row"))
    return picked.select(*key, *[F.col(f"__row.`{c}`").alias(c) for c in rest]).select(*df.columns)


def _with_positions(df: DataFrame, order: Sequence[Column], scratch: Scratch, partitions: int | None,
                    weight: str | None = None) -> DataFrame:
    """Range-partition by ``order``, sort each partition, and add ``__start``: the sum of
    weights (or count of rows) of all rows before this one in the global order."""
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(p, *order).sortWithinPartitions(*order)
    if weight is None:
        local = ranged.withColumn("__pid", F.spark_partition_id()).withColumn(
            "__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        local = local.withColumn("__w", F.lit(1).cast("long"))
    else:
        schema = T.StructType(ranged.schema.fields + [T.StructField("__pid", T.IntegerType()),
                                                      T.StructField("__local", T.LongType()),
                                                      T.StructField("__w", T.LongType())])

        def cum(batches):
            carry = 0
            for b in batches:
                w = b[weight].astype("int64")
                b["__local"] = carry + w.cumsum() - w
                carry += int(w.sum())
                b["__w"] = w
                yield b

        local = ranged.withColumn("__pid", F.spark_partition_id()).mapInPandas(cum, schema)
    local = scratch.write(local, "positions")
    tot = local.groupBy("__pid").agg(F.sum("__w").alias("__tot"))
    offsets = tot.withColumn("__off", F.coalesce(
        F.sum("__tot").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
            .withColumn("__start", _c("__off") + _c("__local")).drop("__pid", "__off", "__local", "__w"))


def dense_index(df: DataFrame, order: Sequence[Column], out: str = "row_no", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Number rows ``start..start+n-1`` in a total order, without a single-task window.

    ``order`` must be a total order (unique tie-break) for the numbering to be stable.
    """
    scratch = Scratch(df.sparkSession, "dense-index")
    pos = _with_positions(df, list(order), scratch, partitions)
    return pos.withColumn(out, _c("__start") + F.lit(start)).drop("__start")


def weighted_positions(df: DataFrame, order: Sequence[Column], weight: str,
                       partitions: int | None = None) -> DataFrame:
    """Each row with ``__start``: the total weight of rows strictly before it in ``order``."""
    scratch = Scratch(df.sparkSession, "weighted-positions")
    return _with_positions(df, list(order), scratch, partitions, weight=weight)


def reset_ids(edges: DataFrame, cols: Sequence[str] = ("start_node", "end_node"),
              out: Sequence[str] = ("from_index", "to_index"), start: int = 1) -> tuple[DataFrame, DataFrame]:
    """Renumber the distinct non-null node ids used by ``edges`` densely, ascending.

    Returns (edges with index columns, node table ``node_id, node_index``).
    """
    ids = None
    for c in cols:
        part = edges.select(_c(c).alias("node_id")).where(_c("node_id").isNotNull())
        ids = part if ids is None else ids.union(part)
    nodes = dense_index(ids.distinct(), [F.col("node_id")], out="node_index", start=start)
    res = edges
    for c, o in zip(cols, out):
        res = res.join(nodes.select(_c("node_id").alias(c), _c("node_index").alias(o)), c, "left")
    return res, nodes


def sample_groups(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``min(n, groups)`` distinct keys chosen by a seeded hash: reproducible on any layout.

    Each key is ranked by the MD5 digest of ``"<seed>:<key>"``, which every engine
    computes the same way, so the sample can be re-derived outside Spark. The rank is
    independent of partitioning; ties are broken by the key itself. Plans as a
    distributed top-k (each partition keeps its best ``n``).
    """
    keys = df.select(key).where(_c(key).isNotNull()).distinct()
    return (keys.withColumn("__h", F.md5(F.concat(F.lit(f"{seed}:"), _c(key).cast("string"))))
            .orderBy("__h", key).limit(n).select(key))


def split_by_group(df: DataFrame, key: str, test_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows of the chosen groups go to the test part, all others to training."""
    g = test_groups.select(key).distinct()
    return df.join(g, key, "left_anti"), df.join(g, key, "left_semi")


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order)


def head(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows in an explicit order (a top-k, distributed)."""
    return df.orderBy(*order).limit(k)

