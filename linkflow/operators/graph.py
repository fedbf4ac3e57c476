"""Weak components of graphs given as (nodes, edges) DataFrames, and their main component.

A short driver loop submits one set of DataFrame jobs per round and writes the round's state to the
shared checkpoint folder, which cuts the lineage and lets a lost executor recompute from durable files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.session import Scratch


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# ---- weak components -----------------------------------------------------------------------

def _large_star(e: DataFrame) -> DataFrame:
    sym = e.union(e.select(_c("v").alias("u"), _c("u").alias("v")))
    m = sym.groupBy("u").agg(F.least(F.min("v"), _c("u")).alias("m"))
    return (sym.where(_c("v") > _c("u")).join(m, "u")
            .select(_c("v").alias("u"), _c("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    o = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = o.groupBy("u").agg(F.min("v").alias("m"))
    moved = o.join(m, "u").where(_c("v") != _c("m")).select(_c("v").alias("u"), _c("m").alias("v"))
    return moved.union(m.select("u", _c("m").alias("v"))).distinct()


def connected_components(nodes: DataFrame | None, edges: DataFrame, src: str = "start_node", dst: str = "end_node",
                         node: str = "node_id", max_rounds: int = 200) -> DataFrame:
    """Weak component of every node: ``(node_id, component_id)`` with the smallest node id
    of the component as its id.

    Alternating large-star / small-star rounds (Kiveris et al., 2014) until every edge
    points from a node straight to its component's root; converges in O(log^2 n) rounds.
    Both steps use partial min-aggregates, so hub nodes are combined before the shuffle.
    Nodes of ``nodes`` without edges form their own components.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "components")
    e = (edges.select(_c(src).cast("long").alias("u"), _c(dst).cast("long").alias("v"))
         .where(_c("u").isNotNull() & _c("v").isNotNull() & (_c("u") != _c("v")))
         .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    e = scratch.write(e, "edges")
    for _ in range(max_rounds):
        e = scratch.write(_small_star(_large_star(e)), "edges")
        scratch.drop_older("edges", keep=1)
        parents = e.select(_c("v").alias("u")).distinct().withColumn("__p", F.lit(1))
        st = (e.join(parents, "u", "left")
              .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("u").alias("children"),
                   F.count("__p").alias("overlap")).first())
        if st["n"] == st["children"] and st["overlap"] == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.select(_c("u").alias(node), _c("v").alias("component_id"))
    roots = e.select(_c("v").alias(node), _c("v").alias("component_id"))
    ends = edges.select(_c(src).cast("long").alias(node)).union(edges.select(_c(dst).cast("long").alias(node)))
    allnodes = ends if nodes is None else ends.union(nodes.select(_c(node).cast("long").alias(node)))
    allnodes = allnodes.where(_c(node).isNotNull()).distinct()
    lab = labels.union(roots).distinct()
    return allnodes.join(lab, node, "left").withColumn("component_id", F.coalesce(_c("component_id"), _c(node)))


def with_component_size(cc: DataFrame, node: str = "node_id") -> DataFrame:
    sizes = cc.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return cc.join(sizes, "component_id")


def component_sizes(cc: DataFrame) -> DataFrame:
    """Histogram of component sizes: (size, components)."""
    s = cc.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return s.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


def main_component_id(cc: DataFrame) -> DataFrame:
    """One row: the id of the component with most nodes (ties: smallest id)."""
    s = cc.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return s.agg(F.min_by("component_id", F.struct(-_c("size"), _c("component_id"))).alias("component_id"))


def flag_main(edges: DataFrame, cc: DataFrame, src: str = "start_node", dst: str = "end_node",
              node: str = "node_id") -> tuple[DataFrame, DataFrame]:
    """Edges with ``in_main`` (both ends in the main component) and the main component's nodes."""
    main = main_component_id(cc)
    main_nodes = cc.join(F.broadcast(main), "component_id", "left_semi").select(node)
    a = main_nodes.select(_c(node).alias(src), F.lit(True).alias("__a"))
    b = main_nodes.select(_c(node).alias(dst), F.lit(True).alias("__b"))
    flagged = (edges.join(a, src, "left").join(b, dst, "left")
               .withColumn("in_main", F.coalesce(_c("__a") & _c("__b"), F.lit(False))).drop("__a", "__b"))
    return flagged.select(*edges.columns, "in_main"), main_nodes
