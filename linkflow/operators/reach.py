"""What can be reached in a graph, at what cost, and in which parts: least costs, sums along trees, and
strongly connected parts.

All of it runs over blocks of neighbouring nodes (see ``betweenness``): rounds grow with the blocks that a way
crosses and not with its edges, and each round is written, so that a lost executor repeats one round only.
Edges are rows (u, v) that lead from u to v.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.operators.betweenness import BLOCK_NODES, node_blocks, push, relax, run_rounds
from linkflow.operators.ordering import dense_index
from linkflow.session import Scratch

MAX_ROUNDS = 100_000


def turned(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"u": F.col("v"), "v": F.col("u")})


def both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(turned(edges))


class Reach:
    """Searches over the same ``nodes`` (column node). ``places`` (node, x, y) lets near nodes share a block."""

    def __init__(self, nodes: DataFrame, places: DataFrame | None = None, block_nodes: int = BLOCK_NODES):
        self.scratch = Scratch(nodes.sparkSession, "reach")
        nodes = nodes.select(F.col("node").cast("long")).where("node is not null").distinct()
        self.blocks = self.scratch.write(node_blocks(nodes, places, block_nodes), "blocks")

    def _run(self, edges: DataFrame, length: Column, starts: DataFrame, step, width: int) -> DataFrame:
        block = lambda end: self.blocks.select(F.col("node").alias(end), F.col("block").alias(f"b{end}"))
        none = F.lit(0).cast("long")
        graph = edges.withColumn("x", length).join(block("u"), "u").join(block("v"), "v").select(
            F.col("bu").alias("block"), none.alias("batch"), F.col("u").alias("a"), F.col("v").alias("b"),
            F.col("bv").alias("to_block"), none.alias("eid"), "x")
        begin = starts.join(self.blocks, "node").select("block", none.alias("batch"), "node", "x", F.lit(True).alias("fresh"))
        found = run_rounds(self.scratch, self.scratch.write(graph, "graph"), begin, step, width, 1, "state", MAX_ROUNDS)
        out = self.scratch.write(found.select("node", "x"), "found")
        for name in ("graph", "state"):
            self.scratch.drop_older(name, keep=0)
        return out

    def least(self, edges: DataFrame, starts: DataFrame, length: Column | None = None) -> DataFrame:
        """(node, value) for every node that a start (node, value) can reach: the least value of a start plus the
        lengths on the way from it. Without ``length``, ways cost nothing."""
        length = F.array((F.lit(0.0) if length is None else length).cast("double"))
        starts = starts.select("node", F.array(F.col("value").cast("double")).alias("x"))
        return self._run(edges, length, starts, relax, 1).select("node", F.col("x")[0].alias("value"))

    def sums(self, edges: DataFrame, starts: DataFrame, width: int) -> DataFrame:
        """(node, x): the node's own ``x`` (an array of ``width`` values, the first above 0) plus that of every node
        with a way to it. The edges must form trees that lead to their roots."""
        return self._run(edges, F.array_repeat(F.lit(0.0), width), starts, lambda key, b, rows: push(key, b, rows, None), width)

    def strong_parts(self, edges: DataFrame, max_rounds: int = 1_000) -> DataFrame:
        """(node, part): nodes of one part can all reach each other; the part's id is its smallest node.

        Nodes get a new random order each time. Every node learns the first one in that order that reaches it;
        nodes that share it and reach it too are its part. Edges between nodes that don't share it join no
        part, so what is left falls apart quickly, long one-way chains included."""
        scratch = self.scratch
        left = scratch.write(edges.select("u", "v").where("u <> v").distinct(), "open")
        done = None
        for seed in range(max_rounds):
            # a node without a way in or a way out is a part of its own
            inner = left.select(F.col("v").alias("node")).intersect(left.select(F.col("u").alias("node")))
            inner = scratch.write(dense_index(inner, [F.xxhash64("node", F.lit(seed)), F.col("node")], out="value"), "order")
            if inner.isEmpty():
                break
            ends = lambda df, u, v: df.join(u.withColumnRenamed("node", "u"), "u").join(v.withColumnRenamed("node", "v"), "v")
            left = ends(left, inner.select("node"), inner.select("node"))
            first = self.least(left, inner)
            left = scratch.write(ends(left, first.withColumnRenamed("value", "first"), first.withColumnRenamed("value", "other"))
                                 .where("first = other").select("u", "v"), "open")
            roots = inner.join(first.withColumnRenamed("value", "first"), "node").where("value = first").select("node", "value")
            part = self.least(turned(left), roots)
            part = part.select("node", F.lit(seed).alias("round"), "value")
            done = part if done is None else done.unionByName(part)
            rest = left.join(part.select(F.col("node").alias("u")), "u", "left_anti").join(part.select(F.col("node").alias("v")), "v", "left_anti")
            left = scratch.write(rest.select("u", "v"), "open")
            scratch.drop_older("open", keep=1)
        else:
            raise RuntimeError("strongly connected parts did not settle")
        if done is None:
            return self.blocks.select("node", F.col("node").alias("part"))
        names = done.groupBy("round", "value").agg(F.min("node").alias("part"))
        return (self.blocks.select("node").join(done.join(names, ["round", "value"]).select("node", "part"), "node", "left")
                .withColumn("part", F.coalesce("part", "node")))
