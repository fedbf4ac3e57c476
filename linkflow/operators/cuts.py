"""Edges whose loss alone would cut a graph in two, found while the graph shrinks.

Nodes are cut into blocks of bounded size, near ones together. A task looks at one block: nodes on a ring inside it
can't be cut from each other and become one node, and what hangs on a single edge is settled and joins the
node it hangs on. The next round does the same with the much smaller graph that is left, so the
work stays in proportion to the graph.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.operators.betweenness import BLOCK_NODES, node_blocks
from linkflow.session import Scratch

LEAST_GAIN = 0.1  # a round that merges a smaller share of the nodes is the last


def _merge(nodes: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """(node, part, link_id, below, smallest) for each node of a block: the node that it becomes part of, and the edge
    that alone holds it and the ``below`` nodes behind it, if they are settled.

    Edges are followed depth first. One that leads down cuts if nothing below it leads back above it."""
    ids = np.sort(nodes["node"].to_numpy())
    nodes = nodes.set_index("node").loc[ids]
    size, least, held = (nodes[c].to_list() for c in ("size", "least", "held"))
    ways = [[] for _ in ids]
    for e, (a, b) in enumerate(zip(*(np.searchsorted(ids, edges[c].to_numpy("int64")).tolist() for c in "uv"))):
        ways[a].append((b, e))
        ways[b].append((a, e))
    ways = [iter(w) for w in ways]
    above, via, met, back, order = [-1] * len(ids), [-1] * len(ids), [-1] * len(ids), [0] * len(ids), []
    for start in sorted(range(len(ids)), key=lambda i: not held[i]):
        way = [start] if met[start] < 0 else []
        while way:
            a = way[-1]
            if met[a] < 0:
                met[a] = back[a] = len(order)
                order.append(a)
            for b, e in ways[a]:
                if met[b] < 0:
                    above[b], via[b] = a, e
                    way.append(b)
                    break
                if e != via[a]:
                    back[a] = min(back[a], met[b])
            else:
                way.pop()
    for b in reversed(order):
        if (a := above[b]) >= 0:
            back[a], size[a], least[a], held[a] = min(back[a], back[b]), size[a] + size[b], min(least[a], least[b]), held[a] or held[b]
    links, names = edges["links"].to_list(), edges["link_id"].to_list()
    part, name = list(range(len(ids))), [None] * len(ids)
    for b in order:
        cuts = above[b] >= 0 and back[b] == met[b] and links[via[b]] == 1
        if above[b] >= 0 and not (cuts and held[b]):
            part[b] = part[above[b]]
            name[b] = names[via[b]] if cuts else None
    return pd.DataFrame({"node": ids, "part": ids[part], "link_id": name, "below": size, "smallest": least})


def shrink(nodes: DataFrame, edges: DataFrame, places: DataFrame | None = None,
           block_nodes: int = BLOCK_NODES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What of the graph's cutting edges shows within blocks, and the nodes and edges that are left, mostly none.

    ``nodes`` (node, size, least, component_id) stand for ``size`` nodes, the smallest of which is ``least``; the
    component's id is its smallest node. ``edges`` (u, v, link_id, links) join each pair once. Found are
    (link_id, component_id, below, smallest): the size and smallest node of the side without the component's
    smallest node."""
    scratch = Scratch(nodes.sparkSession, "cuts")
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = nodes.select(F.lit(None).cast("string").alias("link_id"), "component_id", F.col("size").alias("below"), F.col("least").alias("smallest")).limit(0)
    ends = lambda e: e.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    nodes = scratch.write(nodes.join(ends(edges), "node", "left_semi"), "nodes")
    count = nodes.count()
    while count:
        blocks = scratch.write(node_blocks(nodes.select("node"), places, block_nodes), "blocks")
        at = lambda end: blocks.select(F.col("node").alias(end), F.col("block").alias(f"b{end}"))
        placed = scratch.write(edges.join(at("u"), "u").join(at("v"), "v"), "placed")
        outward = ends(placed.where("bu <> bv")).withColumn("outward", F.lit(True))
        # the side of the component's smallest node is never settled, so every cut is counted from the other one
        rows = nodes.join(blocks, "node").join(outward, "node", "left").select(
            "block", "node", "size", "least", (F.col("outward").isNotNull() | (F.col("least") == F.col("component_id"))).alias("held"))
        inner = placed.where("bu = bv").select(F.col("bu").alias("block"), "u", "v", "link_id", "links")
        merged = scratch.write(rows.repartition(tasks, "block").groupBy("block").cogroup(inner.repartition(tasks, "block").groupBy("block"))
                               .applyInPandas(_merge, "node long, part long, link_id string, below long, smallest long"), "merged")
        found = found.unionByName(merged.where("link_id is not null").join(nodes.select("node", "component_id"), "node")
                                  .select("link_id", "component_id", "below", "smallest"))
        found = scratch.write(found, "found")
        to = lambda end: merged.select(F.col("node").alias(end), F.col("part").alias(f"p{end}"))
        edges = edges.join(to("u"), "u").join(to("v"), "v").where("pu <> pv").groupBy(F.least("pu", "pv").alias("u"), F.greatest("pu", "pv").alias("v"))
        edges = scratch.write(edges.agg(F.min("link_id").alias("link_id"), F.sum("links").alias("links")), "edges")
        nodes = nodes.join(merged.select("node", "part"), "node").groupBy(F.col("part").alias("node")).agg(
            F.sum("size").alias("size"), F.min("least").alias("least"), F.min("component_id").alias("component_id"))
        nodes = scratch.write(nodes.join(ends(edges), "node", "left_semi"), "nodes")
        for name in ("blocks", "placed", "merged"):
            scratch.drop_older(name, keep=0)
        for name in ("nodes", "edges", "found"):
            scratch.drop_older(name, keep=1)
        before, count = count, nodes.count()
        if count > (1 - LEAST_GAIN) * before:
            break
    return found, nodes, edges
