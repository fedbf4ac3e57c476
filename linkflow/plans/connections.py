"""Finding and closing gaps in the road network: loose parts, unknown end nodes, links without
direction, and links that follow one another without a junction."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions import geometry as G
from linkflow.operators import graph
from linkflow.operators import ordering as O
from linkflow.operators import relational as R
from linkflow.operators.nearest import nearest
from linkflow.plans.network import distinct_links, output_path
from linkflow.session import Scratch
from linkflow.sources import files
from linkflow.sources.tables import Tables

Z = 0  # direction code of a link without direction


def node_points(nodes: DataFrame) -> DataFrame:
    return nodes.dropDuplicates(["node_id"]).select("node_id", F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"))


# ---- loose parts and unknown nodes ----------------------------------------------------------

def component_gaps(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every component besides the main one that has a link, with its closest pair of nodes: one of its
    own and one of the main component."""
    links = distinct_links(links).select("link_id", "start_node", "end_node")
    scratch = Scratch(links.sparkSession, "gaps")
    parts = scratch.write(graph.connected_components(nodes, links), "parts")
    main = graph.main_component_id(parts).first()
    main = main["component_id"] if main else None
    inside = F.col("component_id") == F.lit(main)
    placed = scratch.write(parts.join(node_points(nodes), "node_id"), "placed")
    gaps = nearest(placed.where(~inside), ["component_id", "node_id"], placed.where(inside).select(F.col("node_id").alias("main_node_id"), "x", "y"), "main_node_id")
    closest = gaps.groupBy("component_id").agg(F.min(F.struct("gap", "node_id", "main_node_id")).alias("pair"))
    sizes = parts.where(~inside).groupBy("component_id").agg(F.count(F.lit(1)).alias("nodes"))
    held = (links.join(parts.where(~inside), links["start_node"] == parts["node_id"])
            .groupBy("component_id").agg(F.count(F.lit(1)).alias("links")))
    return (held.join(sizes, "component_id").join(closest, "component_id", "left")
            .select("component_id", "nodes", "links", "pair.node_id", "pair.main_node_id", F.col("pair.gap").alias("gap_m")))


def loose_component_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Where every loose part of the network comes closest to the main component."""
    t = Tables(spark, root)
    return component_gaps(t.road_links, t.road_nodes)


def known_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """For every link end whose node is unknown, the known node nearest to that end of the geometry."""
    first = lambda xs: F.get(xs, F.lit(0))
    last = lambda xs: F.get(xs, F.size(xs) - 1)
    ends = distinct_links(links).select("link_id", F.inline(F.array(
        F.struct(F.lit("start").alias("side"), F.col("start_node").alias("old_node"), first(first(F.col("geometry"))).alias("at")),
        F.struct(F.lit("end").alias("side"), F.col("end_node").alias("old_node"), last(last(F.col("geometry"))).alias("at")))))
    points = node_points(nodes)
    lost = Scratch(links.sparkSession, "unknown").write(
        ends.join(points, F.col("old_node") == F.col("node_id"), "left_anti").select("link_id", "side", "old_node", F.col("at.x").alias("x"), F.col("at.y").alias("y")), "ends")
    found = nearest(lost, ["link_id", "side"], points, "node_id")
    return (lost.join(found, ["link_id", "side"], "left")
            .select("link_id", "side", "old_node", F.col("node_id").alias("new_node"), F.col("gap").alias("gap_m")))


def reattach_dangling_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Name the nearest known node for every unknown one, and write all links with the corrected nodes."""
    t = Tables(spark, root)
    path = output_path(spark, "reattached", out)
    found = files.read_snapshot(spark, files.write_layer(known_nodes(t.road_links, t.road_nodes), path, "corrections"))
    new = found.where("new_node is not null").groupBy("link_id").pivot("side", ["start", "end"]).agg(F.first("new_node"))
    links = distinct_links(t.road_links)
    fixed = (links.join(new, "link_id", "left").withColumns({"start_node": F.coalesce("start", "start_node"), "end_node": F.coalesce("end", "end_node")})
             .select(*links.columns))
    files.write_layer(fixed, path, "links")
    return found


# ---- links without direction --------------------------------------------------------------------

def follow(steps: DataFrame, node: str = "old_node", to: str = "to") -> DataFrame:
    """Where steps from node to node lead in the end: (node, end). ``end`` is null if a node on the way
    has steps to different nodes or if the way comes back to a node.

    Each round doubles the length of all ways, so rounds grow with the logarithm of the longest.
    """
    scratch = Scratch(steps.sparkSession, "follow")
    ways = scratch.write(steps.groupBy(F.col(node).alias("node")).agg(
        F.when(F.min(to) == F.max(to), F.min(to)).alias("end")).withColumn("open", F.col("end").isNotNull()), "ways")
    for _ in range(math.ceil(math.log2(ways.count() + 1)) + 1):
        on = ways.select(F.col("node").alias("end"), F.col("end").alias("next"), F.lit(True).alias("met"))
        ways = scratch.write(ways.join(on, "end", "left").select(
            "node", F.when(F.col("met") & F.col("open"), F.col("next")).otherwise(F.col("end")).alias("end"),
            (F.col("open") & F.coalesce("met", F.lit(False)) & F.col("next").isNotNull()).alias("open")), "ways")
        scratch.drop_older("ways", keep=1)
        if ways.where("open").isEmpty():
            break
    return ways.select("node", F.when(~F.col("open"), F.col("end")).alias("end"))


def node_swaps(links: DataFrame, refs: DataFrame) -> DataFrame:
    """For every link without direction its neighbours on the same element, and the node to swap so
    that they meet without it."""
    links = distinct_links(links)
    zero = links.where(F.col("direction") == Z).select("link_id", "start_node", "end_node")
    ends = lambda df: df.select("link_id", F.explode(F.array("start_node", "end_node")).alias("node")).distinct()
    others = ends(links.where(F.col("direction") != Z)).withColumnRenamed("link_id", "neighbour")
    refs = refs.select("link_id", "element_id").distinct()
    met = (ends(zero).join(others, "node").join(refs, "link_id")
           .join(refs.withColumnRenamed("link_id", "neighbour"), ["neighbour", "element_id"], "left_semi"))
    met = met.groupBy("link_id").agg(F.array_sort(F.collect_set("neighbour")).alias("neighbours"), F.collect_set("node").alias("nodes"))
    swaps = (zero.join(met, "link_id", "left")
             .withColumn("old_node", F.when(F.array_contains("nodes", F.col("start_node")), F.col("start_node"))
                         .when(F.array_contains("nodes", F.col("end_node")), F.col("end_node")))
             .withColumn("to", F.when(F.col("old_node") == F.col("start_node"), F.col("end_node")).otherwise(F.col("start_node"))))
    swaps = Scratch(links.sparkSession, "swaps").write(swaps, "swaps")
    ways = follow(swaps.where("old_node is not null"))
    return (swaps.join(ways, F.col("old_node") == F.col("node"), "left")
            .select("link_id", F.coalesce("neighbours", F.array().cast("array<string>")).alias("neighbours"), "old_node",
                    F.col("end").alias("new_node"), F.col("end").isNull().alias("manual")))


def zero_link_node_swaps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which node to swap for which around every link without direction. The links with a direction are
    written with their nodes swapped, and so is the list of those that have no neighbour."""
    t = Tables(spark, root)
    path = output_path(spark, "node-swaps", out)
    swaps = files.read_snapshot(spark, files.write_layer(node_swaps(t.road_links, t.linear_refs), path, "swaps"))
    links = distinct_links(t.road_links).where(F.col("direction") != Z)
    for side in ("start_node", "end_node"):
        links = R.recode_by(links, side, swaps.where(~F.col("manual")), "old_node", "new_node", "link_id")
    files.write_layer(links, path, "links")
    files.write_layer(swaps.where(F.size("neighbours") == 0).select("link_id"), path, "without_neighbour")
    return swaps


# ---- sections -------------------------------------------------------------------------------

def _chains(ends: pa.Array) -> pa.Array:
    """For the parts of each geometry, given by their end points, the lines that they form: parts in
    order, each with whether it is turned round."""

    def one(parts: list[dict]) -> list[list[dict]]:
        at: dict[tuple, list] = {}
        for i, part in enumerate(parts):
            at.setdefault((part["x1"], part["y1"]), []).append((i, False))
            at.setdefault((part["x2"], part["y2"]), []).append((i, True))
        pairs = [ends for ends in at.values() if len(ends) == 2]
        partner = {a: b for a, b in pairs} | {b: a for a, b in pairs}
        left, lines = set(range(len(parts))), []
        free = [(i, last) for i in range(len(parts)) for last in (False, True) if (i, last) not in partner]
        for start in [*free, *((i, False) for i in range(len(parts)))]:  # what has no free end is a ring
            line, end = [], start
            while end and end[0] in left:
                left.remove(end[0])
                line.append({"part": end[0], "turned": end[1]})
                end = partner.get((end[0], not end[1]))
            if line:
                lines.append(line)
        return lines

    kind = pa.list_(pa.list_(pa.struct([("part", pa.int32()), ("turned", pa.bool_())])))
    return pa.array([one(parts) if parts else [] for parts in ends.to_pylist()], kind)


def join_parts(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Join the parts of each multiline wherever exactly two ends lie at the same x and y, whatever the
    order and direction of the parts. A point where parts join appears once. Empty parts go.

    Only the parts' ends go through Python; their points are put together by Spark."""
    parts = F.col("__parts")
    end = lambda part, i, n: [F.element_at(part, i)["x"].alias(f"x{n}"), F.element_at(part, i)["y"].alias(f"y{n}")]
    chains = F.arrow_udf(_chains, "array<array<struct<part: int, turned: boolean>>>")(
        F.transform(parts, lambda part: F.struct(*end(part, 1, 1), *end(part, -1, 2))))

    def points(step: Column, i: Column) -> Column:
        part = F.get(parts, step["part"])
        part = F.when(step["turned"], F.reverse(part)).otherwise(part)
        return F.when(i == 0, part).otherwise(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))))

    return (df.withColumn("__parts", F.filter(G.drop_zm(F.col(geometry)), lambda part: F.size(part) > 0)).withColumn("__chains", chains)
            .withColumn(geometry, F.transform("__chains", lambda chain: F.flatten(F.transform(chain, points)))).drop("__parts", "__chains"))


def road_sections(links: DataFrame) -> DataFrame:
    """Links joined wherever two of them meet at a node of their own: see ``merged_road_sections``."""
    scratch = Scratch(links.sparkSession, "sections")
    links = scratch.write(O.dense_index(distinct_links(links), [F.col("link_id")], out="no"), "links")
    ends = links.select("no", "direction", "is_ferry", F.explode(F.array("start_node", "end_node")).alias("node"))
    joints = (ends.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("no").alias("a"), F.max("no").alias("b"), F.bool_and(F.col("direction") == 3).alias("both_ways"),
                                       F.count_distinct("is_ferry").alias("kinds"))
              .where("n = 2 and both_ways and kinds = 1").select("node", "a", "b"))
    joints = scratch.write(joints, "joints")
    parts = scratch.write(graph.connected_components(links.select(F.col("no").alias("node_id")), joints, "a", "b"), "parts")
    parts = parts.withColumnsRenamed({"node_id": "no", "component_id": "section"})
    free = (ends.join(joints.select("node"), "node", "left_anti").join(parts, "no")
            .groupBy("section").agg(F.min("node").alias("node_a"), F.max("node").alias("node_b")))
    whole = links.join(parts, "no").groupBy("section").agg(
        F.max("link_id").alias("section_id"), F.count(F.lit(1)).alias("links"), F.sum("length_m").alias("length_m"), F.min("min_lanes").alias("min_lanes"),
        F.max("max_speed").alias("max_speed"), F.min("road_category").alias("road_category"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("no", G.drop_zm(F.col("geometry")).alias("g")))), lambda r: r["g"])).alias("geometry"))
    return (join_parts(whole.join(free, "section", "left"))
            .select("section_id", "links", "node_a", "node_b", "length_m", "min_lanes", "max_speed", "road_category",
                    F.size("geometry").cast("long").alias("lines"), "geometry"))


def merged_road_sections(spark: SparkSession, root: str) -> DataFrame:
    """Links that follow one another without a junction, merged into sections with joined geometry.

    Two links are joined at a node where no other link ends, if both may be driven both ways and
    both or neither are ferries. A section's whole geometry is one row.
    """
    return road_sections(Tables(spark, root).road_links)
