"""Who reaches whom by road: the nearest counter of every link, links that hold the network together, and
parts that traffic can't enter or leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.operators import graph
from linkflow.operators.cuts import shrink
from linkflow.operators.ordering import dense_index
from linkflow.operators.reach import Reach, both_ways, turned
from linkflow.plans.counters import active_vehicle_counters, counter_links
from linkflow.plans.graphs import length_km, node_places
from linkflow.plans.network import directed, distinct_links
from linkflow.session import Scratch
from linkflow.sources.tables import Tables

TIE = 1e-10  # ways whose lengths differ by less, relative to their length, are equally long
SIGNATURES = 4


def ends_of(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    return edges.select(F.explode(F.array(u, v)).alias("node")).where("node is not null").distinct()


# ---- nearest counter ------------------------------------------------------------------------

def nearest_by_road(links: DataFrame, counted: DataFrame, places: DataFrame | None = None, **kw) -> DataFrame:
    """(link_id, trp_id, km): the nearest of the counters in ``counted`` (link_id, trp_id) for every link."""
    scratch = Scratch(links.sparkSession, "nearest-counter")
    own = counted.groupBy("link_id").agg(F.min("trp_id").alias("own"))
    links = scratch.write(distinct_links(links).select("link_id", F.col("start_node").alias("u"), F.col("end_node").alias("v"), length_km(F.col("geometry")).alias("km"))
                          .join(own, "link_id", "left"), "links")
    names = scratch.write(dense_index(links.select("own").where("own is not null").distinct(), [F.col("own")], out="value"), "names")
    held = links.where("own is not null").join(names, "own").select("value", F.explode(F.array("u", "v")).alias("node")).where("node is not null")
    held = scratch.write(held.groupBy("node").agg(F.min("value").alias("value")), "held")
    roads = both_ways(links.where("u is not null and v is not null and km is not null").select("u", "v", "km"))
    reach = Reach(ends_of(links), places, **kw)
    away = reach.least(roads, held.select("node", F.lit(0.0).alias("value")), F.col("km"))
    at = lambda end: away.select(F.col("node").alias(end), F.col("value").alias(f"km_{end}"))
    # the names of counters follow the shortest ways only
    shortest = roads.join(at("u"), "u").join(at("v"), "v").where(F.abs(F.col("km_u") + F.col("km") - F.col("km_v")) <= TIE * F.col("km_v"))
    known = away.withColumnRenamed("value", "km").join(reach.least(shortest.select("u", "v"), held), "node")
    near = links.where("own is null").select("link_id", F.explode(F.array("u", "v")).alias("node")).join(known, "node")
    near = near.groupBy("link_id").agg(F.min("km").alias("near"), F.collect_list(F.struct("km", "value")).alias("ends"))
    near = near.select("link_id", "near", F.array_min(F.transform(F.filter("ends", lambda e: e["km"] <= F.col("near") * (1 + TIE)), lambda e: e["value"])).cast("long").alias("value"))
    near = near.join(names.withColumnRenamed("own", "found"), "value")
    return links.join(near, "link_id", "left").select(
        "link_id", F.coalesce("own", "found").alias("trp_id"), F.when(F.col("own").isNotNull(), F.lit(0.0)).otherwise(F.col("near")).alias("km"))


def nearest_counter_by_road(spark: SparkSession, root: str) -> DataFrame:
    """For every link the traffic counter that is nearest along the roads, and how far it is: where counts are lacking.

    Roads may be followed both ways. Links with a counter have it at 0 km; those that no counter can be
    reached from have nulls."""
    t = Tables(spark, root)
    counted = counter_links(active_vehicle_counters(t.counters), t.linear_refs)
    return nearest_by_road(t.road_links, counted, node_places(t.road_nodes))


# ---- links that hold the network together -----------------------------------------------------

def cutting_links(links: DataFrame, places: DataFrame | None = None, **kw) -> DataFrame:
    """(link_id, nodes_cut, cut_node): links without which their two ends would no longer be connected."""
    scratch = Scratch(links.sparkSession, "cutting")
    ends = distinct_links(links).select("link_id", F.least("start_node", "end_node").alias("u"), F.greatest("start_node", "end_node").alias("v"))
    ends = ends.where("u <> v").groupBy("u", "v").agg(F.min("link_id").alias("link_id"), F.count(F.lit(1)).alias("links"))
    ends = scratch.write(ends, "pairs")
    parts = scratch.write(graph.connected_components(None, ends, "u", "v", "node"), "components")
    nodes = parts.select("node", F.lit(1).cast("long").alias("size"), F.col("node").alias("least"), "component_id")
    cut, nodes, ends = shrink(nodes, ends, places, **kw)
    if not ends.isEmpty():
        cut = cut.unionByName(_cuts_below_trees(scratch, nodes, ends, places, **kw))
    sizes = parts.groupBy("component_id").agg(F.count(F.lit(1)).alias("nodes"))
    rest = F.col("nodes") - F.col("below")
    # the component's smallest node lies on the other side
    return cut.join(sizes, "component_id").select("link_id", F.least("below", rest).alias("nodes_cut"),
                                                  F.when(F.col("below") < rest, F.col("smallest")).otherwise(F.col("component_id")).alias("cut_node"))


def _cuts_below_trees(scratch: Scratch, nodes: DataFrame, ends: DataFrame, places: DataFrame | None, **kw) -> DataFrame:
    """The cutting links among ``ends``, as ``shrink`` returns them, for graphs that don't shrink.

    A tree of shortest ways spans each component. Every edge outside the tree puts random numbers on one end and
    takes them off the other, so those below a link of the tree add up to zero only if no other edge leads
    out. Chance makes them do so wrongly once in 2^80 links."""
    reach = Reach(nodes, places, **kw)
    depth = reach.least(both_ways(ends.select("u", "v")), nodes.where("least = component_id").select("node", F.lit(0).alias("value")), F.lit(1))
    at = lambda end: depth.select(F.col("node").alias(end), F.col("value").alias(f"at_{end}"))
    up = both_ways(ends).join(at("u"), "u").join(at("v"), "v").where("at_v = at_u - 1")
    tree = scratch.write(up.groupBy("u").agg(F.min("v").alias("v")), "tree")

    others = ends.join(tree.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")), ["u", "v"], "left_anti")
    marks = [F.pmod(F.xxhash64("u", "v", F.lit(i)), F.lit(1 << 20)) for i in range(SIGNATURES)]
    signed = others.select(F.inline(F.array(F.struct(F.col("u").alias("node"), F.array(*marks).alias("m")),
                                            F.struct(F.col("v").alias("node"), F.array(*[-m for m in marks]).alias("m")))))
    signed = signed.groupBy("node").agg(*[F.sum(F.col("m")[i]).alias(f"m{i}") for i in range(SIGNATURES)])
    own = nodes.join(signed, "node", "left").select("node", F.array(F.col("size").cast("double"), *[F.coalesce(f"m{i}", F.lit(0)).cast("double") for i in range(SIGNATURES)]).alias("x"))
    below = reach.sums(tree, own, 1 + SIGNATURES)
    order = scratch.write(dense_index(nodes.select("node", "least"), [F.col("least")], out="value"), "order")
    smallest = (reach.least(tree, order.select("node", "value")).select(F.col("node").alias("u"), F.col("value").cast("long").alias("value"))
                .join(order.select("value", F.col("least").alias("smallest")), "value").drop("value"))
    alone = F.forall(F.slice("x", 2, SIGNATURES), lambda m: m == 0)
    cut = (tree.join(below.where(alone).select(F.col("node").alias("u"), F.col("x")[0].cast("long").alias("below")), "u").join(smallest, "u")
           .join(nodes.select(F.col("node").alias("u"), "component_id"), "u"))
    cut = cut.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"), "component_id", "below", "smallest")
    return ends.where("links = 1").join(cut, ["u", "v"]).select("link_id", "component_id", "below", "smallest")


def critical_links(spark: SparkSession, root: str) -> DataFrame:
    """Links whose closure alone cuts a part off the network, how many nodes it has, and whether the link is on
    the removal list."""
    t = Tables(spark, root)
    listed = t.removed_links.select("link_id").distinct().withColumn("listed", F.lit(True))
    return (cutting_links(t.road_links, node_places(t.road_nodes)).join(listed, "link_id", "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False))))


# ---- one-way traps ------------------------------------------------------------------------------

def cut_off_parts(edges: DataFrame, places: DataFrame | None = None, **kw) -> DataFrame:
    """Parts of the directed graph ``edges`` (u, v) besides the main one, and whether it can reach them or be reached."""
    scratch = Scratch(edges.sparkSession, "traps")
    edges = scratch.write(edges, "edges")
    reach, known = Reach(ends_of(edges), places, **kw), edges.where("u is not null and v is not null")
    parts = scratch.write(reach.strong_parts(known), "parts")
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("nodes"))
    main = sizes.orderBy(F.desc("nodes"), "part").select("part").limit(1)
    start = main.select(F.col("part").alias("node"), F.lit(0).alias("value"))
    of = lambda end: parts.select(F.col("node").alias(end), F.col("part").alias(f"part_{end}"))
    held = (known.join(of("u"), "u").join(of("v"), "v").where("part_u = part_v")
            .groupBy(F.col("part_u").alias("part")).agg(F.count(F.lit(1)).alias("links")))

    def met(ways: DataFrame, name: str) -> DataFrame:
        # a part is reached as a whole, so its smallest node tells
        return reach.least(ways, start).select(F.col("node").alias("part"), F.lit(True).alias(name))

    ways = known.select("u", "v").distinct()
    return (sizes.join(F.broadcast(main), "part", "left_anti").join(held, "part", "left").join(met(ways, "can_enter"), "part", "left")
            .join(met(turned(ways), "can_leave"), "part", "left")
            .select(F.col("part").alias("part_id"), "nodes", F.coalesce("links", F.lit(0)).cast("long").alias("links"),
                    F.coalesce("can_enter", F.lit(False)).alias("can_enter"), F.coalesce("can_leave", F.lit(False)).alias("can_leave")))


def one_way_traps(spark: SparkSession, root: str) -> DataFrame:
    """Parts of the directed network that can't be entered from the main part, or not left towards it: signs of
    wrong direction codes or missing links."""
    t = Tables(spark, root)
    edges = directed(t.road_links).select(F.col("from_node").alias("u"), F.col("to_node").alias("v"))
    return cut_off_parts(edges, node_places(t.road_nodes))
