"""Road-network queries: orientation, numbering, costs, node subsets and link geometry checks.

Links are read once per query and de-duplicated on ``link_id`` (repeated rows of an id
are exact copies), which is a shuffle on a narrow key that later joins on ``link_id``
can reuse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions import geometry as G
from linkflow.functions import text as X
from linkflow.functions import values as V
from linkflow.operators import aggregates as A
from linkflow.operators import ordering as O
from linkflow.operators import relational as R
from linkflow.session import checkpoint_root
from linkflow.sources import files
from linkflow.sources.tables import Tables


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def output_path(spark: SparkSession, name: str, out: str | None) -> str:
    """Where a job writes its layers: ``out`` when given, else a fresh run folder under the
    session's shared checkpoint folder."""
    if out:
        return out.rstrip("/")
    return f"{checkpoint_root(spark)}/linkflow-output/{name}-{uuid.uuid4().hex[:12]}"


# ---- building blocks -------------------------------------------------------------------

def distinct_links(links: DataFrame) -> DataFrame:
    """One row per link id (repeated rows of an id are copies)."""
    return links.dropDuplicates(["link_id"])


def orient(edges: DataFrame, direction: str = "direction",
           swaps: tuple[tuple[str, str], ...] = (("start_node", "end_node"), ("roadref_start", "roadref_end")),
           flag: str = "with_metering") -> DataFrame:
    """Directed rows from undirected links by direction code.

    Code 1 keeps the link as it is (flag true), code 2 turns it (swapped pairs, flag
    false), code 3 gives both rows, code 0 or null gives none. Built as one
    ``explode`` over a per-row array, so it is a narrow map with no shuffle.
    """
    swapped = {a: b for a, b in swaps} | {b: a for a, b in swaps}
    names = list(swapped)
    fwd = F.struct(F.lit(True).alias(flag), *[_c(c).alias(c) for c in names])
    turn = F.struct(F.lit(False).alias(flag), *[_c(swapped[c]).alias(c) for c in names])
    d = _c(direction)
    arr = F.filter(F.array(fwd, turn),
                   lambda s: F.when(s[flag], d.isin(1, 3)).otherwise(d.isin(2, 3)))
    keep = [c for c in edges.columns if c not in names]
    out = edges.select(*[_c(c) for c in keep], F.explode(arr).alias("__d"))
    return out.select(*[_c(c) for c in keep], F.col(f"__d.`{flag}`").alias(flag),
                      *[F.col(f"__d.`{c}`").alias(c) for c in names])


def directed(links: DataFrame) -> DataFrame:
    """Directed links with from/to node and road reference names."""
    d = orient(distinct_links(links))
    return (d.withColumnRenamed("start_node", "from_node").withColumnRenamed("end_node", "to_node")
            .withColumnRenamed("roadref_start", "roadref_from").withColumnRenamed("roadref_end", "roadref_to"))


def edge_costs(df: DataFrame, geometry: str = "geometry", speed: str = "max_speed",
               ferry_speeds: tuple[int, ...] = (5, 10, 15), norm_speed: int = 10,
               min_speed: float | None = None) -> DataFrame:
    """Length in km, ferry-aware travel minutes per ferry speed, and costs normalised by their maxima.

    A link is a ferry when its speed is null or 0; it then travels at each of
    ``ferry_speeds``. ``min_speed`` optionally raises all speeds to a floor.
    """
    ferry = _c(speed).isNull() | (_c(speed) == 0)
    df = df.withColumn("length_km", G.multiline_length(_c(geometry)) / F.lit(1000.0))
    for k in ferry_speeds:
        sp = F.when(ferry, F.lit(float(k))).otherwise(_c(speed))
        if min_speed is not None:
            sp = F.greatest(sp, F.lit(float(min_speed)))
        df = df.withColumn(f"minutes_{k}", F.try_divide(_c("length_km"), sp) * F.lit(60.0))
    # the two maxima are one small aggregation job; they enter the plan as constants
    m = df.agg(F.max("length_km").alias("ml"), F.max(f"minutes_{norm_speed}").alias("mt")).first()
    return (df.withColumn("length_norm", F.try_divide(_c("length_km"), F.lit(m["ml"]).cast("double")))
            .withColumn("time_norm", F.try_divide(_c(f"minutes_{norm_speed}"), F.lit(m["mt"]).cast("double"))))


def top_code_covariates(df: DataFrame) -> DataFrame:
    """lanes: above 6 become 6; road class: 6-9 become 5, then 4 or above become 3 on E and R roads."""
    rc = F.when(_c("road_class").between(6, 9), F.lit(5)).otherwise(_c("road_class"))
    rc = F.when(_c("road_category").isin("E", "R") & (rc >= 4), F.lit(3)).otherwise(rc)
    return df.withColumn("lanes", V.top_code(_c("min_lanes"), 6)).withColumn("road_class", rc.cast("int"))


def road_numbers(df: DataFrame) -> DataFrame:
    """Road number and short code of the start and end road references."""
    ns, ne = X.road_number(_c("roadref_start")), X.road_number(_c("roadref_end"))
    return (df.withColumn("number_start", ns).withColumn("number_end", ne)
            .withColumn("short_start", X.road_short(_c("number_start")))
            .withColumn("short_end", X.road_short(_c("number_end")))
            .withColumn("changes", ~_c("number_start").eqNullSafe(_c("number_end"))))


def merge_parts(multiline: Column) -> Column:
    """Chain the parts of a multiline: a part whose first point equals the last point of
    the line built so far is appended without repeating that point; otherwise a new line
    starts. Parts never reorder or reverse."""
    lines = G.drop_zm(multiline)
    empty = F.array().cast("array<array<struct<x:double,y:double>>>")

    def step(acc, part):
        last_line = F.element_at(acc, -1)
        joins = (F.size(acc) > 0) & (F.size(part) > 0) & (F.size(last_line) > 0) & (
            F.element_at(last_line, -1) == F.element_at(part, 1))
        merged = F.concat(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))),
                          F.array(F.concat(last_line, F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))))))
        return F.when(joins, merged).otherwise(F.concat(acc, F.array(part)))

    return F.aggregate(lines, empty, step)


# ---- queries -----------------------------------------------------------------------------

def directed_links(spark: SparkSession, root: str) -> DataFrame:
    """Undirected links turned into directed links by their direction code."""
    t = Tables(spark, root)
    return directed(t.road_links).select("link_id", "with_metering", "from_node", "to_node", "roadref_from",
                                         "roadref_to", "direction")


def direction_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Links per direction code and the directed rows each code yields."""
    links = distinct_links(Tables(spark, root).road_links)
    per = F.when(_c("direction").isin(1, 2), 1).when(_c("direction") == 3, 2).otherwise(0)
    return links.groupBy("direction").agg(F.count(F.lit(1)).alias("links"), F.sum(per).cast("long").alias("directed"))


def directed_link_numbering(spark: SparkSession, root: str) -> DataFrame:
    """Dense 1-based text number of every directed link, ordered by link id then direction."""
    d = directed(Tables(spark, root).road_links).select("link_id", "with_metering")
    n = O.dense_index(d, [F.col("link_id"), F.col("with_metering").desc()], out="__no")
    return n.select("link_id", "with_metering", _c("__no").cast("string").alias("link_no"))


def link_travel_costs(spark: SparkSession, root: str) -> DataFrame:
    """Length, ferry-aware travel minutes, normalised costs and top-coded lanes and class per directed link."""
    d = directed(Tables(spark, root).road_links)
    c = top_code_covariates(edge_costs(d))
    return c.select("link_id", "with_metering", "length_km", "minutes_5", "minutes_10", "minutes_15",
                    "length_norm", "time_norm", "lanes", "road_class")


def node_index_reset(spark: SparkSession, root: str) -> DataFrame:
    """Dense node numbers 1..n over the used nodes, with from/to index per link."""
    links = distinct_links(Tables(spark, root).road_links).select("link_id", "start_node", "end_node")
    res, _ = O.reset_ids(links)
    return res.select("link_id", "from_index", "to_index")


def nodes_of(nodes: DataFrame, edges: DataFrame, start: str = "start_node", end: str = "end_node",
             key: str = "node_id") -> DataFrame:
    """Nodes touched by an edge subset with the number of edges touching each (self-loop once)."""
    ends = (edges.select(_c("link_id"), _c(start).alias(key))
            .union(edges.select(_c("link_id"), _c(end).alias(key)))
            .where(_c(key).isNotNull()).distinct())
    used = ends.groupBy(key).agg(F.count(F.lit(1)).alias("links"))
    return used.join(nodes, key, "left")


def link_nodes_subset(spark: SparkSession, root: str) -> DataFrame:
    """Nodes touched by the links that remain after the removal list, with their point."""
    t = Tables(spark, root)
    kept, _ = R.remove_listed(distinct_links(t.road_links), t.removed_links)
    nodes = t.road_nodes.select("node_id", "geometry").dropDuplicates(["node_id"])
    res = nodes_of(nodes, kept)
    return res.select("node_id", F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"),
                      F.col("geometry.z").alias("z"), F.col("links").cast("long"))


def duplicate_link_ids(spark: SparkSession, root: str) -> DataFrame:
    """Link ids occurring more than once, and whether their copies agree."""
    res = A.duplicates(Tables(spark, root).road_links, ["link_id"])
    return res.select("link_id", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"), "same")


def removal_table(links: DataFrame, removed: DataFrame) -> DataFrame:
    """Every distinct link with its removal flag and reason, plus listed ids that match no link."""
    lst = (removed.where(_c("link_id").isNotNull()).groupBy("link_id")
           .agg(F.min("reason").alias("reason")))
    ids = links.select("link_id")
    on_links = (ids.join(lst, "link_id", "left")
                .select("link_id", _c("reason").isNotNull().alias("removed"), "reason",
                        F.lit(False).alias("unmatched")))
    extra = (lst.join(ids, "link_id", "left_anti")
             .select("link_id", F.lit(None).cast("boolean").alias("removed"), "reason",
                     F.lit(True).alias("unmatched")))
    return on_links.unionByName(extra)


def removal_list_apply(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drop listed links; write the kept links and the count of listed ids that matched nothing."""
    t = Tables(spark, root)
    links = distinct_links(t.road_links)
    table = removal_table(links, t.removed_links)
    kept = links.join(table.where(~_c("removed")).select("link_id"), "link_id", "left_semi")
    path = output_path(spark, "removal", out)
    files.write_layer(kept, path, "kept_links")
    files.write_layer(unmatched_removals(table), path, "unmatched_removals")
    return table


def unmatched_removals(table: DataFrame) -> DataFrame:
    """Count of removal ids that matched no link, as one row."""
    return table.agg(F.count_if(_c("unmatched")).alias("unmatched_ids"))


def dangling_endpoints(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links whose start or end node is null or absent from the node table."""
    ids = nodes.select(_c("node_id")).distinct()
    s = ids.select(_c("node_id").alias("start_node"), F.lit(True).alias("__s"))
    e = ids.select(_c("node_id").alias("end_node"), F.lit(True).alias("__e"))
    j = links.join(s, "start_node", "left").join(e, "end_node", "left")
    return (j.withColumn("missing_start", _c("__s").isNull()).withColumn("missing_end", _c("__e").isNull())
            .where(_c("missing_start") | _c("missing_end")).drop("__s", "__e"))


def dangling_link_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Links whose start or end node is missing from the node table."""
    t = Tables(spark, root)
    links = distinct_links(t.road_links).select("link_id", "start_node", "end_node")
    return dangling_endpoints(links, t.road_nodes).select("link_id", "start_node", "end_node",
                                                          "missing_start", "missing_end")


def road_number_extract(spark: SparkSession, root: str) -> DataFrame:
    """Road numbers and short codes of each link's start and end road references."""
    links = distinct_links(Tables(spark, root).road_links)
    return road_numbers(links).select("link_id", "number_start", "short_start", "number_end", "short_end", "changes")


def link_planar_length(spark: SparkSession, root: str) -> DataFrame:
    """Planar length of each link geometry against its stated length."""
    links = distinct_links(Tables(spark, root).road_links)
    return links.select("link_id", G.multiline_length(_c("geometry")).alias("planar_m"),
                        _c("length_m").alias("stated_m")).withColumn(
        "ratio", F.try_divide(_c("planar_m"), F.nullif(_c("stated_m"), F.lit(0.0))))


def explode_line_parts(spark: SparkSession, root: str) -> DataFrame:
    """One row per part of each link geometry, with its point count and end points."""
    links = distinct_links(Tables(spark, root).road_links)
    p = links.select("link_id", F.posexplode("geometry").alias("part", "pts"))
    return p.select("link_id", _c("part").cast("int"), F.size("pts").cast("int").alias("points"),
                    F.element_at("pts", 1)["x"].alias("x_start"), F.element_at("pts", 1)["y"].alias("y_start"),
                    F.element_at("pts", -1)["x"].alias("x_end"), F.element_at("pts", -1)["y"].alias("y_end"))


def merge_multiline_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parts of each link geometry chained end to start into single lines."""
    links = distinct_links(Tables(spark, root).road_links)
    m = links.select("link_id", F.posexplode(merge_parts(_c("geometry"))).alias("line_no", "line"))
    return m.select("link_id", _c("line_no").cast("int"), F.size("line").cast("int").alias("points"), "line")


def reproject_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link point converted from UTM zone 33N to longitude and latitude."""
    links = distinct_links(Tables(spark, root).road_links)
    parts = links.select("link_id", F.posexplode("geometry").alias("part", "pts"))
    pts = parts.select("link_id", "part", F.posexplode("pts").alias("seq", "p"))
    ll = G.utm_to_lonlat(F.col("p.x"), F.col("p.y"))
    return pts.select("link_id", _c("part").cast("int"), _c("seq").cast("int"),
                      ll["lon"].alias("lon"), ll["lat"].alias("lat"))


# ---- reference SQL (DuckDB dialect, views named after the input tables) -------------------
# Each constant states a query's result independently of the Spark code; tests compare them.

DISTINCT_LINKS_CTE = "links AS (SELECT DISTINCT * FROM road_links)"

DIRECTED_LINKS_CTE = DISTINCT_LINKS_CTE + """,
directed AS (
  SELECT link_id, true AS with_metering, start_node AS from_node, end_node AS to_node,
         roadref_start AS roadref_from, roadref_end AS roadref_to, direction
  FROM links WHERE direction IN (1, 3)
  UNION ALL
  SELECT link_id, false, end_node, start_node, roadref_end, roadref_start, direction
  FROM links WHERE direction IN (2, 3))"""

DIRECTED_LINKS_SQL = f"WITH {DIRECTED_LINKS_CTE} SELECT * FROM directed"

DIRECTION_FREQUENCIES_SQL = f"""WITH {DISTINCT_LINKS_CTE}
SELECT direction, count(*) AS links,
       CAST(sum(CASE WHEN direction IN (1, 2) THEN 1 WHEN direction = 3 THEN 2 ELSE 0 END) AS BIGINT) AS directed
FROM links GROUP BY direction"""

DIRECTED_LINK_NUMBERING_SQL = f"""WITH {DIRECTED_LINKS_CTE}
SELECT link_id, with_metering,
       CAST(row_number() OVER (ORDER BY link_id COLLATE "C", with_metering DESC) AS VARCHAR) AS link_no
FROM directed"""

NODE_INDEX_RESET_SQL = f"""WITH {DISTINCT_LINKS_CTE},
used AS (SELECT start_node AS n FROM links WHERE start_node IS NOT NULL
         UNION SELECT end_node FROM links WHERE end_node IS NOT NULL),
idx AS (SELECT n, row_number() OVER (ORDER BY n) AS i FROM used)
SELECT l.link_id, CAST(a.i AS BIGINT) AS from_index, CAST(b.i AS BIGINT) AS to_index
FROM links l LEFT JOIN idx a ON l.start_node = a.n LEFT JOIN idx b ON l.end_node = b.n"""

LINK_NODES_SUBSET_SQL = f"""WITH {DISTINCT_LINKS_CTE},
kept AS (SELECT * FROM links WHERE link_id NOT IN (SELECT link_id FROM removed_links WHERE link_id IS NOT NULL)),
ends AS (SELECT DISTINCT link_id, start_node AS node_id FROM kept UNION SELECT link_id, end_node FROM kept),
used AS (SELECT node_id, count(*) AS links FROM ends WHERE node_id IS NOT NULL GROUP BY node_id),
nodes AS (SELECT DISTINCT node_id, geometry FROM road_nodes)
SELECT u.node_id, n.geometry.x AS x, n.geometry.y AS y, n.geometry.z AS z, u.links
FROM used u LEFT JOIN nodes n USING (node_id)"""

DUPLICATE_LINK_IDS_SQL = """WITH g AS (SELECT link_id, count(*) AS rows FROM road_links GROUP BY link_id HAVING count(*) > 1),
d AS (SELECT link_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM road_links) GROUP BY link_id)
SELECT g.link_id, g.rows, d.distinct_rows, d.distinct_rows = 1 AS same FROM g JOIN d USING (link_id)"""

REMOVAL_LIST_APPLY_SQL = f"""WITH {DISTINCT_LINKS_CTE},
lst AS (SELECT link_id, min(reason) AS reason FROM removed_links WHERE link_id IS NOT NULL GROUP BY link_id)
SELECT l.link_id, lst.reason IS NOT NULL AS removed, lst.reason, false AS unmatched
FROM links l LEFT JOIN lst USING (link_id)
UNION ALL
SELECT link_id, CAST(NULL AS BOOLEAN), reason, true FROM lst WHERE link_id NOT IN (SELECT link_id FROM links)"""

DANGLING_LINK_ENDPOINTS_SQL = f"""WITH {DISTINCT_LINKS_CTE},
x AS (SELECT link_id, start_node, end_node,
        start_node IS NULL OR start_node NOT IN (SELECT node_id FROM road_nodes WHERE node_id IS NOT NULL) AS missing_start,
        end_node IS NULL OR end_node NOT IN (SELECT node_id FROM road_nodes WHERE node_id IS NOT NULL) AS missing_end
      FROM links)
SELECT * FROM x WHERE missing_start OR missing_end"""

ROAD_NUMBER_EXTRACT_SQL = f"""WITH {DISTINCT_LINKS_CTE},
n AS (SELECT link_id, nullif(regexp_extract(roadref_start, '\\p{{Lu}}V\\p{{Nd}}*'), '') AS number_start,
             nullif(regexp_extract(roadref_end, '\\p{{Lu}}V\\p{{Nd}}*'), '') AS number_end FROM links)
SELECT link_id, number_start, regexp_replace(number_start, '^([^V]*)V', '\\1') AS short_start,
       number_end, regexp_replace(number_end, '^([^V]*)V', '\\1') AS short_end,
       number_start IS DISTINCT FROM number_end AS changes
FROM n"""

PLANAR_LENGTH_EXPR = """list_sum(list_transform(geometry, lambda part: coalesce(list_sum(list_transform(
    range(1, len(part)), lambda i: sqrt((part[i + 1].x - part[i].x) ** 2 + (part[i + 1].y - part[i].y) ** 2))), 0.0)))"""

LINK_PLANAR_LENGTH_SQL = f"""WITH {DISTINCT_LINKS_CTE}
SELECT link_id, {PLANAR_LENGTH_EXPR} AS planar_m, length_m AS stated_m,
       {PLANAR_LENGTH_EXPR} / nullif(length_m, 0) AS ratio
FROM links"""

LINK_TRAVEL_COSTS_SQL = f"""WITH {DIRECTED_LINKS_CTE},
d AS (SELECT d.link_id, d.with_metering, l.max_speed, l.min_lanes, l.road_class, l.road_category,
             {PLANAR_LENGTH_EXPR.replace('geometry', 'l.geometry')} / 1000.0 AS length_km
      FROM directed d JOIN links l USING (link_id)),
m AS (SELECT *, length_km / (CASE WHEN coalesce(max_speed, 0) = 0 THEN 5 ELSE max_speed END) * 60 AS minutes_5,
             length_km / (CASE WHEN coalesce(max_speed, 0) = 0 THEN 10 ELSE max_speed END) * 60 AS minutes_10,
             length_km / (CASE WHEN coalesce(max_speed, 0) = 0 THEN 15 ELSE max_speed END) * 60 AS minutes_15,
             CASE WHEN road_class BETWEEN 6 AND 9 THEN 5 ELSE road_class END AS rc FROM d)
SELECT link_id, with_metering, length_km, minutes_5, minutes_10, minutes_15,
       length_km / max(length_km) OVER () AS length_norm, minutes_10 / max(minutes_10) OVER () AS time_norm,
       CASE WHEN min_lanes > 6 THEN 6 ELSE min_lanes END AS lanes,
       CAST(CASE WHEN road_category IN ('E', 'R') AND rc >= 4 THEN 3 ELSE rc END AS INTEGER) AS road_class
FROM m"""

EXPLODE_LINE_PARTS_SQL = f"""WITH {DISTINCT_LINKS_CTE},
p AS (SELECT link_id, unnest(range(0, len(geometry))) AS part, geometry FROM links WHERE len(geometry) > 0)
SELECT link_id, CAST(part AS INTEGER) AS part, CAST(len(geometry[part + 1]) AS INTEGER) AS points,
       geometry[part + 1][1].x AS x_start, geometry[part + 1][1].y AS y_start,
       geometry[part + 1][-1].x AS x_end, geometry[part + 1][-1].y AS y_end
FROM p"""
