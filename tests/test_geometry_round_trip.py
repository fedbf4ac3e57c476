"""Queries without reference SQL checked by exact properties: reprojection round trip back
to the national grid, and merged line parts keeping every point and the planar length."""

from pyspark.sql import functions as F

from linkflow.functions import geometry as G
from linkflow.plans import network as NW
from linkflow.sources.tables import Tables


def test_reprojection_round_trip(spark, sf001):
    ll = NW.reproject_links(spark, sf001)
    back = G.lonlat_to_utm(F.col("lon"), F.col("lat"))
    t = Tables(spark, sf001)
    pts = (NW.distinct_links(t.road_links).select("link_id", F.posexplode("geometry").alias("part", "pts"))
           .select("link_id", "part", F.posexplode("pts").alias("seq", "p"))
           .select("link_id", F.col("part").cast("int"), F.col("seq").cast("int"),
                   F.col("p.x").alias("x"), F.col("p.y").alias("y")))
    j = ll.join(pts, ["link_id", "part", "seq"])
    assert j.count() == pts.count() == ll.count()
    err = j.select(F.max(F.greatest(F.abs(back["x"] - F.col("x")), F.abs(back["y"] - F.col("y")))).alias("e")).first()
    assert err["e"] < 1e-3
    bounds = ll.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    assert 55 < bounds[0] and bounds[1] < 72 and -10 < bounds[2] and bounds[3] < 40


def test_merged_parts_keep_points_and_length(spark, odd):
    t = Tables(spark, odd)
    links = NW.distinct_links(t.road_links)
    merged = NW.merge_multiline_parts(spark, odd)
    parts = links.select("link_id", F.explode("geometry").alias("pts"))
    n_parts = parts.groupBy("link_id").agg(F.count(F.lit(1)).alias("n_parts"),
                                           F.sum(F.size("pts")).alias("n_pts"),
                                           F.sum(G.line_length(G.line_drop_z(F.col("pts")))).alias("len"))
    m = merged.groupBy("link_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("points").alias("m_pts"),
                                      F.sum(G.line_length(F.col("line"))).alias("m_len"))
    j = n_parts.join(m, "link_id")
    assert j.count() == n_parts.count()
    bad = j.where((F.col("n_lines") > F.col("n_parts"))
                  | (F.col("m_pts") != F.col("n_pts") - (F.col("n_parts") - F.col("n_lines")))
                  | (F.abs(F.col("m_len") - F.col("len")) > 1e-6 * (F.col("len") + 1))).count()
    assert bad == 0
