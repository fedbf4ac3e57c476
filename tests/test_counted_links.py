"""The map layer of counted links, traffic changes and contracted links: against reference SQL, and
chains of links without direction on made-up rows."""

import pytest

from linkflow.plans import counters
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_map_layer(spark, request, tmp_path, which):
    root = request.getfixturevalue(which)
    layer = counters.counted_links_map_layer(spark, root, str(tmp_path / "layers"))
    assert_same(layer.drop("geometry"), root, counters.COUNTED_LINKS_MAP_LAYER_SQL)
    x, y = layer.selectExpr("geometry[0][0].x", "geometry[0][0].y").first()
    assert 0 < x < 4e6 and 7e6 < y < 13e6


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_traffic_change(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(counters.traffic_change_by_county(spark, root), root, counters.TRAFFIC_CHANGE_BY_COUNTY_SQL)


def test_projection_sums_its_series_once(spark):
    from pyspark.sql import functions as F

    from linkflow.functions import geometry as G

    df = spark.createDataFrame([(500_000.0, 6_651_411.19)], "x double, y double").select(G.utm_to_lonlat(F.col("x"), F.col("y")).alias("p"))
    plan = df._jdf.queryExecution().analyzed().toString()
    assert plan.lower().count("asin(") == 1
    lon, lat = df.first()["p"]
    assert abs(lon - 15) < 1e-9 and abs(lat - 60) < 1e-6
