"""The input tables of the road network, counters and counts, with declared schemas.

Every table is read with an explicit schema so that ids stay text and types never
depend on inference. ``root`` is a folder holding one ``<name>.parquet`` dataset
per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT_Z = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
                        T.StructField("z", T.DoubleType())])
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)
MULTILINE_Z = T.ArrayType(T.ArrayType(POINT_Z))
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, I, L, D, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "road_links": _s(("link_id", S), ("start_node", L), ("end_node", L), ("direction", I),
                     ("roadref_start", S), ("roadref_end", S), ("road_category", S), ("max_speed", D),
                     ("min_lanes", I), ("road_class", I), ("is_ferry", B), ("length_m", D),
                     ("geometry", MULTILINE_Z)),
    "road_nodes": _s(("node_id", L), ("node_type", S), ("geometry", POINT_Z)),
    "linear_refs": _s(("link_id", S), ("element_id", S), ("start_measure", D), ("end_measure", D)),
    "counters": _s(("trp_id", S), ("name", S), ("traffic_type", S), ("operational_status", S),
                   ("registration_frequency", S), ("valid_from", TS), ("valid_to", TS),
                   ("county_name", S), ("road_reference", S), ("element_id", S), ("position", D)),
    "counter_directions": _s(("trp_id", S), ("from_heading", S), ("to_heading", S)),
    "counter_aadt": _s(("trp_id", S), ("heading", S), ("year", I), ("adt", I), ("standard_deviation", D),
                       ("se_mean", D), ("coverage_pct", D), ("published_at", TS)),
    "curve_aadt": _s(("trp_id", S), ("year", I), ("adt", I), ("ci_upper", S), ("ci_lower", S), ("curve", S)),
    "link_docs": _s(("doc_id", S), ("fields", _s(
        ("length", T.ArrayType(D)), ("road_class_lowest", T.ArrayType(I)), ("min_lanes", T.ArrayType(I)),
        ("public_transport_only", T.ArrayType(B)), ("urban_ratio", T.ArrayType(D)),
        ("is_ferry", T.ArrayType(B)), ("county_ids", T.ArrayType(S)), ("speed_highest", T.ArrayType(I)),
        ("road_category", T.ArrayType(S)), ("start_node", T.ArrayType(S)), ("end_node", T.ArrayType(S)),
        ("tourist_road", T.ArrayType(B)), ("with_metering", T.ArrayType(B)), ("is_invalid", T.ArrayType(B)),
        ("primary_trp", T.ArrayType(S))))),
    "model_edges": _s(("model_id", S), ("with_metering", I), ("roadref_start", S), ("roadref_end", S),
                      ("municipality", S), ("aadt_min", D), ("aadt_max", D), ("aadt_mean", D), ("geometry", LINE)),
    "removed_links": _s(("link_id", S), ("reason", S)),
    "areas": _s(("area_id", I), ("kind", S), ("name", S), ("county_id", S), ("geometry", MULTIPOLYGON)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, root).road_links`` reads that table on use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
