"""The link register: loading it from its source files, and comparing two of its deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from linkflow.sources import files
from linkflow.sources.tables import SCHEMAS


def _fields(*names: str) -> T.StructType:
    return T.StructType([SCHEMAS["road_links"][name] for name in names])


LINK_PROPERTIES = _fields("link_id", "start_node", "end_node", "length_m")
FACTS = _fields("link_id", "direction", "max_speed", "min_lanes", "road_category", "is_ferry")


def import_register(spark: SparkSession, links: str, facts: str, documents: str) -> DataFrame:
    """One typed row for each directed link document, with the facts of its link.

    ``links`` are GeoJSON features, ``facts`` semicolon-separated text with decimal commas, and
    ``documents`` newline-delimited JSON. A document belongs to the link that its id names before
    ``-WITH`` or ``-AGAINST``. Repeated rows in any file add none."""
    lines = files.read_geojson(spark, links, LINK_PROPERTIES, "MultiLineString").dropDuplicates(["link_id"])
    points = F.aggregate("geometry", F.lit(0).cast("long"), lambda n, part: n + F.coalesce(F.size(part), F.lit(0)))
    lines = lines.select("link_id", "start_node", "end_node", "length_m", F.log(1 + F.col("length_m") / 1000).alias("log_length_km"), points.alias("points"))
    known = files.read_csv_locale(spark, facts, FACTS).dropDuplicates(["link_id"])
    first = lambda name: F.get(f"fields.{name}", F.lit(0))
    docs = (files.read_ndjson(spark, documents, SCHEMAS["link_docs"]).dropDuplicates(["doc_id"])
            .select("doc_id", F.regexp_replace("doc_id", r"-(WITH|AGAINST)\z", "").alias("link_id"),
                    first("with_metering").alias("with_metering"), first("primary_trp").alias("trp_id")))
    return (docs.join(lines, "link_id", "left").join(known, "link_id", "left")
            .select("doc_id", "link_id", "with_metering", "trp_id", "start_node", "end_node", "length_m", "log_length_km", "direction", "max_speed",
                    "min_lanes", "road_category", "is_ferry", "points"))


def compare_deliveries(old: DataFrame, new: DataFrame) -> DataFrame:
    """The links that differ between two deliveries: (old_id, new_id, status, changed).

    A link is ``changed`` if another column than link_id differs. Of the ids that only one delivery has, an
    old and a new one are ``renamed`` if they alone share their nodes and geometry; the others are
    ``gone`` or ``new``. ``changed`` names the columns that differ, in order."""
    columns = sorted(set(old.columns) - {"link_id"})
    row = lambda df, name: df.dropDuplicates(["link_id"]).select("link_id", F.struct("link_id", *columns).alias(name))
    both = row(old, "old").join(row(new, "new"), "link_id", "full")
    place = Window.partitionBy(*[F.coalesce(f"old.{c}", f"new.{c}") for c in ("start_node", "end_node", "geometry")])
    lone = (both.where("old is null or new is null")
            .withColumn("renamed", (F.count("old").over(place) == 1) & (F.count("new").over(place) == 1))
            .withColumn("other", F.first("new", ignorenulls=True).over(place)))
    # a renamed link is one row, that of its old id
    lone = (lone.where(~F.col("renamed") | F.col("old").isNotNull())
            .withColumn("new", F.when(F.col("renamed"), F.col("other")).otherwise(F.col("new"))).drop("other"))
    differ: list[Column] = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    changed = F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), F.array_compact(F.array(*differ)))
    status = (F.when(F.col("renamed"), "renamed").when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed"))
    return (both.where("old is not null and new is not null").withColumn("renamed", F.lit(False)).unionByName(lone)
            .select(F.col("old.link_id").alias("old_id"), F.col("new.link_id").alias("new_id"), status.alias("status"), changed.alias("changed"))
            .where("status <> 'changed' or size(changed) > 0"))


def update_register(old: DataFrame, new: DataFrame, removed: DataFrame, out: str) -> DataFrame:
    """Compare two deliveries and tell which old links are ``listed`` for removal. The removal list is
    written to ``out`` with the new ids of renamed links."""
    spark = old.sparkSession
    found = files.read_snapshot(spark, files.write_layer(compare_deliveries(old, new), out, "differences"))
    renamed = found.where("status = 'renamed'").select(F.col("old_id").alias("link_id"), "new_id")
    files.write_layer(removed.join(renamed, "link_id", "left").withColumn("link_id", F.coalesce("new_id", "link_id")).select(*removed.columns), out, "removed_links")
    listed = removed.select(F.col("link_id").alias("old_id"), F.lit(True).alias("listed")).distinct()
    return found.join(listed, "old_id", "left").withColumn("listed", F.coalesce("listed", F.lit(False))).select("old_id", "new_id", "status", "changed", "listed")
