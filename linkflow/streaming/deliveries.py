"""Yearly counts kept current while new, late and repeated deliveries arrive.

The stream keeps the best row of each counter, heading and year in its state and appends every change to a table
of versions, so no row is ever too late. The newest version of a key is its current count. If a batch is
repeated after a failure it appends the same versions again, which changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.plans.network import output_path
from linkflow.sources import files
from linkflow.streaming.counts import count_stream

KEY = ["trp_id", "heading", "year"]
LEAST_ADT, LEAST_COVERAGE = 25, 50


def newest_counts(deliveries: DataFrame) -> DataFrame:
    """The latest published row of each key, and how many deliveries it came in. Works on streams too."""
    newest = F.max(F.struct("published_at", "adt", "coverage_pct")).alias("newest")
    times = F.size(F.collect_set("published_at")).cast("long").alias("deliveries")
    return deliveries.groupBy(*KEY).agg(newest, times).select(*KEY, "newest.adt", "newest.coverage_pct", "newest.published_at", "deliveries")


def count_status(errors: Sequence[tuple[str, int]] = ()) -> Column:
    """Whether a count is usable, or why not. ``errors`` lists counters known to have counted too few vehicles: a
    count below the limit beside the counter is an error."""
    adt, known = F.col("adt"), F.lit(False)
    for trp_id, limit in errors:
        known = known | ((F.col("trp_id") == trp_id) & (adt < limit))
    return (F.when(adt.isNull() | (adt == 0), "missing").when(known, "known error").when(adt <= LEAST_ADT, "too low")
            .when(F.col("coverage_pct") <= LEAST_COVERAGE, "poor coverage").otherwise("usable"))


def take_in(spark: SparkSession, landing: str, out: str, max_files: int | None = None) -> DataFrame:
    """Take in what has landed since the last call with the same ``out``; returns all current counts."""
    versions = f"{out.rstrip('/')}/versions"

    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(versions)

    query = (newest_counts(count_stream(spark, landing, max_files)).writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", f"{out.rstrip('/')}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    table = spark.read.parquet(versions)
    values = [c for c in table.columns if c not in (*KEY, "batch")]
    return table.groupBy(*KEY).agg(F.max_by(F.struct(*values), "batch").alias("now")).select(*KEY, "now.*")


def count_deliveries_stream(spark: SparkSession, root: str, errors: Sequence[tuple[str, int]] = (), out: str | None = None) -> DataFrame:
    """Current yearly counts from the stream of deliveries, each with its status.

    Writes usable and unusable counts to separate tables in a new folder below ``out``. With the same ``out``, a
    later call goes on where the last one stopped."""
    out = output_path(spark, "deliveries", out)
    landing = root.rstrip("/") + "/{counter_aadt}.parquet"  # as a pattern, since a stream reads a single file only through one
    counts = take_in(spark, landing, out).withColumn("status", count_status(errors))
    path = f"{out}/tables-{uuid.uuid4().hex[:12]}"
    usable = F.col("status") == "usable"
    files.write_bundle({"usable": counts.where(usable), "unusable": counts.where(~usable)}, path)
    return files.read_layer(spark, path, "usable").unionByName(files.read_layer(spark, path, "unusable"))


# ---- reference SQL (DuckDB dialect, views named after the input tables) -------------------

COUNT_DELIVERIES_SQL = """
SELECT trp_id, heading, year, adt, coverage_pct, published_at, deliveries,
       CASE WHEN coalesce(adt, 0) = 0 THEN 'missing' WHEN adt <= 25 THEN 'too low'
            WHEN coverage_pct <= 50 THEN 'poor coverage' ELSE 'usable' END AS status
FROM (
  SELECT trp_id, heading, year,
         first(adt ORDER BY published_at DESC NULLS LAST, adt DESC NULLS LAST, coverage_pct DESC NULLS LAST) AS adt,
         first(coverage_pct ORDER BY published_at DESC NULLS LAST, adt DESC NULLS LAST, coverage_pct DESC NULLS LAST) AS coverage_pct,
         max(published_at) AS published_at, count(DISTINCT published_at) AS deliveries
  FROM counter_aadt GROUP BY ALL)"""
