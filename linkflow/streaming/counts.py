"""Yearly count rows arriving as files, appended to the counts-by-direction snapshot.

Count rows (the ``counter_aadt`` layout) land as Parquet files in a folder; a row can be
published years after its year and the same row can land more than once. The stream
drops exact repeats, matches every row to its
counter's headings (a join with the static heading table, so no stream state is kept for
it) and appends (trp_id, with_metering, year, adt, se_mean, published_at) to a Parquet
sink. The checkpoint folder lives under the cluster's shared checkpoint folder, so a
restarted query resumes where it stopped and the file sink stays exactly-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkflow.plans.counters import headings
from linkflow.session import checkpoint_root
from linkflow.sources.tables import SCHEMAS



def count_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """A streaming table over the count files in ``landing`` (declared schema, no inference)."""
    r = spark.readStream.schema(SCHEMAS["counter_aadt"])
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(landing)


def directional_counts(stream: DataFrame, directions: DataFrame, watermark: str | None = None) -> DataFrame:
    """Exact repeats dropped, then rows matched to the headings on exact text.

    Without ``watermark`` every distinct row seen is kept in the state store, so a repeat
    is dropped however late it lands and no late row is ever lost; the state holds one
    entry per distinct count row (use the RocksDB state store on a cluster). With a
    watermark on ``published_at`` the state is bounded, but rows published longer than
    the watermark before the newest row are dropped as late.
    """
    # only the declared columns: folder-name partition columns of the landing area are not data
    rows = stream.select(*SCHEMAS["counter_aadt"].fieldNames())
    if watermark:
        dedup = rows.withWatermark("published_at", watermark).dropDuplicatesWithinWatermark()
    else:
        dedup = rows.dropDuplicates()
    return (dedup.join(headings(directions), ["trp_id", "heading"])
            .select("trp_id", "with_metering", "year", "adt", "se_mean", "published_at"))


def start_ingest(spark: SparkSession, landing: str, directions: DataFrame, sink: str,
                 checkpoint: str | None = None, available_now: bool = True,
                 watermark: str | None = None) -> StreamingQuery:
    """Start the ingestion query; ``available_now`` processes what has landed and stops."""
    ckpt = checkpoint or f"{checkpoint_root(spark)}/linkflow-stream-{uuid.uuid4().hex[:12]}"
    w = (directional_counts(count_stream(spark, landing), directions, watermark).writeStream
         .format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", ckpt))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
