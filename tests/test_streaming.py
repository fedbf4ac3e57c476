"""The count-file stream gives the same directional rows as the batch join, across several
files, repeated rows and a restart from the checkpoint."""

import os
import tempfile
from collections import Counter

from linkflow.plans.counters import counts_by_direction
from linkflow.sources.tables import Tables
from linkflow.streaming.counts import start_ingest
from tests.compare import canon


def test_stream_matches_batch(spark, odd):
    t = Tables(spark, odd)
    work = tempfile.mkdtemp(prefix="linkflow-stream-test-")
    landing, sink, ckpt = (os.path.join(work, n) for n in ("landing", "sink", "ckpt"))
    aadt = t.counter_aadt
    first, second = aadt.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(os.path.join(landing, "batch=1"))
    start_ingest(spark, landing, t.counter_directions, sink, ckpt).awaitTermination(120)
    second.write.parquet(os.path.join(landing, "batch=2"))
    start_ingest(spark, landing, t.counter_directions, sink, ckpt).awaitTermination(120)
    got = Counter(canon(r) for r in spark.read.parquet(sink).drop("published_at").collect())
    want = Counter(canon(r) for r in counts_by_direction(aadt, t.counter_directions)
                  .select("trp_id", "with_metering", "year", "adt", "se_mean").collect())
    assert got == want
