"""Counts taken in from a stream of deliveries, whatever their order and division."""

from collections import Counter

from pyspark.sql import functions as F

from linkflow.sources.tables import Tables
from linkflow.streaming import deliveries as D
from tests.compare import assert_same, canon


def test_current_counts_match_reference_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(D.count_deliveries_stream(spark, root), root, D.COUNT_DELIVERIES_SQL)


def test_deliveries_in_parts_with_a_stop_and_repeats(spark, odd, tmp_path):
    rows = Tables(spark, odd).counter_aadt
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    late, soon = rows.randomSplit([0.5, 0.5], seed=3)
    soon.repartition(3).write.parquet(landing)
    D.take_in(spark, landing, out, max_files=2)
    late.unionByName(soon.limit(50)).repartition(2).write.mode("append").parquet(landing)
    found = D.take_in(spark, landing, out, max_files=1)
    want = Counter(canon(r) for r in D.newest_counts(rows).collect())
    assert Counter(canon(r) for r in found.collect()) == want
    # a repeated batch appends its versions again
    again = spark.read.parquet(f"{out}/versions").where("batch = 1")
    again.write.mode("append").parquet(f"{out}/versions")
    assert Counter(canon(r) for r in D.take_in(spark, landing, out).collect()) == want


def test_status_takes_the_first_that_applies(spark):
    rows = [("a", None, 10.0), ("a", 0, None), ("a", 90, 10.0), ("a", 100, 50.0), ("a", 100, None), ("b", 25, 10.0), ("b", 26, 51.0)]
    table = spark.createDataFrame(rows, "trp_id string, adt int, coverage_pct double")
    assert [r[0] for r in table.select(D.count_status([("a", 100)])).collect()] == [
        "missing", "missing", "known error", "poor coverage", "usable", "too low", "usable"]
