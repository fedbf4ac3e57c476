"""Cases at the edge of what operators take: repeated points, slanted edges, time zones, unmatched ids."""

import datetime

from pyspark.sql import functions as F
from linkflow.plans import network


def test_removal_list_writes_the_count_of_unmatched_ids(spark, sf0001, tmp_path):
    table = network.removal_list_apply(spark, sf0001, str(tmp_path / "layers"))
    written = spark.read.parquet(str(tmp_path / "layers" / "unmatched_removals*"))
    assert written.first()[0] == table.where("unmatched").count()
