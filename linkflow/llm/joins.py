"""Joins on keys of which a few may hold a large part of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(rows: DataFrame, table: DataFrame, key: str, sizes: DataFrame, most: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has each ``key`` once, so that no task gets all
    rows of a frequent key.

    ``sizes`` (key, size) tells how many rows have each key. Keys with over a ``most``-th of all rows
    are at most ``most`` in number, so they can be broadcast. Their rows are dealt out over
    several parts, and their row of ``table`` is repeated for each part. Names starting with
    ``__`` are taken.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    hot = F.broadcast(sizes.where(F.col("size") * most > total)
                      .select(key, F.ceil(F.col("size") * most / F.lit(max(total, 1))).cast("int").alias("__parts")))
    spread = F.pmod(F.xxhash64(*rows.columns), F.col("__parts")).cast("int")
    rows = rows.join(hot, key, "left").withColumn("__part", F.coalesce(spread, F.lit(0))).drop("__parts")
    parts = F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1)
    table = table.join(hot, key, "left").withColumn("__part", F.explode(parts)).drop("__parts")
    return rows.join(table, [key, "__part"]).drop("__part")
