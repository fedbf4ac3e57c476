"""Exact nearest neighbours in the plane, at any distance, by joins on a pyramid of grid cells.

Each cell of a level holds up to 16 cells of the next. A search starts with the top cell and goes
down one level at a time. At each level it keeps only cells whose bounding box is no further away
than the nearest point known so far, so the rows of a search stay few however far its
neighbour lies and however many targets there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkflow.session import Scratch


def _to_box(x: Column, y: Column) -> Column:
    dx = F.greatest(F.col("x_min") - x, x - F.col("x_max"), F.lit(0.0))
    dy = F.greatest(F.col("y_min") - y, y - F.col("y_max"), F.lit(0.0))
    return F.hypot(dx, dy)


def nearest(points: DataFrame, ids: Sequence[str], targets: DataFrame, target_id: str, x: str = "x", y: str = "y",
            per_cell: int = 8, elsewhere: bool = False) -> DataFrame:
    """The nearest of ``targets`` for each of ``points``: (ids, target_id, gap).

    Of targets at the same distance the smallest id counts. Points without coordinates, and all
    points when no target has any, are absent. With ``elsewhere``, targets at the point's own place don't
    count. The lowest level has about ``per_cell`` targets in a cell.
    """
    scratch = Scratch(points.sparkSession, "nearest")
    placed = lambda df: df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    # targets at the same place are one
    spots = scratch.write(placed(targets).groupBy(F.col(x).alias("tx"), F.col(y).alias("ty")).agg(F.min(target_id).alias(target_id)), "targets")
    n, left, right, bottom, top = spots.agg(F.count(F.lit(1)), F.min("tx"), F.max("tx"), F.min("ty"), F.max("ty")).first()
    levels = max(1, math.ceil(math.log(max(n, 1) / per_cell, 16))) if n > per_cell else 1
    side = max((right or 0) - (left or 0), (top or 0) - (bottom or 0), 1e-9) * (1 + 1e-9)

    def cell(level: int) -> list[Column]:
        at = lambda v, low: F.least(F.floor((F.col(v) - F.lit(low or 0.0)) / F.lit(side) * 4**level), F.lit(4**level - 1)).cast("long")
        return [at("tx", left).alias("cx"), at("ty", bottom).alias("cy")]

    lowest = scratch.write(spots.select(*cell(levels), "tx", "ty").groupBy("cx", "cy").agg(
        F.min("tx").alias("x_min"), F.max("tx").alias("x_max"), F.min("ty").alias("y_min"), F.max("ty").alias("y_max"),
        F.min(F.struct("tx", "ty")).alias("one"), F.max(F.struct("tx", "ty")).alias("other")), "cells")
    search = (placed(points).select(*ids, F.col(x).alias("px"), F.col(y).alias("py"))
              .withColumns({"cx": F.lit(0).cast("long"), "cy": F.lit(0).cast("long")}))
    known = Window.partitionBy(*ids)

    def to(tx: str, ty: str) -> Column:
        gap = F.hypot(F.col(tx) - F.col("px"), F.col(ty) - F.col("py"))
        return F.when((F.col(tx) != F.col("px")) | (F.col(ty) != F.col("py")), gap) if elsewhere else gap

    for level in range(1, levels + 1):
        up = 4 ** (levels - level)
        cells = lowest.groupBy(F.expr(f"cx div {up}").alias("cx"), F.expr(f"cy div {up}").alias("cy")).agg(
            F.min("x_min").alias("x_min"), F.max("x_max").alias("x_max"), F.min("y_min").alias("y_min"), F.max("y_max").alias("y_max"),
            F.min("one").alias("one"), F.max("other").alias("other"))
        cells = cells.select(F.expr("cx div 4").alias("up_x"), F.expr("cy div 4").alias("up_y"), F.struct("cx", "cy").alias("down"),
                             "x_min", "x_max", "y_min", "y_max", "one", "other")
        if level <= 4:  # 65,536 cells at most
            cells = F.broadcast(cells)
        met = search.join(cells, (F.col("cx") == F.col("up_x")) & (F.col("cy") == F.col("up_y")))
        met = (met.withColumn("away", _to_box(F.col("px"), F.col("py")))
               .withColumn("best", F.min(F.least(to("one.tx", "one.ty"), to("other.tx", "other.ty"))).over(known)))
        search = met.where(F.col("away") <= F.col("best") * (1 + 1e-12)).select(*ids, "px", "py", "down.cx", "down.cy")
    met = search.join(spots.select("*", *cell(levels)), ["cx", "cy"]).withColumn("gap", to("tx", "ty")).where("gap is not null")
    found = met.groupBy(*ids).agg(F.min(F.struct("gap", F.col(target_id).alias("id"))).alias("found"))
    return found.select(*ids, F.col("found.id").alias(target_id), F.col("found.gap").alias("gap"))
