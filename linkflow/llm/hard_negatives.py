"""Hard negatives for training embeddings: vectors of other labels that score almost as high as a
positive.

Scores are inner products of integer vectors, so they are exact. Every vector has stored angles to
a few reference directions. By the triangle inequality for angles, two vectors' own angle lies
between the difference and the sum of their angles to a reference. Its cosine times both norms
bounds their score. Vectors lie in blocks of similar angles, and a query scores only blocks whose
bounds overlap the scores it looks for.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkflow.session import Scratch

_BLOCK = 512
_QUERIES = 1024
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
_STREAM = "part int, query boolean, id bigint, label bigint, vector array<bigint>, norm double, angles array<double>, low array<bigint>, high array<bigint>"


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _angles(vectors: pa.Array, references: np.ndarray) -> pa.Array:
    v = _matrix(vectors, np.float64)
    norm = np.sqrt((v * v).sum(1))
    cosine = v @ references.T / np.maximum(norm, 1e-300)[:, None]
    angles = np.arccos(np.clip(cosine, -1, 1))
    return pa.StructArray.from_arrays([pa.array(norm), pa.array(list(angles), pa.list_(pa.float64()))], ["norm", "angles"])


class _Vectors:
    """One part of the vectors, in blocks of one label and of similar angles."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: table.column(name).combine_chunks()
        ids, labels, norms = (column(c).to_numpy(zero_copy_only=False) for c in ("id", "label", "norm"))
        vectors, angles = _matrix(column("vector"), np.int64), _matrix(column("angles"), np.float64)
        nearest = angles.argmin(1)
        order = np.lexsort((ids, angles[np.arange(len(ids)), nearest], nearest, labels))
        self.blocks = []
        heads = np.append(np.flatnonzero(np.append(True, np.diff(labels[order]) != 0)), len(order))
        for first, end in zip(heads[:-1], heads[1:]):
            for at in range(first, end, _BLOCK):
                rows = order[at:min(at + _BLOCK, end)]
                rows = rows[np.argsort(ids[rows], kind="stable")]
                self.blocks.append((labels[rows[0]], ids[rows], vectors[rows], angles[rows].min(0), angles[rows].max(0), norms[rows].min(), norms[rows].max()))


def _bounds(norm: np.ndarray, angles: np.ndarray, least: np.ndarray, most: np.ndarray, short: float, long: float) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that queries can have with a block, widened to be safe from rounding."""
    near = np.maximum(np.maximum(least - angles, angles - most).max(1), 0) - 1e-6
    far = np.minimum(angles + most, 2 * np.pi - angles - least).min(1) + 1e-6
    top, bottom = np.cos(np.maximum(near, 0)), np.cos(np.minimum(far, np.pi))
    slack = 1 + 1e-9 * norm * long
    return norm * np.where(bottom < 0, long, short) * bottom - slack, norm * np.where(top > 0, long, short) * top + slack


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row and their ids; of equal scores the smaller ids."""
    order = np.argsort(ids, 1, kind="stable")
    order = np.take_along_axis(order, np.argsort(-np.take_along_axis(scores, order, 1), 1, kind="stable"), 1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(index: _Vectors, batch: pa.RecordBatch, k: int, same: bool) -> pa.RecordBatch:
    """For each query and each of its windows of scores, the k highest scores in the window."""
    ids, labels, norms = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label", "norm"))
    vectors, angles = _matrix(batch.column("vector"), np.int64), _matrix(batch.column("angles"), np.float64)
    low, high = (_matrix(batch.column(c), np.int64) for c in ("low", "high"))
    scores = np.repeat(low[:, :, None] - 1, k, 2)  # below the window: none yet
    found = np.full(scores.shape, np.iinfo(np.int64).max)
    for label, block_ids, block, least, most, short, long in index.blocks:
        bottom, top = _bounds(norms, angles, least, most, short, long)
        wanted = (labels == label) if same else (labels != label)
        rows = np.flatnonzero(wanted & ((top[:, None] >= np.maximum(scores[:, :, -1], low)) & (bottom[:, None] <= high)).any(1))
        if not len(rows):
            continue
        # sums below 2**53 are exact in floating point, where products are much faster
        exact = np.float64 if norms[rows].max() * long < 2.0**52 else np.int64
        all_scores = (vectors[rows].astype(exact) @ block.T.astype(exact)).astype(np.int64)
        for w in range(low.shape[1]):
            hit = (all_scores >= np.maximum(scores[rows, w, -1], low[rows, w])[:, None]) & (all_scores <= high[rows, w, None])
            if same:
                hit &= block_ids != ids[rows, None]
            some = np.flatnonzero(hit.any(1))
            if len(some):
                at, below = rows[some], low[rows[some], w, None] - 1
                new = np.where(hit[some], all_scores[some], below), np.where(hit[some], block_ids, np.iinfo(np.int64).max)
                scores[at, w], found[at, w] = _best(np.append(scores[at, w], new[0], 1), np.append(found[at, w], new[1], 1), k)
    i, w, at = np.nonzero(found != np.iinfo(np.int64).max)
    return pa.record_batch([pa.array(ids[i]), pa.array(w.astype(np.int32)), pa.array(found[i, w, at]), pa.array(scores[i, w, at])], ["query_id", "window", "id", "score"])


def _runner(k: int, same: bool):
    """Each part's vectors come first and are held; its queries pass by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part, index = [], None, None
        for batch in batches:
            keys = batch.column("part").to_numpy(zero_copy_only=False) * 2 + batch.column("query").to_numpy(zero_copy_only=False)
            heads = np.append(np.flatnonzero(np.append(True, np.diff(keys) != 0)), len(keys))
            for a, b in zip(heads[:-1].tolist(), heads[1:].tolist()):
                rows = batch.slice(a, b - a)
                if keys[a] // 2 != part:
                    held, part, index = [], keys[a] // 2, None
                if keys[a] % 2 == 0:
                    held.append(rows)
                    continue
                if index is None and held:
                    index, held = _Vectors(held), []
                if index:
                    for at in range(0, len(rows), _QUERIES):
                        yield _search(index, rows.slice(at, _QUERIES), k, same)

    return run


def nearest(index: DataFrame, queries: DataFrame, k: int, same: bool) -> DataFrame:
    """The ``k`` highest scores of each query with ``index`` (part, id, label, vector, norm, angles), in
    each of its windows: score (query_id, window, id, score, rank).

    ``queries`` has the columns of ``index`` and two arrays, low and high, that bound the scores of each
    window. Only vectors of the ``same`` label count, the query itself excepted, or only those of
    other labels. Every part of the index meets every query.
    """
    parts = index.agg(F.max("part")).first()[0]
    if parts is None:
        parts = 0
    none = F.lit(None).cast("array<bigint>")
    stream = (index.select("part", F.lit(False).alias("query"), "id", "label", "vector", "norm", "angles", none.alias("low"), none.alias("high"))
              .union(queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts))).alias("part"), F.lit(True), "id", "label", "vector", "norm", "angles", "low", "high")))
    found = (stream.repartition(parts + 1, "part").sortWithinPartitions("part", "query")
             .mapInArrow(_runner(k, same), "query_id bigint, window int, id bigint, score bigint"))
    best = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         references: int = 16, per_part: int = 200_000) -> DataFrame:
    """Hard negatives for the vectors that ``anchors``, a condition on the column id, holds for.

    ``vectors`` has id, label and vector (an array of whole numbers); scores must fit a long. An
    anchor's positives are the ``positives`` highest scores of its label. For each, the result
    has the ``negatives`` highest scores of other labels from ``low`` to ``high`` percent of the positive's:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Of equal scores,
    smaller ids come first. Rows with a null id, label, vector or component take no part, and short
    vectors count as ending in zeros. Of rows with equal ids the smallest (by label, then vector) counts.

    The index is cut into parts of about ``per_part`` vectors, which a task holds in memory.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "negatives")
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors = vectors.where(whole).select("id", "label", "vector")
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    parts = max(-(-n // per_part), min(spark.sparkContext.defaultParallelism, -(-n // _BLOCK)), 1)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = (vectors.groupBy("id").agg(F.min(F.struct("label", padded.alias("vector"))).alias("row"))
            .select("id", F.col("row.label").cast("long").alias("label"), "row.vector"))
    rows = scratch.write(rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")), "vectors")
    directions = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(references).collect()], np.float64).reshape(-1, width)
    directions = directions[np.abs(directions).sum(1) > 0]
    directions = np.concatenate((directions, np.eye(1, width)))
    directions /= np.sqrt((directions**2).sum(1))[:, None]
    angles = F.arrow_udf(lambda v: _angles(v, directions), "struct<norm: double, angles: array<double>>")
    index = scratch.write(rows.withColumn("of", angles("vector")).select("part", "id", "label", "vector", "of.*"), "index")

    queries = index.where(anchors)
    everything = queries.select("*", F.array(F.lit(_LOWEST)).alias("low"), F.array(F.lit(_HIGHEST)).alias("high"))
    near = scratch.write(nearest(index, everything, positives, same=True).where("score >= 0")
                         .select("query_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    at = lambda i, bound, other: F.coalesce(F.max(F.when(F.col("window") == i, F.expr(bound))), F.lit(other).cast("long"))
    windows = near.groupBy(F.col("query_id").alias("id")).agg(
        F.array(*[at(i, f"{low} * (positive_score div 100) + ({low} * (positive_score % 100) + 99) div 100", 1) for i in range(positives)]).alias("low"),
        F.array(*[at(i, f"{high} * (positive_score div 100) + {high} * (positive_score % 100) div 100", 0) for i in range(positives)]).alias("high"))
    found = nearest(index, queries.join(windows, "id"), negatives, same=False)
    return (found.withColumnRenamed("id", "negative_id").withColumnRenamed("score", "negative_score").join(near, ["query_id", "window"])
            .withColumnRenamed("query_id", "anchor_id").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
