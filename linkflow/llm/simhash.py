"""SimHash fingerprints, and groups of texts whose fingerprints differ in few bits.

Candidates come from covering locality-sensitive hashing. Each bit position gets a non-zero
vector of radius + 1 bits, and for each such vector v there is a table whose mask has the
positions with an odd product with v. Up to ``radius`` differing positions never span all
vectors, so some v is orthogonal to all of them: in that table the two fingerprints agree under
the mask. No pair within the radius is missed, whatever the data.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.llm.text import utf8
from linkflow.operators.graph import connected_components
from linkflow.session import Scratch

BITS = 64
_HASHED = 1 << 16


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The 64-bit SimHash of a text over its shingles of words, as a long.

    Letters A to Z are lower-cased and words end at ASCII white space. Repeated shingles count
    each time. Shorter texts are one shingle; texts without words, nulls too, have fingerprint 0.
    """

    def compute(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        out = np.zeros(len(texts), np.uint64)
        for i in range(len(texts)):
            words = data[offsets[i]:offsets[i + 1]].tobytes().lower().split()
            if not words:
                continue
            line = b" ".join(words)
            starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
            ends = starts[min(shingle, len(words)):] - 1
            ones = np.zeros(BITS, np.int64)
            for at in range(0, len(ends), _HASHED):
                pairs = zip(starts[at:at + _HASHED].tolist(), ends[at:at + _HASHED].tolist())
                hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in pairs], "<u8")
                ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
            out[i] = np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0]
        return pa.array(out.view(np.int64))

    return F.arrow_udf(compute, "long")(text)


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over bit positions such that any ``radius`` positions miss one mask altogether."""
    vectors = range(1, 1 << (radius + 1))
    return [sum(1 << p for i, p in enumerate(positions) if ((i % len(vectors) + 1) & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links(radius: int):
    """For an array of fingerprints, each one that reaches others by steps within the radius,
    followed by the smallest it reaches."""

    def one(values: np.ndarray) -> np.ndarray:
        rest, pairs = np.unique(values), []
        while len(rest) > 1:
            root, rest, edge = rest[0], rest[1:], rest[:1]
            while len(edge) and len(rest):
                near = np.zeros(len(rest), bool)
                for at in range(0, len(edge), 64):
                    near |= (np.bitwise_count(edge[at:at + 64, None] ^ rest[None, :]) <= radius).any(0)
                edge, rest = rest[near], rest[~near]
                pairs.append(np.stack((edge, np.full_like(edge, root))))
        return np.concatenate(pairs, 1) if pairs else np.zeros((2, 0), np.uint64)

    def link(groups: pa.Array) -> pa.Array:
        # numpy counts the bits of a negative number's absolute value, so the numbers must be unsigned
        values, offsets = groups.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), np.append(0, np.cumsum(groups.value_lengths().to_numpy(zero_copy_only=False)))
        found = [one(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        ends = np.append(0, np.cumsum([x.shape[1] for x in found])).astype(np.int32)
        a, b = np.concatenate([np.zeros((2, 0), np.uint64), *found], 1).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["a", "b"]))

    return F.arrow_udf(link, "array<struct<a: long, b: long>>")


def fingerprint_links(fingerprints: DataFrame, radius: int = 3, most: int = 4096) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column fingerprint) that join the same
    fingerprints into groups as all pairs within ``radius`` bits do.

    Fingerprints that agree under a table's mask are compared with each other. Where more than
    ``most`` agree, the bits outside the mask are covered by tables of their own; then so few bits
    are left that no set of distinct fingerprints can be larger than some ten thousand.
    """
    masks = covering_masks(list(range(BITS)), radius)
    finer = [[_signed(m | x) for x in covering_masks([p for p in range(BITS) if not m >> p & 1], radius)] for m in masks]
    under = lambda masks, first: F.explode(F.transform(masks, lambda m, i: F.struct((first + i).alias("of"), F.col("fingerprint").bitwiseAND(m).alias("bits"))))
    table = fingerprints.select("fingerprint").distinct().select("fingerprint", under(F.lit([_signed(m) for m in masks]).cast("array<long>"), F.lit(0)).alias("key"))
    counts = table.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = table.join(counts, "key")
    again = under(F.get(F.lit(finer).cast("array<array<long>>"), F.col("key.of")), (F.col("key.of") + 1) * len(masks))
    groups = (shared.where(F.col("n") <= most).select("fingerprint", "key")
              .unionByName(shared.where(F.col("n") > most).select("fingerprint", again.alias("key")))
              .groupBy("key").agg(F.collect_list("fingerprint").alias("group")).where(F.size("group") > 1))
    return groups.select(F.inline(_links(radius)("group"))).distinct()


def group_near_copies(rows: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``component`` to ``rows`` (a written table with a column fingerprint): the same number
    for all fingerprints that are linked, directly or through others, by ``radius`` or fewer bits."""
    scratch = Scratch(rows.sparkSession, "simhash")
    links = scratch.write(fingerprint_links(rows, radius), "links")
    if links.isEmpty():
        return rows.withColumn("component", F.col("fingerprint"))
    parts = connected_components(None, links, "a", "b", "fingerprint").withColumnRenamed("component_id", "component")
    return rows.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
