"""Removing long strings that occur more than once anywhere in a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.llm.text import BYTE_VALUES, DOWN, UP, mix, powers, utf8
from linkflow.session import Scratch

_HEAD = 40  # bytes whose hash decides which place of a string is sampled


def string_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function (starts, ends) that hashes strings of ``data`` by the sums up to their ends."""
    up, down = powers(UP, len(data) + 1), powers(DOWN, len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * up[:-1], dtype=np.uint64))
    return lambda a, b: mix((sums[b] - sums[a]) * down[a])


def runs(data: np.ndarray, length: int, most: int = 255) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The strings of ``length`` bytes in a text, in runs of neighbours with the same sample.

    A string's sample is the least hash of the heads in it. Equal strings have equal samples. Returns of
    each run its first string's place, its number of strings, their sample, and the hash of all bytes
    from the first string's start to the last one's end.
    """
    n = len(data) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    of = string_hashes(data)
    heads = len(data) - _HEAD + 1
    head = least = of(np.arange(heads), np.arange(heads) + _HEAD)
    width, have = length - _HEAD + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:len(least) - step], least[step:])
        have += step
    new = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    size = np.diff(np.append(new, n))
    # a run that goes on after its sample has it again, and may hold a string twice: it becomes two runs
    again = np.flatnonzero((head[:n - 1] == least[:-1]) & (least[1:] == least[:-1]))
    parts = -(-size // most)
    at = np.searchsorted(new, again, "right") - 1
    parts[at] = np.maximum(parts[at], 2)
    if parts.max() > 1:
        step = np.where(size > most, most, -(-size // 2))
        new = np.repeat(new, parts) + np.repeat(step, parts) * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        size = np.diff(np.append(new, n))
    return new, size, least[new], of(new, new + size + length - 1)


def _runs_of(length: int):
    def sample(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        found = [runs(data[a:b], length) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        at, n, least, whole = (np.concatenate([x[i] for x in found] or [np.zeros(0)]) for i in range(4))
        ends = np.append(0, np.cumsum([len(x[0]) for x in found])).astype(np.int32)
        fields = [pa.array(at.astype(np.int32)), pa.array(n.astype(np.int16)), pa.array(least.astype(np.uint64).view(np.int64)), pa.array(whole.astype(np.uint64).view(np.int64))]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["at", "n", "sample", "whole"]))

    return F.arrow_udf(sample, "array<struct<at: int, n: smallint, sample: long, whole: long>>")


def _cut(length: int):
    """The bytes of runs, each as long as its strings together."""

    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        return pa.array([[{**r, "bytes": data[a + r["at"]:a + r["at"] + r["n"] + length - 1].tobytes()} for r in row]
                         for a, row in zip(offsets[:-1], places.to_pylist(), strict=True)],
                        pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int16()), ("sample", pa.int64()), ("whole", pa.int64()), ("times", pa.int64()), ("bytes", pa.binary())])))

    return F.arrow_udf(cut, "array<struct<at: int, n: smallint, sample: long, whole: long, times: long, bytes: binary>>")


def _ranges(flags: np.ndarray) -> list[dict]:
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return [{"first": int(a), "end": int(b)} for a, b in edge.reshape(-1, 2)]


_PARTLY = "sample long, whole long, ranges array<struct<first: int, end: int>>"


def _sort_buckets(length: int, held: int = 2 << 20):
    """Of each run in a sorted part, which of its strings also start elsewhere in the same bucket.
    Buckets (runs of one sample) are sorted a few at a time, as many as fit in ``held`` bytes."""

    def repeated(rows: list[dict]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8)
        n = np.array([r["n"] for r in rows])
        start = np.append(0, np.cumsum(n + length - 1))
        first = np.append(0, np.cumsum(n))
        at = np.arange(first[-1]) + np.repeat(start[:-1] - first[:-1], n)
        _, same, times = np.unique(string_hashes(data)(at, at + length), return_inverse=True, return_counts=True)
        more = times[same] > 1
        once = [i for i, r in enumerate(rows) if r["times"] == 1]
        kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
        return pa.record_batch([pa.array([rows[i]["sample"] for i in once], pa.int64()), pa.array([rows[i]["whole"] for i in once], pa.int64()),
                                pa.array([_ranges(more[first[i]:first[i + 1]]) for i in once], kind)], ["sample", "whole", "ranges"])

    def sort(batches):
        rows, size = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                if size > held and r["sample"] != rows[-1]["sample"]:
                    yield repeated(rows)
                    rows, size = [], 0
                rows.append(r)
                size += len(r["bytes"])
        if rows:
            yield repeated(rows)

    return sort


def _string_hashes(length: int):
    def hashes(strings: pa.Array) -> pa.Array:
        out = []
        for s in strings.to_pylist():
            data = np.frombuffer(s, np.uint8)
            at = np.arange(len(data) - length + 1)
            out.append(string_hashes(data)(at, at + length).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return F.arrow_udf(hashes, "array<long>")


def repeated_spans(docs: DataFrame, doc_id: str, text: str, length: int = 200, bucket: int = 20_000) -> DataFrame:
    """Bytes of ``docs`` that are covered by a string of ``length`` bytes which starts at two or more
    places of the corpus: (id, mark, spans), where mark is the text's hash and spans are ranges
    (start, end) that may overlap. Documents without such bytes are left out.

    Like a difference cover of suffixes, a sample of the places is compared first, chosen such that two
    equal strings always have it at the same distance. Here the strings' contents choose it, which takes
    about one place in eighty. Strings of one sample are a bucket. Where all runs in a bucket are
    equal, nothing is left to sort. Of others, one copy of each distinct run is compared bucket by bucket.
    Buckets of over ``bucket`` distinct runs are split by their strings' hashes, over all tasks.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    # equal texts under equal ids have equal results, so they may share a key
    keyed = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
    each = keyed.select("id", "mark", F.inline(_runs_of(length)("text")))
    shared = scratch.write(each.groupBy("sample").agg(F.count(F.lit(1)).alias("times"), (F.min("whole") != F.max("whole")).alias("mixed"))
                           .where("times > 1").select("sample", "mixed"), "samples")
    found = scratch.write(each.join(shared, "sample"), "runs")
    mixed = (found.where("mixed").groupBy("sample", "whole")
             .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(F.col("id").isNull(), "id", "mark", "at", "n")).alias("one")))
    places = (mixed.groupBy("one.id", "one.mark").agg(F.collect_list(F.struct("one.at", "one.n", "sample", "whole", "times")).alias("places"))
              .withColumnRenamed("id", "of").withColumnRenamed("mark", "by"))
    strings = scratch.write(keyed.join(places, keyed["id"].eqNullSafe(places["of"]) & (keyed["mark"] == places["by"]))
                            .select(F.inline(_cut(length)("text", "places"))).dropDuplicates(["sample", "whole"]), "strings")
    large = strings.groupBy("sample").agg(F.count(F.lit(1)).alias("runs")).where(F.col("runs") > bucket).select("sample")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partly = (strings.join(large, "sample", "left_anti").repartition(parts, "sample").sortWithinPartitions("sample")
              .mapInArrow(_sort_buckets(length), _PARTLY))
    single = strings.join(large, "sample").select("sample", "whole", "times", F.posexplode(_string_hashes(length)("bytes")).alias("i", "string"))
    again = single.groupBy("sample", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    split = (single.where("times = 1").join(again, ["sample", "string"]).groupBy("sample", "whole")
             .agg(F.transform(F.collect_list("i"), lambda i: F.struct(i.alias("first"), (i + 1).alias("end"))).alias("ranges")))
    whole = mixed.where("times > 1").select("sample", "whole", F.lit(None).cast("array<struct<first: int, end: int>>").alias("ranges"))
    ranges = scratch.write(partly.unionByName(split).where(F.size("ranges") > 0).unionByName(whole), "ranges")
    span = lambda first, end: F.struct((F.col("at") + first).alias("start"), (F.col("at") + end + (length - 1)).alias("end"))
    all_ = F.array(span(F.lit(0), F.col("n").cast("int")))
    spans = (found.where("not mixed").select("id", "mark", all_.alias("spans"))
             .unionByName(found.where("mixed").join(ranges, ["sample", "whole"])
                          .select("id", "mark", F.coalesce(F.transform("ranges", lambda r: span(r["first"], r["end"])), all_).alias("spans"))))
    return spans.groupBy("id", "mark").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    out = []
    for a, b, row in zip(offsets[:-1], offsets[1:], spans.to_pylist(), strict=True):
        depth = np.zeros(b - a + 1, np.int32)
        for s in row or ():
            depth[s["start"]] += 1
            depth[s["end"]] -= 1
        gone = np.cumsum(depth)[:-1] > 0
        out.append({"n_bytes": int(b - a), "n_removed": int(gone.sum()), "n_spans": len(_ranges(gone)), "kept": data[a:b][~gone].tobytes()})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, doc_id: str, text: str, length: int = 200) -> DataFrame:
    """What is left of each text without the bytes in ``repeated_spans``: (id, n_bytes, n_removed,
    n_spans, kept), one row for each row of ``docs``.

    Texts are UTF-8 bytes, and a cut may fall within a character, so kept is binary. n_spans counts the
    removed runs. Null texts are empty.
    """
    spans = repeated_spans(docs, doc_id, text, length).withColumnsRenamed({"id": "of", "mark": "by"})
    keyed = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
    joined = keyed.join(spans, keyed["id"].eqNullSafe(spans["of"]) & (keyed["mark"] == spans["by"]), "left")
    return joined.select("id", F.arrow_udf(_remove, "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")("text", "spans").alias("left")).select("id", "left.*")
