"""A quality classifier: logistic regression over hashed word n-grams, trained by following the
regularised leader (FTRL-proximal)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.llm.text import BLOCK, run_hashes, utf8, word_runs

#: Words, and runs of other characters than white space, each a token; case matters.
_CLASSES = np.full(256, 2, np.uint8)
_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
_CLASSES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_AS_IS = np.arange(256, dtype=np.uint8)


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of 1 and 2 tokens of each text, end to end, and where each text's
    start (one more for the end). Every text has the feature 0, which stands for the intercept. A token
    that follows itself makes the same pair whatever it is."""
    data, offsets = utf8(texts)
    out, lengths = [], np.zeros(len(texts), np.int64)
    lo = 0
    while lo < len(texts):
        hi = min(len(texts), max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + 8 * BLOCK, "right")) - 1))
        piece, part = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        starts, ends, first = word_runs(piece, part, _CLASSES)
        h = run_hashes(piece, starts, ends, _AS_IS)
        doc = np.repeat(np.arange(hi - lo), np.diff(first))
        pair = np.where(h[1:] == h[:-1], np.uint64(1), h[1:] * np.uint64(3) + h[:-1]) * np.uint64(0x9E3779B97F4A7C15)
        grams = np.concatenate((h, pair[doc[1:] == doc[:-1]])) >> np.uint64(64 - bits)
        of = np.concatenate((doc, doc[1:][doc[1:] == doc[:-1]]))
        keys = np.unique(np.concatenate((np.arange(hi - lo) << bits, (of << bits) | grams.astype(np.int64))))
        out.append(keys & ((1 << bits) - 1))
        lengths[lo:hi] = np.bincount(keys >> bits, minlength=hi - lo)
        lo = hi
    return np.concatenate([np.zeros(0, np.int64), *out]), np.append(0, np.cumsum(lengths))


class Leader:
    """The state of FTRL-proximal: for each weight the sum of adjusted gradients and of squared ones."""

    def __init__(self, size: int, alpha: float = 5.0, beta: float = 1.0, l1: float = 0.001, l2: float = 0.001):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, label: int, weight: float = 1.0) -> None:
        w, x = self.weights(at), len(at) ** -0.5
        g = (1 / (1 + np.exp(-np.clip(w.sum() * x, -30, 30))) - label) * x * weight
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def train(samples: DataFrame, text: str, label: str, max_rows: int = 20_000, bits: int = 18, rounds: int = 3, shards: int = 6) -> np.ndarray:
    """Weights of the hashed n-grams, learned from a sample of about ``max_rows`` rows with a label
    (0 or 1), chosen by hash (all of them if there are fewer); null texts are empty.

    In each round every shard of the sample goes on from the shared state, one row after another, and
    the shards' states are averaged. A state has a fixed size, whatever the data.
    """
    spark = samples.sparkSession
    rows = samples.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    of = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n = sum(of.values())
    weight = {y: (max(of.values()) / of[y]) ** 0.5 for y in of}  # the rarer label counts more
    if n > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(max_rows / n * (1 << 30)))
    rows = rows.repartition(shards, F.xxhash64("text")).sortWithinPartitions(F.xxhash64("text", F.lit(1))).coalesce(shards)  # as many states reach the driver
    state = Leader(1 << bits)
    for _ in range(rounds if n else 0):
        shared = spark.sparkContext.broadcast((state.z, state.n))

        def follow(batches, shared=shared):
            own, seen = Leader(1 << bits), 0
            own.z, own.n = (x.copy() for x in shared.value)
            for batch in batches:
                grams, starts = features(batch.column(0), bits)
                for i, y in enumerate(batch.column(1).to_pylist()):
                    own.learn(grams[starts[i]:starts[i + 1]], y, weight[y])
                seen += len(batch)
            if seen:
                yield pa.record_batch([pa.array([own.z.tobytes()]), pa.array([own.n.tobytes()])], ["z", "n"])

        states = rows.mapInArrow(follow, "z binary, n binary").collect()
        state.z, state.n = (np.mean([np.frombuffer(s[i]) for s in states], 0) for i in (0, 1))
    return state.weights().astype(np.float32)


def score(docs: DataFrame, text: str, weights: np.ndarray) -> Column:
    """A column expression over ``docs``: the probability of label 1. The weights are broadcast; null
    and empty texts get what the intercept says."""
    shared, bits = docs.sparkSession.sparkContext.broadcast(weights), len(weights).bit_length() - 1

    def predict(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        grams, starts = features(texts, bits)
        sums = np.add.reduceat(shared.value[grams].astype(np.float64), starts[:-1])
        return pa.array(1 / (1 + np.exp(-np.clip(sums * np.diff(starts) ** -0.5, -30, 30))))

    return F.arrow_udf(predict, "double")(F.col(text))
