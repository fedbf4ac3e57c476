"""Language identification: multinomial naive Bayes over hashed character n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.llm.text import BLOCK, utf8

UNKNOWN = "und"
_LONGEST = 3
_FOLD: list[np.ndarray] = []


def _fold() -> np.ndarray:
    """Of every code point the lower-case letter, or a space if it's no letter; made once a process."""
    if not _FOLD:
        table = np.full(0x110000, 32, np.uint32)
        for i in range(0x110000):
            c = chr(i)
            if c.isalpha():
                low = c.lower()
                table[i] = ord(low) if len(low) == 1 else i
        _FOLD.append(table)
    return _FOLD[0]


def _grams(text: bytes, bits: int):
    """Hashed n-grams of 1 to 3 characters of a piece of text; runs of other characters than
    letters count as one space."""
    c = _fold()[np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    c = np.concatenate(([32], c, [32]))
    c = c[np.append(True, (c[1:] != 32) | (c[:-1] != 32))].astype(np.uint64)
    h = np.zeros(len(c), np.uint64)
    for n in range(1, _LONGEST + 1):
        if len(c) < n:
            return
        h = (h[:len(c) - n + 1] + c[n - 1:] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        yield ((h * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits)).astype(np.int64)


def _pieces(data: np.ndarray, a: int, b: int):
    """A text in pieces of bounded length, cut between characters."""
    while a < b:
        end = min(b, a + BLOCK)
        while a < end < b and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[a:end].tobytes()
        a = end


def train(samples: DataFrame, text: str, label: str, max_rows: int = 20_000, bits: int = 16,
          smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """Labels and their log-probability matrix (hashed n-grams by labels; the last row holds the
    labels' own log probabilities).

    Learns from a sample of about ``max_rows`` rows whose text and label aren't null, chosen by
    hash (all of them if there are fewer). The n-grams are counted in parallel; only the counts
    by label and hash, whose number is bounded, reach the driver.
    """
    rows = samples.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text")).where("label is not null and text is not null")
    n = rows.count()
    if n > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(max_rows / n * (1 << 30)))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for i, name in enumerate(batch.column(0).to_pylist()):
                into = totals.setdefault(name, np.zeros((1 << bits) + 1, np.int64))
                into[-1] += 1
                for piece in _pieces(data, offsets[i], offsets[i + 1]):
                    for g in _grams(piece, bits):
                        np.add.at(into, g, 1)
        for name, into in totals.items():
            at = np.flatnonzero(into)
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(into[at], pa.int64())], ["label", "gram", "n"])

    counts = (rows.repartition(8).mapInArrow(count, "label string, gram long, n long")
              .groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow())
    labels = sorted(pc.unique(counts["label"]).to_pylist())
    m = np.zeros(((1 << bits) + 1, len(labels)))
    column = {x: i for i, x in enumerate(labels)}
    m[counts["gram"].to_numpy(), [column[x] for x in counts["label"].to_pylist()]] = counts["n"].to_numpy()
    m[:-1] += smoothing
    return labels, np.log(m / np.concatenate((np.broadcast_to(m[:-1].sum(0), m[:-1].shape), m[-1:].sum(1, keepdims=True).repeat(len(labels), 1))))


def identify(docs: DataFrame, text: str, model: tuple[list[str], np.ndarray]) -> Column:
    """A column expression over ``docs``: the language of ``text`` and the model's probability
    of it, as a struct (lang, score).

    The matrix is broadcast; its size depends on the number of hashes and languages only. Texts
    that are null or have no letter are ``und`` with score 0, as are all if nothing was learned.
    """
    labels, matrix = model
    bits = (len(matrix) - 1).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(matrix)
    names = np.array([*labels, UNKNOWN], object)

    def predict(texts: pa.Array) -> pa.Array:
        m = shared.value
        data, offsets = utf8(texts)
        best, score = np.full(len(texts), len(labels)), np.zeros(len(texts))
        for i in range(len(texts)):
            total, letters = m[-1].copy(), False
            for piece in _pieces(data, offsets[i], offsets[i + 1]):
                for n, g in enumerate(_grams(piece, bits)):
                    letters |= n == 1 and len(g) > 1
                    # the counts of a text are sparse: only rows of its own n-grams are added up
                    total += np.ones(len(g)) @ m.take(g, 0)
            if letters and len(labels):
                best[i] = total.argmax()
                score[i] = 1 / np.exp(total - total.max()).sum()
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    return F.arrow_udf(predict, "struct<lang string, score double>")(F.col(text))
