"""Finding benchmark items in a corpus by binary search in suffix arrays of the documents.

The documents of a batch form a shard with a suffix array over its words. Every suffix of the
benchmark is searched in every shard, which gives its longest verbatim match and where it lies.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.llm.text import BLOCK, BY_PUNCTUATION, run_hashes, utf8, word_runs


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all words but 0, in the order of the text from there on, compared over at
    least ``depth`` words; 0 ends a text. Built by prefix doubling: each round sorts only the
    positions whose order is still open."""
    rank = np.append(words.astype(np.int64), 0)
    order = np.flatnonzero(words)
    order = order[np.argsort(words[order], kind="stable")]
    key = rank[order]
    new = np.append(True, key[1:] != key[:-1])[:len(order)]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0)) + 1
    known = 1
    while known < depth:
        same = np.append(~new[1:], False)[:len(order)]
        at = np.flatnonzero(same | ~new)  # in a group of equal prefixes
        if not len(at):
            break
        rows = order[at]
        first, then = rank[rows], rank[np.minimum(rows + known, len(words))]
        by = np.lexsort((then, first))
        rows, first, then = rows[by], first[by], then[by]
        order[at] = rows
        new[at] = np.append(True, (first[1:] != first[:-1]) | (then[1:] != then[:-1]))
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0)) + 1
        known *= 2
    return order


class Benchmark:
    """Words of benchmark items as numbers from 1 in the order of their hashes, 0 after each item,
    and the items' distinct windows."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int):
        data, offsets = utf8(texts)
        starts, ends, first = word_runs(data, offsets, BY_PUNCTUATION[0])
        self.window, self.ids = window, np.array(ids, object)
        self.vocabulary, numbers = np.unique(run_hashes(data, starts, ends, BY_PUNCTUATION[1]), return_inverse=True)
        lengths = np.diff(first)
        item = np.repeat(np.arange(len(ids)), lengths)
        self.words = np.zeros(len(starts) + len(ids) + 1, np.int64)
        at = np.arange(len(starts)) + item
        self.words[at] = numbers + 1
        self.longest = int(lengths.max(initial=0))
        # a window starts at each word that has enough words after it, or at the first of a short item
        size = np.minimum(lengths, window)[item]
        full = at + size <= (first[1:] + np.arange(len(ids)))[item]
        self.starts, self.sizes, self.items = at[full], size[full], item[full]
        # the same window in several items is searched once
        rows = np.where(np.arange(window) < self.sizes[:, None], self.words[np.minimum(self.starts[:, None] + np.arange(window), len(self.words) - 1)], 0)
        _, one, self.same = np.unique(rows, axis=0, return_index=True, return_inverse=True) if len(rows) else (None, np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.starts, self.sizes = self.starts[one], self.sizes[one]
        by = np.argsort(self.same, kind="stable")
        self.items = self.items[by]
        self.item_offsets = np.searchsorted(self.same[by], np.arange(len(one) + 1))

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words by hash; a word that no item has is 0 and ends a match as a text's end does."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _bound(words: np.ndarray, order: np.ndarray, queries: np.ndarray, upper: bool) -> tuple[np.ndarray, np.ndarray]:
    """By binary search, how many suffixes in ``order`` come before each query (rows of words,
    filled up with -1); with ``upper`` also those that start with it. Second, the longest match with
    a suffix met on the way, which is the longest of all."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order))
    longest = np.zeros(len(queries), np.int64)
    steps = np.arange(queries.shape[1])
    filler = queries < 0
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        there = words[np.minimum(order[middle][:, None] + steps, len(words) - 1)]
        query = queries[open_]
        differs = (there != query) | filler[open_]
        at = np.where(differs.any(1), differs.argmax(1), queries.shape[1])
        longest[open_] = np.maximum(longest[open_], at)
        last = np.minimum(at, queries.shape[1] - 1)
        row = np.arange(len(open_))
        ended = (at == queries.shape[1]) | filler[open_][row, last]
        before = np.where(ended, upper, there[row, last] < query[row, last])
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    return low, longest


def search(shard: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest verbatim match in a shard's words of every benchmark suffix that starts a window, and
    each place of a whole window: (window, position) in no order."""
    order = suffix_array(shard, benchmark.longest)
    longest = np.zeros(len(benchmark.starts), np.int64)
    found, places = [], []
    for at in range(0, len(longest), 4096):
        starts, sizes = benchmark.starts[at:at + 4096], benchmark.sizes[at:at + 4096]
        span = np.arange(benchmark.longest)
        suffix = benchmark.words[np.minimum(starts[:, None] + span, len(benchmark.words) - 1)]
        suffix = np.where(np.maximum.accumulate(suffix == 0, 1), -1, suffix)
        _, longest[at:at + 4096] = _bound(shard, order, suffix, False)
        hit = np.flatnonzero(longest[at:at + 4096] >= sizes)
        window = np.where(np.arange(benchmark.window) < sizes[hit][:, None], suffix[hit][:, :benchmark.window] if suffix.shape[1] >= benchmark.window else np.pad(suffix[hit], ((0, 0), (0, benchmark.window - suffix.shape[1])), constant_values=-1), -1)
        low, _ = _bound(shard, order, window, False)
        high, _ = _bound(shard, order, window, True)
        n = high - low
        found.append(np.repeat(hit + at, n))
        places.append(order[np.repeat(low - np.append(0, np.cumsum(n)[:-1])[:len(n)], n) + np.arange(n.sum())])
    none = np.zeros(0, np.int64)
    return longest, np.concatenate([none, *found]), np.concatenate([none, *places])


_RESULT = "struct<n_words: bigint, longest: bigint, spans: array<bigint>, items: array<string>>"


def _match(benchmark, before: bool):
    """Search a batch's texts; with ``before``, add to what other benchmark items have found."""

    def match(texts: pa.Array, *found: pa.Array) -> pa.Array:
        b = benchmark.value
        data, offsets = utf8(texts)
        earlier = found[0].to_pylist() if before else [None] * len(texts)
        out = []
        lo = 0
        while lo < len(texts):  # a shard: neighbours of bounded size, at least one
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + 8 * BLOCK, "right")) - 1)
            part = offsets[lo:hi + 1] - offsets[lo]
            piece = data[offsets[lo]:offsets[hi]]
            starts, ends, first = word_runs(piece, part, BY_PUNCTUATION[0])
            doc = np.repeat(np.arange(hi - lo), np.diff(first))
            shard = np.zeros(len(starts) + hi - lo, np.int64)
            shard[np.arange(len(starts)) + doc] = b.numbered(run_hashes(piece, starts, ends, BY_PUNCTUATION[1]))
            longest, windows, places = search(shard, b)
            head = first + np.arange(hi - lo + 1)
            of = np.searchsorted(head, places, "right") - 1
            by = np.lexsort((places, of))
            windows, places, of = windows[by], places[by], of[by]
            cut = np.searchsorted(of, np.arange(hi - lo + 1))
            for i in range(hi - lo):
                w, p = windows[cut[i]:cut[i + 1]], places[cut[i]:cut[i + 1]] - head[i]
                old = earlier[lo + i] or {"longest": 0, "spans": [], "items": []}
                if not len(w):
                    out.append({"n_words": int(first[i + 1] - first[i]), **{k: old[k] for k in ("longest", "spans", "items")}})
                    continue
                a, e = np.append(p, old["spans"][::2]), np.append(p + b.sizes[w], old["spans"][1::2])
                order = np.argsort(a, kind="stable")
                a, e = a[order].astype(np.int64), np.maximum.accumulate(e[order]).astype(np.int64)
                new = np.append(True, a[1:] > e[:-1])
                spans = np.stack((a[new], e[np.append(new[1:], True)]), 1).ravel().tolist()
                w = np.unique(w)
                items = np.unique(np.concatenate([b.items[b.item_offsets[x]:b.item_offsets[x + 1]] for x in w]))
                out.append({"n_words": int(first[i + 1] - first[i]), "longest": max(int(longest[w].max()), old["longest"]), "spans": spans,
                            "items": old["items"] + [x for x in b.ids[items] if x is not None]})
            lo = hi
        kind = pa.struct([("n_words", pa.int64()), ("longest", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
        return pa.array(out, kind)

    return match


def _parts(benchmark: DataFrame, item_id: str, item_text: str, window: int, size: int):
    """The benchmark in broadcast parts of about ``size`` bytes of text."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // size))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        texts = rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string())
        yield benchmark.sparkSession.sparkContext.broadcast(Benchmark(rows["id"].to_pylist(), texts, window))


def match_benchmark(docs: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str, out: str = "found",
                    window: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """Add a struct ``out`` to ``docs``: n_words; longest, the longest verbatim match of those that
    reach a window, in words; spans, the covered ranges of words (start, end, start, ...); and items,
    the ids of the benchmark items found.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, with A to Z
    lower-cased. A benchmark of more than ``block_bytes`` takes more passes over the documents, so
    that what is broadcast stays bounded. A match has ``window`` words in a row from an item, or all words of a shorter item.
    Null texts have no words, and null items or those without words match nothing.
    """
    for i, shared in enumerate(_parts(benchmark, item_id, item_text, window, block_bytes)):
        match = F.arrow_udf(_match(shared, i > 0), _RESULT)
        docs = docs.withColumn(out, match(F.col(text), F.col(out)) if i else match(F.col(text)))
    return docs
