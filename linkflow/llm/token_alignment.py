"""Links between the tokens that two tokenizers cut the same text into.

Each tokenizer gives an incidence matrix of tokens and bytes, held as compressed sparse rows:
``starts`` bounds each row's part of ``columns``. The product of one with the transpose of the
other has an entry for every two tokens that share bytes, and how many they share. Where tokens of
both end at the same byte, the text falls into groups; the product of the two incidence matrices of
tokens and groups links all tokens of a group.
"""

import hashlib
import json
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.llm.text import blocks, utf8

_PIECE = 1 << 18
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Rows(NamedTuple):
    """A sparse matrix of ones by rows."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> "Rows":
        order = np.argsort(self.columns, kind="stable")
        row = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Rows(np.append(0, np.cumsum(np.bincount(self.columns, minlength=width))), row[order])


def product(a: Rows, b: Rows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries (row, column, value) of a @ b, where b has ``width`` columns, by Gustavson's rule:
    row i is the sum of the rows of b that row i of a names."""
    lengths = np.diff(b.starts)[a.columns]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    at = np.arange(total) + np.repeat(b.starts[a.columns] - ends + lengths, lengths)
    row = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), lengths)
    cell = row * width + b.columns[at]
    if (cell[1:] < cell[:-1]).any():
        cell.sort()
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[:total])
    return cell[first] // max(width, 1), cell[first] % max(width, 1), np.diff(np.append(first, total))


def token_bytes(ends: np.ndarray) -> Rows:
    """Tokens that lie end to end, and their bytes."""
    starts = np.append(0, ends)
    return Rows(starts, np.arange(starts[-1]))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every two tokens (a, b) of one text that share bytes, and how many; tokens are given by their ends."""
    return product(token_bytes(a_ends), token_bytes(b_ends).transposed(int(b_ends[-1]) if len(b_ends) else 0), len(b_ends))


def shared_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every two tokens (a, b) of one text that lie in the same group."""
    cuts = a_ends[_common(a_ends, b_ends)[0]]
    member = lambda ends: Rows(np.arange(len(ends) + 1), np.searchsorted(cuts, ends))
    return product(member(a_ends), member(b_ends).transposed(len(cuts)), len(b_ends))[:2]


class Tokenizer(NamedTuple):
    encode: Callable[[str], list[int]]
    bytes_of: list  # the bytes of each id

    @staticmethod
    @cache
    def load(path: str) -> "Tokenizer":
        """A byte-level BPE (.json) or a SentencePiece model (.model)."""
        return _byte_level(path) if path.endswith(".json") else _pieces(path)


def _byte_level(path: str) -> Tokenizer:
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
        raise ValueError(f"{path} is no byte-level BPE")
    # printable Latin-1 characters stand for themselves, the other bytes in turn for U+0100 and on
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    known = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        known[i] = token
    return Tokenizer(lambda text: encoding.encode_ordinary(" " + text), known)


def _pieces(path: str) -> Tokenizer:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    known = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
             for i in range(model.get_piece_size())]
    return Tokenizer(model.encode, known)


def _common(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two ascending arrays have the same values."""
    at = np.minimum(np.searchsorted(b, a), max(len(b) - 1, 0))
    i = np.flatnonzero(b[at] == a) if len(b) else np.zeros(0, np.int64)
    return i, at[i]


def _ending_together(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of overlapping tokens that end at the same byte. Long texts go in pieces that end where
    tokens of both end, as no link crosses such a place."""
    cuts = a_ends[_common(a_ends, b_ends)[0]]
    if not len(cuts):
        return cuts, cuts
    stops = np.unique(np.append(cuts[np.searchsorted(cuts, np.arange(_PIECE, cuts[-1], _PIECE))], cuts[-1]))
    found, start, i, j = [], 0, 0, 0
    for stop in stops:
        to_i, to_j = np.searchsorted(a_ends, stop, "right"), np.searchsorted(b_ends, stop, "right")
        a, b = a_ends[i:to_i] - start, b_ends[j:to_j] - start
        row, column, _ = overlaps(a, b)
        same = a[row] == b[column]
        found.append((row[same] + i, column[same] + j))
        start, i, j = stop, to_i, to_j
    return tuple(np.concatenate(part) for part in zip(*found))


def _aligned(texts: pa.Array, a_path: str, b_path: str) -> pa.Array:
    tokenizers = Tokenizer.load(a_path), Tokenizer.load(b_path)
    (a_size, a_comma, a_last), (b_size, b_comma, b_last) = (
        (np.array([len(x) for x in t.bytes_of]), *(np.array([f"{i}{mark}" for i in range(len(t.bytes_of))], object) for mark in marks))
        for t, marks in zip(tokenizers, (",|", ",;")))
    counts, pairs, digests = [], [], []
    for lo, hi in blocks(utf8(texts)[1]):
        # the texts lie end to end; as both tokenizers' tokens end with a text, no link leaves it
        tokens, lengths = ([], []), []
        for text in texts[lo:hi].to_pylist():
            found = [t.encode(text) if text else [] for t in tokenizers]
            whole = b" " + text.encode() if text else b""
            if any(b"".join([t.bytes_of[i] for i in ids]) != whole for t, ids in zip(tokenizers, found)):
                found = [[], []]
            for all_ids, ids in zip(tokens, found):
                all_ids.extend(ids)
            lengths.append([len(ids) for ids in found])
        a, b = (np.array(ids, np.int64) for ids in tokens)
        a_ends, b_ends = np.cumsum(a_size[a]), np.cumsum(b_size[b])
        i, j = _ending_together(a_ends, b_ends)
        # in the digest a group's tokens of a come first, then those of b
        line = np.empty(len(a) + len(b), object)
        a_at = np.arange(len(a)) + np.append(0, j + 1)[np.searchsorted(a_ends[i], a_ends)]
        b_at = np.arange(len(b)) + np.append(i + 1, 0)[np.searchsorted(a_ends[i], b_ends)]
        line[a_at], line[b_at] = a_comma[a], b_comma[b]
        line[a_at[i]], line[b_at[j]] = a_last[a[i]], b_last[b[j]]
        ends = np.cumsum(np.append(np.zeros((1, 2), np.int64), np.array(lengths), 0), 0)
        for start, end in zip(ends[:-1].sum(1).tolist(), ends[1:].sum(1).tolist()):
            digests.append(hashlib.sha256("".join(line[start:end].tolist())[:-1].encode()).hexdigest() if end > start else "")
        counts.append(np.append(np.array(lengths), np.diff(np.searchsorted(i, ends[:, 0]))[:, None], 1))
        pairs.append(np.stack((a[i], b[j])))
    n_a, n_b, n_groups = np.concatenate([np.zeros((0, 3), np.int64), *counts]).T
    # both ids of a link side by side, in 2 bytes each where that is enough
    half = 2 if max(len(a_size), len(b_size)) <= 1 << 16 else 4
    bounds = pa.array((np.append(0, np.cumsum(n_groups)) * 2 * half).astype(np.int32))
    linked = np.concatenate([np.zeros((2, 0), np.int64), *pairs], 1)
    data = (linked[0] << 8 * half | linked[1]).astype(f"<u{2 * half}").tobytes()
    linked = pa.Array.from_buffers(pa.binary(), len(n_groups), [None, bounds.buffers()[1], pa.py_buffer(data)])
    return pa.StructArray.from_arrays([pa.array(n_a), pa.array(n_b), pa.array(n_groups), linked, pa.array(digests, pa.string())],
                                      ["n_a", "n_b", "n_groups", "pairs", "groups"])


def align(text: Column, a_path: str, b_path: str) -> Column:
    """How a text's tokens by tokenizer a, which gets a space before the text, and by b, which adds one
    itself, go together.

    A struct: n_a and n_b tokens; n_groups; ``pairs``, the ids of every two tokens that end together
    (one pair a group, packed: see ``_unpacked``); and ``groups``, the SHA-256 of the groups' ids. A text has no tokens if it is null or
    empty, or if the bytes of either tokenizer's tokens differ from it; then all are zero or empty.
    """
    kind = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, pairs: binary, groups: string>"
    return F.arrow_udf(lambda texts: _aligned(texts, a_path, b_path), kind)(text)


def _unpacked(pairs: pa.Array, n_groups: pa.Array, rows: int = 256):
    """The links of a few texts at a time, to bound memory: their pairs of ids (a << 32 | b) end to end,
    and where each text's start (one more for the end)."""
    for at in range(0, len(pairs), rows):
        ends = np.append(0, np.cumsum(n_groups.slice(at, rows).to_numpy(zero_copy_only=False))).astype(np.int64)
        data = b"".join(pairs.slice(at, rows).to_pylist())
        half = len(data) // max(int(ends[-1]), 1) // 2 or 4
        ids = np.frombuffer(data, f"<u{2 * half}").astype(np.int64)
        yield (ids >> 8 * half) << 32 | ids & ((1 << 8 * half) - 1), ends


def _counted(batches):
    for batch in batches:
        for ids, _ in _unpacked(*batch.columns):
            pairs, n = np.unique(ids, return_counts=True)
            yield pa.record_batch([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])


def pair_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of ids linked anywhere, sorted, how many links it has, and whether that is the most of
    its b.

    Of two tokens that end together, one is the end of the other. So there are no more pairs
    than bytes in both vocabularies, whatever the size of the corpus.
    """
    counts = aligned.select("pairs", "n_groups").mapInArrow(_counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pair, n = (counts.column(c).to_numpy().astype(np.int64) for c in ("pair", "n"))
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    most = np.zeros(int((pair & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pair & 0xFFFFFFFF, n)
    return pair, n, most[pair & 0xFFFFFFFF] == n


def link_strength(aligned: DataFrame, counts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Column:
    """For a text's pairs: n_best of them are the most frequent of their b, and the sum of all their counts."""
    held = aligned.sparkSession.sparkContext.broadcast(counts)

    def measure(pairs: pa.Array, n_groups: pa.Array) -> pa.Array:
        pair, n, best = held.value
        out = [np.zeros((2, 0), np.int64)]
        for ids, ends in _unpacked(pairs, n_groups):
            at = np.searchsorted(pair, ids)
            out.append(np.diff([np.append(0, np.cumsum(values))[ends] for values in (best[at].astype(np.int64), n[at])]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(out, 1)], ["n_best", "count_sum"])

    return F.arrow_udf(measure, "struct<n_best: bigint, count_sum: bigint>")("pairs", "n_groups")
