"""Scoring texts by a language model that mixes predictions of single bits.

A text is a sequence of words and an end. Bytes are coded in bits by a Huffman tree. For each bit
several predictors look up what has followed their context, the last few bytes, in hashed tables.
Their log odds are added with weights that depend on how many of them know their context; the sum is
then corrected by how often such sums were right. The tables count all training texts. Weights and
corrections are learned online, block by block, by several tasks. A word's probability is the mean of
what its bits say and of how often it occurs in the corpus.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.llm.text import BY_SPACE, blocks, mix, run_hashes, utf8, word_runs
from linkflow.session import Scratch

ORDERS = (1, 2, 3, 4, 6)
_PAD = b"\n" * max(ORDERS)
#: Each order's table has one slot for so many bytes of training text, within these powers of 2. At the
#: upper limit a task's counters take 84 MB and the broadcast table half of that, whatever the corpus;
#: contexts beyond it share slots, and still count every text.
_BYTES_A_SLOT = 192
_LEAST_BITS, _MOST_BITS = 18, 21
#: Tokens whose counts are broadcast. Those of all others are joined.
_FREQUENT = 1 << 18
_CHUNK = 1 << 16
_BLOCK = 1 << 15
#: The hash that stands for the end of a text among the hashes of words.
END = mix(np.array([0xE0D], np.uint64))[:1]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, end to end, and where each text's start (one more
    for the end). A to Z are lower-cased; words end at ASCII white space."""
    data, offsets = utf8(texts)
    starts, ends, first = word_runs(data, offsets, BY_SPACE[0])
    out = np.full(len(starts) + len(texts), END[0], np.uint64)
    out[np.arange(len(starts)) + np.repeat(np.arange(len(texts)), np.diff(first))] = run_hashes(data, starts, ends, BY_SPACE[1])
    return out, first + np.arange(len(texts) + 1)


def count_tokens(docs: DataFrame, text: str, held: int = 1 << 21) -> DataFrame:
    """How often each token occurs: (token, n), with its hash as a long."""

    def merge(parts):
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

    def count(batches):
        parts = []
        for batch in batches:
            parts.append(np.unique(tokens(batch.column(0))[0], return_counts=True))
            parts = [merge(parts)]
            if len(parts[0][0]) > held:
                yield pa.record_batch([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], ["token", "n"])
                parts = []
        if parts:
            yield pa.record_batch([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1].astype(np.int64))], ["token", "n"])

    return docs.select(text).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def huffman(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte value the inner nodes on its way from the root, the turn at each, and their number."""
    heap = [(int(w) + 1, b, b) for b, w in enumerate(weights)]
    heapq.heapify(heap)
    ways: dict[int, list] = {b: [] for b in range(256)}
    under = {b: [b] for b in range(256)}
    for node in range(256, 511):
        (v, _, a), (w, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        for turn, child in enumerate((a, b)):
            for leaf in under[child]:
                ways[leaf].append((node - 256, turn))
        under[node] = under.pop(a) + under.pop(b)
        heapq.heappush(heap, (v + w, node, node))
    lengths = np.array([len(ways[b]) for b in range(256)])
    nodes, turns = (np.zeros((256, lengths.max()), np.uint64), np.zeros((256, lengths.max()), np.int8))
    for b, way in ways.items():
        nodes[b, :len(way)], turns[b, :len(way)] = zip(*reversed(way), strict=True)
    return nodes, turns, lengths


class Mixer:
    """The trained model: the code, the predictors' log odds, weights by gate, and corrections."""

    def __init__(self, code, odds: np.ndarray):
        self.code, self.odds, self.bits = code, odds, (len(odds) // len(ORDERS)).bit_length() - 1
        self.weights = np.full((len(ORDERS) + 1, len(ORDERS)), 0.35)
        plain = 1 / (1 + np.exp(-np.arange(-16, 17) / 2))
        self.right = 20 * np.stack((plain, np.ones(33)), 1)[None].repeat(len(ORDERS) + 1, 0)  # times turn 1 came, and all

    def predict(self, data: np.ndarray, at: np.ndarray):
        """For the bytes of ``data`` at places ``at``: the turn of each bit, the bits' inputs, gates and
        probabilities of turn 1, and each byte's first bit."""
        slots, turns, first = bit_slots(data, at, self.code, self.bits)
        inputs = self.odds.take(slots)
        gate = (inputs != 0).sum(0)
        z = np.einsum("ki,ik->i", inputs, self.weights[gate])
        level = np.clip(np.rint(z * 2).astype(np.int64) + 16, 0, 32)
        plain = 1 / (1 + np.exp(-np.clip(z, -12, 12)))
        right = (self.right[..., 0] / self.right[..., 1]).ravel().take(gate * 33 + level)
        return turns, inputs, gate, level, plain, (plain + right) / 2, first

    def log_probabilities(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log probabilities of the bytes at ``at``. They depend on the longest context only, so a byte that
        follows the same context many times is worked out once."""
        key = np.zeros(len(at), np.uint64)
        for back in range(max(ORDERS), -1, -1):
            key = (key << np.uint64(8)) | data[at - back]
        # sorted by hash and place in one number; where hashes of other keys are equal, a key may be worked out again
        low = np.uint64((1 << len(at).bit_length()) - 1)
        order = mix(key) & ~low | np.arange(len(at), dtype=np.uint64)
        order.sort()
        order = (order & low).astype(np.int64)
        key = key[order]
        new = np.append(True, key[1:] != key[:-1])
        one = order[new]
        out = np.empty(len(one))
        for a in range(0, len(one), _BLOCK):
            turns, _, _, _, _, p, bits = self.predict(data, at[one[a:a + _BLOCK]])
            out[a:a + _BLOCK] = np.add.reduceat(np.log(np.where(turns == 1, p, 1 - p)), bits[:-1])
        each = np.empty(len(at))
        each[order] = out[np.cumsum(new) - 1]
        return each

    def learn(self, data: np.ndarray, at: np.ndarray, rate: float = 0.02) -> None:
        turns, inputs, gate, level, plain, _, _ = self.predict(data, at)
        error = (turns - plain) * rate
        n = np.maximum(np.bincount(gate, minlength=len(self.weights)), 50)
        for k, x in enumerate(inputs):
            self.weights[:, k] += np.bincount(gate, error * x, len(self.weights)) / n * 10
        for of, came in enumerate((turns, None)):
            self.right[..., of] += np.bincount(gate * 33 + level, came, self.right[..., of].size).reshape(-1, 33)


def bit_slots(data: np.ndarray, at: np.ndarray, code, bits: int, orders: tuple[int, ...] = ORDERS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the predictors of ``orders`` keep the context of each bit, each bit's turn, and each byte's
    first bit. A predictor's table has 2 ** ``bits`` slots."""
    nodes, turns, lengths = code
    n = lengths[data[at]]
    first = np.append(0, np.cumsum(n))
    j = np.arange(first[-1]) - np.repeat(first[:-1], n)
    value = np.repeat(data[at], n)
    node = (nodes[value, j] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    slots = np.empty((len(orders), first[-1]), np.int64)
    context = np.zeros(len(at), np.uint64)
    for back in range(1, max(orders) + 1):
        context = (context + data[at - back] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        if back in orders:
            mixed = np.repeat(context ^ (context >> np.uint64(32)), n) + node
            slots[orders.index(back)] = ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits)).astype(np.int64) + (ORDERS.index(back) << bits)
    return slots, turns[value, j], first


def add_contexts(counts: np.ndarray, data: np.ndarray, at: np.ndarray, code, bits: int) -> None:
    """Add the turns of the bytes at ``at`` to ``counts`` (all slots for turn 0, then all for turn 1).

    Bytes are sorted with their contexts, the nearest byte first, so that equal ones are neighbours at
    every order and are worked out once."""
    key = np.zeros(len(at), np.dtype("<u8"))
    for back in range(max(ORDERS) + 1):
        key |= data[at - back].astype(np.uint64) << np.uint64(56 - 8 * back)
    key.sort()
    times = np.ones(len(key), counts.dtype)
    for order in reversed(ORDERS):
        short = key >> np.uint64(56 - 8 * order)
        new = np.flatnonzero(np.append(True, short[1:] != short[:-1]))
        key, times = key[new], np.add.reduceat(times, new, dtype=times.dtype)
        for a in range(0, len(key), _BLOCK):
            some = key[a:a + _BLOCK]  # in memory, a key is its context and then its byte
            slots, turns, first = bit_slots(some.view(np.uint8), np.arange(7, 8 * len(some), 8), code, bits, (order,))
            np.add.at(counts, slots[0] + turns.astype(np.int64) * (len(ORDERS) << bits), np.repeat(times[a:a + _BLOCK], np.diff(first)))


def _streams(texts: pa.Array, size: int):
    """Blocks of neighbouring texts, or pieces of one: bytes with the context before each text, and the
    places of those to score. Words are followed by a space, and each text's end is a line feed."""
    data, offsets = utf8(texts)
    parts, places, held = [], [], 0
    for i in range(len(texts)):
        line = _PAD + b" ".join([*data[offsets[i]:offsets[i + 1]].tobytes().lower().split(), b"\n"])
        for a in range(len(_PAD), len(line), size):
            piece = line[a - len(_PAD):a + size]
            parts.append(piece)
            places.append(np.arange(held + len(_PAD), held + len(piece)))
            held += len(piece)
            if held >= size:
                yield np.frombuffer(b"".join(parts), np.uint8), np.concatenate(places)
                parts, places, held = [], [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.concatenate(places)


def _byte_counts(rows: DataFrame) -> np.ndarray:
    """How often each byte value occurs in all texts, as they are coded."""

    def count(batches):
        n = np.zeros(256, np.int64)
        for batch in batches:
            data = utf8(batch.column(0))[0]
            for a in range(0, len(data), 1 << 20):
                n += np.bincount(data[a:a + (1 << 20)], minlength=256)
            n[10] += batch.num_rows
        yield pa.record_batch([pa.array(np.arange(256)), pa.array(n)], ["byte", "n"])

    out = np.zeros(256, np.int64)
    for byte, n in rows.mapInArrow(count, "byte long, n long").groupBy("byte").agg(F.sum("n")).collect():
        out[byte + 32 if 65 <= byte <= 90 else byte] += n
    return out


_COUNTS = "chunk long, seen binary, zero binary, one binary"


def _packed(chunk: int, zero: np.ndarray, one: np.ndarray) -> pa.RecordBatch:
    """A chunk of the tables as a row: the slots seen, and how often each turn came, in as few bytes as they need."""
    seen = np.flatnonzero((zero != 0) | (one != 0))
    parts = (seen.astype(np.uint16), *(x[seen].astype(np.min_scalar_type(int(x.max()))) for x in (zero, one)))
    return pa.record_batch([pa.array([chunk]), *(pa.array([x.tobytes()], pa.binary()) for x in parts)], ["chunk", "seen", "zero", "one"])


def _unpacked(table: pa.Table):
    """Of each row the chunk, the slots seen, and the counts of both turns."""
    for chunk, seen, *turns in zip(*(table[c] for c in ("chunk", "seen", "zero", "one")), strict=True):
        slots = np.frombuffer(seen.as_buffer(), np.uint16)
        yield chunk.as_py(), slots, *(np.frombuffer(x.as_buffer(), f"u{x.as_buffer().size // len(slots)}") for x in turns)


def _context_counts(rows: DataFrame, code, bits: int) -> DataFrame:
    """Each task's counts of bit contexts, a row for each chunk of the tables."""

    def count(batches):
        size = len(ORDERS) << bits
        counts = np.zeros(2 * size, np.uint32)
        for batch in batches:
            for data, at in _streams(batch.column(0), 4 << 20):
                add_contexts(counts, data, at, code, bits)
        for a in range(0, size, _CHUNK):
            zero, one = counts[a:a + _CHUNK], counts[size + a:size + a + _CHUNK]
            if zero.any() or one.any():
                yield _packed(a // _CHUNK, zero, one)

    return rows.mapInArrow(count, _COUNTS)


def _summed(counts: DataFrame) -> DataFrame:
    """The sums of all tasks' counts by chunk."""

    def merge(table: pa.Table) -> pa.Table:
        n = np.zeros((2, _CHUNK), np.int64)
        for chunk, seen, zero, one in _unpacked(table):
            n[0, seen] += zero
            n[1, seen] += one
        return pa.Table.from_batches([_packed(chunk, *n)])

    return counts.groupBy("chunk").applyInArrow(merge, _COUNTS)


def _odds(summed: DataFrame, bits: int) -> np.ndarray:
    """The log odds of turn 1 in every slot, 0 in those never seen."""
    out = np.zeros(len(ORDERS) << bits, np.float32)
    for chunk, seen, zero, one in _unpacked(summed.toArrow()):
        out[chunk * _CHUNK + seen.astype(np.int64)] = np.log((one + 0.3) / (zero + 0.3))
    return out


def train(docs: DataFrame, text: str) -> Mixer:
    """Train the bit predictors on all texts.

    How to mix them is learned from a seventeenth of the texts, chosen by hash, while the predictors know
    only the others; then these texts are counted too. Each task learns weights from its own texts, and
    their mean is taken; the counts behind the corrections are added up."""
    rows = docs.select(F.col(text).alias("text")).where("text is not null")
    mixing = F.pmod(F.xxhash64("text"), F.lit(17)) == 0
    first, second = rows.where(~mixing), rows.where(mixing)
    n = _byte_counts(rows)
    code, bits = huffman(n), min(max(_LEAST_BITS, int(n.sum() // _BYTES_A_SLOT).bit_length()), _MOST_BITS)
    # few tasks of up to a gigabyte of text, as each sends all slots that it has seen
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, int(n.sum() >> 30))
    counts = Scratch(docs.sparkSession, "contexts").write(_summed(_context_counts(first.coalesce(tasks), code, bits)), "contexts")
    mixer = Mixer(code, _odds(counts, bits))
    shared = docs.sparkSession.sparkContext.broadcast(mixer)

    def follow(batches):
        own, n = Mixer(shared.value.code, shared.value.odds), 0
        start = own.right.copy()
        for batch in batches:
            for data, at in _streams(batch.column(0), _BLOCK):
                n += len(at)
                for a in range(0, len(at), 2048):
                    own.learn(data, at[a:a + 2048])
        if n:
            yield pa.record_batch([pa.array([n]), pa.array([own.weights.tobytes()]), pa.array([(own.right - start).tobytes()])], ["n", "weights", "right"])

    learned = second.coalesce(tasks).mapInArrow(follow, "n long, weights binary, right binary").collect()
    if learned:
        mixer.weights = np.average([np.frombuffer(x.weights).reshape(mixer.weights.shape) for x in learned], 0, [x.n for x in learned])
        mixer.right += sum(np.frombuffer(x.right).reshape(mixer.right.shape) for x in learned)
    mixer.odds = _odds(_summed(counts.union(_context_counts(second.coalesce(tasks), code, bits))), bits)
    return mixer


class Counts:
    """Broadcast counts of the most frequent tokens, sorted by hash, with the corpus totals."""

    def __init__(self, counts: DataFrame, most: int = _FREQUENT):
        self.total, self.distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        #: At most ``most`` tokens can occur so often; all do if there are no more.
        self.least = 1 if self.distinct <= most else -(-self.total // most)
        table = counts.where(F.col("n") >= self.least).toArrow()
        keys = table["token"].to_numpy().view(np.uint64)
        by = np.argsort(keys)
        self.keys, self.n = keys[by], table["n"].to_numpy()[by].astype(np.int64)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of tokens, 0 for those that aren't held."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64)
        values, at = np.unique(hashes, return_inverse=True)
        place = np.minimum(np.searchsorted(self.keys, values), len(self.keys) - 1)
        return np.where(self.keys[place] == values, self.n[place], 0)[at]


_SCORED = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
                     ("rare", pa.list_(pa.struct([("token", pa.int64()), ("said", pa.float64())])))])


def _score(shared):
    def some(texts: pa.Array) -> pa.Array:
        counts, mixer = shared.value
        hashes, first = tokens(texts)
        n = counts.of(hashes)
        said, done = np.zeros(len(hashes)), 0  # log probabilities of tokens by their bits
        for data, at in _streams(texts, 4 << 20):
            each = mixer.log_probabilities(data, at)
            ends = (data[at] == 32) | (data[at] == 10)
            token = np.cumsum(ends) - ends
            said[done:done + token[-1] + 1] += np.bincount(token, each)
            done += token[-1] + ends[-1]
        log10 = np.log10((n + 1) / (counts.total + counts.distinct + 1))
        both = np.logaddexp(said, log10 * np.log(10)) / np.log(10) + np.log10(0.5)
        rare = (n == 0) if counts.least > 1 else np.zeros(len(n), bool)
        cut = np.append(0, np.cumsum(rare))[first].astype(np.int32)
        sums = [pa.array(np.add.reduceat(x, first[:-1])) for x in ((n > 0).astype(np.int64), log10, both)]
        left = pa.StructArray.from_arrays([pa.array(hashes[rare].view(np.int64)), pa.array(said[rare])], ["token", "said"])
        return pa.StructArray.from_arrays([pa.array(np.diff(first)), *sums, pa.ListArray.from_arrays(pa.array(cut), left)], fields=list(_SCORED))

    def score(texts: pa.Array) -> pa.Array:
        parts = [some(texts.slice(a, b - a)) for a, b in blocks(utf8(texts)[1], 4 << 20)]  # to bound memory
        return pa.concat_arrays(parts) if parts else pa.array([], _SCORED)

    return F.arrow_udf(score, "struct<n_tokens: long, n_known: long, base: double, score: double, rare: array<struct<token: long, said: double>>>")


def score(docs: DataFrame, text: str, counts: DataFrame, mixer: Mixer, most: int = _FREQUENT) -> tuple[DataFrame, Counts]:
    """Score ``docs`` (other columns are kept): n_tokens, n_known, base_score, score and bits_per_byte are added.

    base_score is the log10 probability by word counts alone, with one added to each count; score is
    the model's. ``counts`` is a written table (see ``count_tokens``). The counts of up to ``most`` of its
    most frequent tokens are broadcast; those of all others are joined by token, mixed with what the
    token's bits say, and summed by text. Null texts are empty, and have only an end.
    """
    held = Counts(counts, most)
    found = docs.withColumns({"__scored": _score(docs.sparkSession.sparkContext.broadcast((held, mixer)))(F.col(text)), "__bytes": F.coalesce(F.octet_length(text), F.lit(0))}).drop(text)
    add = lambda base, score, known: {
        "n_tokens": F.col("__scored.n_tokens"), "n_known": F.col("__scored.n_known") + known, "base_score": F.col("__scored.base") + base, "score": F.col("__scored.score") + score,
        "bits_per_byte": -(F.col("__scored.score") + score) / F.log10(F.lit(2.0)) / F.greatest(F.col("__bytes"), F.lit(1))}
    if held.least == 1:
        return found.withColumns(add(F.lit(0.0), F.lit(0.0), F.lit(0))).drop("__scored", "__bytes"), held
    found = Scratch(docs.sparkSession, "scores").write(found.withColumn("__row", F.monotonically_increasing_id()), "scores")
    # these tokens were scored as if they had never occurred: add what their counts change
    bits, unit = F.exp("rare.said"), F.lit(1 / (held.total + held.distinct + 1))
    more = (found.select("__row", F.explode("__scored.rare").alias("rare"))
            .join(counts.where(F.col("n") < held.least), F.col("rare.token") == F.col("token")).groupBy("__row")
            .agg(F.count(F.lit(1)).alias("__known"), F.sum(F.log10(F.col("n") + 1)).alias("__base_gain"),
                 F.sum(F.log10((bits + (F.col("n") + 1) * unit) / (bits + unit))).alias("__gain")))
    gains = add(F.coalesce("__base_gain", F.lit(0.0)), F.coalesce("__gain", F.lit(0.0)), F.coalesce("__known", F.lit(0)))
    found = found.withColumn("__scored", F.col("__scored").dropFields("rare"))
    return found.join(more, "__row", "left").withColumns(gains).drop("__scored", "__bytes", "__row", "__known", "__base_gain", "__gain"), held
