"""Texts of an Arrow column as flat arrays of bytes, and runs of bytes (words) with their hashes.

Working on the bytes of a whole batch at once keeps the inner loops in numpy. A batch is
handled in blocks, so memory doesn't grow with the number or the length of its texts.
"""

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
UP = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2**64
DOWN = pow(UP, -1, 1 << 64)
_HELD: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used alone."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1); those for a block are kept."""
    if n <= BLOCK:
        if base not in _HELD:
            _HELD[base] = powers(base, BLOCK + 1)
        return _HELD[base][:n]
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def byte_classes(words: str, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """``words`` names the ASCII characters of words; bytes of other characters always belong
    to them. Returns the class of every byte value (1 in words) and its lower-cased value."""
    classes = np.zeros(256, np.uint8)
    classes[128:] = 1
    classes[[ord(c) for c in words]] = 1
    folded = np.arange(256, dtype=np.uint8)
    if lower:
        folded[65:91] += 32
        classes[65:91] = classes[97:123]
    return classes, folded


WHITE = " \t\n\x0b\x0c\r"
#: Words end at white space, or at any ASCII character that is no letter or digit.
BY_SPACE = byte_classes("".join(chr(i) for i in range(128) if chr(i) not in WHITE))
BY_PUNCTUATION = byte_classes("0123456789abcdefghijklmnopqrstuvwxyz")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (one more for the end).
    A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else column.fill_null(b"")
    column = column.cast(pa.large_binary())
    _, starts, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK):
    """Ranges (first, end) of neighbours that hold at most ``size`` together, or are alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(end, n)
        first = end


def word_runs(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes of one class other than 0, within texts, and the
    number of each text's first run (one more for the end)."""
    starts, ends = [], []
    for lo, hi in blocks(offsets, 4 * BLOCK):
        a, b = offsets[lo], offsets[hi]
        if a == b:
            continue
        kind = classes[data[a:b]]
        new = np.empty(b - a, bool)
        new[0] = True
        np.not_equal(kind[1:], kind[:-1], out=new[1:])
        heads = offsets[lo:hi] - a
        new[heads[heads < b - a]] = True
        s = np.flatnonzero(new)
        keep = kind[s] != 0
        starts.append(s[keep] + a)
        ends.append(np.append(s[1:], b - a)[keep] + a)
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return starts, np.concatenate(ends) if ends else np.zeros(0, np.int64), np.searchsorted(starts, offsets)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, folded: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run's bytes, after ``folded`` has replaced them."""
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    values = BYTE_VALUES[folded]
    for lo, hi in blocks(np.append(starts, ends[-1])):
        a, b = starts[lo], ends[hi - 1]
        n = b - a
        up, down = powers(UP, n), powers(DOWN, n)
        marks = np.empty(2 * (hi - lo), np.int64)  # sums of runs and of the gaps between them
        marks[::2], marks[1::2] = starts[lo:hi] - a, ends[lo:hi] - a
        weighed = np.append(values[data[a:b]] * up, np.uint64(0))
        sums = np.add.reduceat(weighed, marks)[::2]
        out[lo:hi] = sums * down[starts[lo:hi] - a]
    return mix(out)
