"""MinHash near-duplicates with tensored banding.

A table key of plain banding needs minhashes of its own. Here there are two small collections of
short bands, and every pair of one band from each is a table: 10 and 14 bands, of 62 minhashes
together, give 140 tables that would need 700. Texts with a similarity of 0.8 miss all tables in
one case of ten thousand, those with 0.9 in one of a hundred million.

Whatever shares a table is only a candidate. A parity sketch (which positions an odd number of
shingles falls on) never differs in more bits than two sets do in shingles, so it rules out most
candidates without an error. The others are confirmed on their full sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.llm.joins import salted_join
from linkflow.llm.text import BY_SPACE, blocks, mix, run_hashes, utf8, word_runs
from linkflow.operators.graph import connected_components
from linkflow.session import Scratch

#: Bands and minhashes in a band, of the two collections.
BANDS = ((10, 2), (14, 3))
_STEP = np.uint64(0x9FB21C651E98DF25)
_FACTORS = mix(np.arange(1, 1 + sum(n * r for n, r in BANDS), dtype=np.uint64)) | np.uint64(1)
_SIGNATURE = "struct<digest: bigint, n: bigint, first: array<bigint>, second: array<bigint>, sketch: binary>"


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes end to end, and where each text starts."""
    classes, folded = BY_SPACE
    starts, ends, first = word_runs(data, offsets, classes)
    hashes = run_hashes(data, starts, ends, folded)
    per_text = np.diff(first)
    count = np.where(per_text > 0, np.maximum(per_text - words + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]
    length = np.minimum(per_text[text], words)
    out = length.astype(np.uint64)
    for i in range(words):
        use = slice(None) if (length > i).all() else length > i
        out[use] = mix(out[use] * _STEP + hashes[at[use] + i])
    order = np.lexsort((out, text))
    out, text = out[order], text[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    return out[new], np.append(0, np.cumsum(np.bincount(text[new], minlength=len(count))))


def _sketches(sets: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each set the parity of its elements over 4 to 8 times as many positions."""
    n = np.diff(bounds)
    bits = np.int64(1) << np.maximum(6, np.ceil(np.log2(np.maximum(4 * n, 1)))).astype(np.int64)
    base = np.cumsum(bits) - bits
    at = (sets & np.repeat(bits - 1, n).astype(np.uint64)).astype(np.int64) + np.repeat(base, n)
    odd = np.packbits((np.bincount(at, minlength=int(bits.sum())) & 1).astype(np.uint8), bitorder="little").tobytes()
    return [odd[b // 8:(b + w) // 8] for b, w in zip(base.tolist(), bits.tolist())]


def _signatures(texts: pa.Array, words: int) -> pa.Array:
    data, offsets = utf8(texts)
    columns = [[], [], [], [], []]
    for lo, hi in blocks(offsets, 1 << 20):
        sets, bounds = _shingle_sets(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], words)
        n = np.diff(bounds)
        full = np.flatnonzero(n)
        digest = np.zeros(hi - lo, np.uint64)
        least = np.zeros((len(_FACTORS), len(full)), np.uint64)
        if len(full):
            heads = bounds[full]
            digest[full] = mix(np.add.reduceat(mix(sets + _STEP), heads) + n[full].astype(np.uint64))
            for i, factor in enumerate(_FACTORS):
                least[i] = np.minimum.reduceat(sets * factor, heads)
        at, keys = 0, []
        for bands, rows in BANDS:
            band = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], len(full), 1)
            for r in range(rows):
                band = mix(band * _STEP + least[at + r:at + bands * rows:rows])
            at += bands * rows
            out = np.full(hi - lo, None, object)
            out[full] = list(band.T.view(np.int64)) if len(full) else []
            keys.append(out)
        for column, values in zip(columns, (digest.view(np.int64), n, *keys, _sketches(sets, bounds)), strict=True):
            column.extend(values)
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["digest", "n", "first", "second", "sketch"])


def _sets(texts: pa.Array, words: int) -> pa.Array:
    sets, bounds = _shingle_sets(*utf8(texts), words)
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))


def _halved(sketches: np.ndarray) -> np.ndarray:
    half = sketches.shape[1] // 2
    return sketches[:, :half] ^ sketches[:, half:]


def _near(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sketches leave it open that sets are similar enough. Shared elements are
    ``percent`` of all where (100 + percent) * differing <= (100 - percent) * (size + size)."""
    differ = np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)
    return (100 + percent) * differ <= (100 - percent) * (n_a + n_b)


def _may_link(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array, percent: int) -> pa.Array:
    out = np.zeros(len(a), bool)
    sizes = zip(n_a.to_numpy(zero_copy_only=False), n_b.to_numpy(zero_copy_only=False))
    for i, (x, y, (p, q)) in enumerate(zip(a.to_pylist(), b.to_pylist(), sizes)):
        if 100 * min(p, q) >= percent * max(p, q):
            x, y = (np.frombuffer(v, np.uint64)[None] for v in (x, y))
            while x.shape[1] > y.shape[1]:
                x = _halved(x)
            while y.shape[1] > x.shape[1]:
                y = _halved(y)
            out[i] = _near(x, y, p, q, percent)[0]
    return pa.array(out)


def _open_pairs(groups: pa.Array, tables: pa.Array, percent: int, every: bool) -> pa.Array:
    """Within each group of (digest, part, n, sketch, first, second, home), pairs from different parts that
    sketches can't rule out, one of the two at home: ``every`` such pair, or only as many as join all
    parts that such pairs join. A pair that shares several tables counts in the first of them only."""

    def one(group: list[dict], table: int) -> list[dict]:
        out, by_width = [], {}
        for i, row in enumerate(group):
            by_width.setdefault(len(row["sketch"]), []).append(i)
        n, part, digest, home, *bands = (np.array([r[c] for r in group]) for c in ("n", "part", "digest", "home", "first", "second"))
        sketches = {w: np.frombuffer(b"".join(group[i]["sketch"] for i in rows), np.uint64).reshape(len(rows), -1) for w, rows in by_width.items()}
        for width, rows in by_width.items():
            for other in (width, 2 * width, 4 * width):
                if other not in by_width:
                    continue
                theirs, places = sketches[other], np.array(by_width[other])
                while theirs.shape[1] > sketches[width].shape[1]:
                    theirs = _halved(theirs)
                for at, i in enumerate(rows):
                    near = (part[i] != part[places]) & (home[i] | home[places]) & (100 * np.minimum(n[i], n[places]) >= percent * np.maximum(n[i], n[places]))
                    if other == width:
                        near[:at + 1] = False
                    near = np.flatnonzero(near)
                    near = places[near[_near(sketches[width][at], theirs[near], n[i], n[places[near]], percent)]]
                    one_band, other_band = ((b[near] == b[i]).argmax(1) if len(near) else near for b in bands)
                    near = near[one_band * BANDS[1][0] + other_band == table]
                    if not every:
                        joined, first = np.unique(part[near], return_index=True)
                        near = near[first]
                        part[np.isin(part, joined)] = part[i]
                    out += [{"a": digest[i], "b": x} for x in digest[near]]
        return out

    kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    return pa.array([one(*g) for g in zip(groups.to_pylist(), tables.to_pylist())], kind)


def _finder(percent: int, every: bool):
    return lambda groups, tables: _open_pairs(groups, tables, percent, every)


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b; digests, a written table) whose full sets are similar enough."""
    scratch = Scratch(pairs.sparkSession, "confirm")
    used = pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()
    rows = sets.join(used, "digest", "left_semi").select("digest", "row.*").withColumnRenamed("id", "of")
    shingles = F.arrow_udf(lambda t: _sets(t, words), "array<bigint>")
    texts = (docs.join(rows, docs["id"].eqNullSafe(rows["of"]) & (F.xxhash64("text") == rows["mark"]))
             .select("digest", "text").dropDuplicates(["digest"]))
    full = scratch.write(texts.select("digest", shingles("text").alias("set")), "sets")
    both = pairs.join(full.select(F.col("digest").alias("b"), F.col("set").alias("set_b")), "b")
    both = salted_join(both, full.select(F.col("digest").alias("a"), F.col("set").alias("set_a")), "a",
                       pairs.groupBy("a").agg(F.count(F.lit(1)).alias("size")))
    common = F.size(F.array_intersect("set_a", "set_b"))
    links = scratch.write(both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"), "links")
    scratch.drop_all(keep=("links",))
    return links


def _parts(links: DataFrame) -> DataFrame:
    return connected_components(None, links, "a", "b", "digest").withColumnRenamed("component_id", "part")


def group_near_copies(docs: DataFrame, id_: str, text: str, words: int = 5, percent: int = 80, most: int = 4000) -> DataFrame:
    """Join texts whose sets of shingles of ``words`` words have ``percent`` of their elements in common.

    Returns id, n_shingles, component_id (the smallest id reachable through links) and kept (whether
    that is the row's own id) for each row. Letters A to Z are lower-cased and words end at ASCII
    white space. A shorter text is one shingle. Texts without words, nulls too, are linked with
    nothing. A null id counts as the largest. Other columns of ``docs`` are ignored. A text
    takes some 20 bytes of a worker's memory for each of its own.

    Equal sets are one row from the start. In each table, every set is tried with the smallest one
    of its group. Where that leaves a group in several parts, its pairs from different parts are compared
    by their sketches, about ``most`` sets at a time. As many as could join the parts are confirmed
    first, and if any fails, all others that sketches leave open.
    """
    scratch = Scratch(docs.sparkSession, "minhash")
    docs = docs.select(F.col(id_).alias("id"), F.col(text).alias("text"))
    signature = F.arrow_udf(lambda t: _signatures(t, words), _SIGNATURE)
    rows = scratch.write(docs.select("id", F.xxhash64("text").alias("mark"), signature("text").alias("s")).select("id", "mark", "s.*"), "rows")
    sets = scratch.write(rows.where("n > 0").groupBy("digest").agg(
        F.min_by(F.struct("id", "mark"), F.struct(F.col("id").isNull(), "id", "mark")).alias("row"), F.count(F.lit(1)).alias("size"),
        *[F.first(c).alias(c) for c in ("n", "first", "second", "sketch")]), "sets")

    keys = F.flatten(F.transform("first", lambda a: F.transform("second", lambda b: F.xxhash64(a, b))))
    tables = sets.select("digest", F.posexplode(keys).alias("table", "key"))
    shared = scratch.write(tables.groupBy("key").agg(F.min("digest").alias("least"), F.max("digest").alias("largest"), F.count(F.lit(1)).alias("size"))
                           .where("size > 1"), "shared")
    # a group of two is its own pair; only larger groups need their members
    larger = shared.where("size > 2").select("key", "least", "size")
    members = scratch.write(salted_join(tables, larger, "key", larger.select("key", "size")), "members")
    pairs = scratch.write(members.where("digest > least").select(F.col("least").alias("a"), F.col("digest").alias("b"))
                          .union(shared.where("size = 2").select("least", "largest")).distinct(), "pairs")
    may_link = F.arrow_udf(lambda a, b, n_a, n_b: _may_link(a, b, n_a, n_b, percent), "boolean")
    side = lambda name: sets.select(F.col("digest").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    sketched = salted_join(pairs.join(side("b"), "b"), side("a"), "a", pairs.groupBy("a").agg(F.count(F.lit(1)).alias("size")))
    tried = scratch.write(sketched.where(may_link("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b"), "tried")
    links = _confirmed(tried, sets, docs, words, percent)
    part = scratch.write(_parts(links), "parts")

    for every in (False, True):
        placed = members.join(part, "digest", "left").withColumn("part", F.coalesce("part", "digest"))
        split = (placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min_by("part", "digest").alias("main"))
                 .where("low < high").select("key", "main"))
        squares = F.ceil(F.col("size") / most).cast("int")
        home = (scratch.write(placed.join(split, "key"), "open")
                .withColumn("cell", F.pmod(F.xxhash64("digest"), squares).cast("int")).withColumn("home", F.lit(True)))
        # what is outside the main part also visits the other squares, where everything else is at home
        away = F.array_except(F.sequence(F.lit(0), squares - 1), F.array("cell"))
        visits = home.where((F.col("size") > most) & (F.col("part") != F.col("main"))).withColumn("cell", F.explode(away)).withColumn("home", F.lit(False))
        groups = (home.union(visits).select("key", "table", "digest", "part", "cell", "home")
                  .join(sets.select("digest", "n", "sketch", "first", "second"), "digest").groupBy("key", "table", "cell")
                  .agg(F.collect_list(F.struct("digest", "part", "n", "sketch", "first", "second", "home")).alias("group")))
        open_pairs = F.arrow_udf(_finder(percent, every), "array<struct<a: bigint, b: bigint>>")
        more = groups.select(F.inline(open_pairs("group", "table"))).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        more = scratch.write(more, "more")
        new = _confirmed(more.join(tried, ["a", "b"], "left_anti"), sets, docs, words, percent)
        links = links.union(new)
        if not new.isEmpty():
            part = scratch.write(_parts(links), "parts")
        if more.count() == new.count():  # what joins the parts holds, so no other pair can join more
            break

    found = scratch.write(sets.select("digest", "size", F.col("row.id").alias("id")).join(part, "digest", "left")
                          .withColumn("part", F.coalesce("part", "digest")), "found")
    least = scratch.write(found.groupBy("part").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("size")), "least")
    ids = salted_join(found.select("digest", "part"), least.select("part", "component_id"), "part", least)
    out = salted_join(rows.where("n > 0").select("digest", "id", "n"), ids.select("digest", "component_id"), "digest", found)
    out = out.select("id", "n", "component_id").union(rows.where("n = 0").select("id", "n", "id"))
    return out.select("id", F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
