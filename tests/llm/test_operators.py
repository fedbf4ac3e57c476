"""Corpus operators against plain versions, on small made-up rows with nulls, empty and repeated texts."""

import gzip
import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkflow.llm import context_mixing, decontaminate, exact_dedup, language, mixing, pii, quality, repeats, simhash, warc
from linkflow.session import Scratch

ODD = [None, "", " \n", "a", "a", "x" * 5000, "é ß 漢字", "\x01 \x02"]


def texts(n: int, most: int = 60, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8))) for _ in range(400)]
    out = [" ".join(rng.choice(words) for _ in range(rng.randrange(most))) for _ in range(n)]
    return [*out, *out[:5], *ODD]


def table(spark, rows, schema="id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_damaged_archives_give_all_whole_records():
    # the records and the damage are made up for this test
    record = lambda b: b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(b) + b + b"\r\n\r\n"
    plain = record(b"one") + b"junk" + record(b"two")[:-9] + record(b"three WARC/1.0\r\n inside") + record(b"four")[:40]
    found = list(warc.salvage(plain))
    assert [r.payload for r in found if not r.problem] == [b"one", b"three WARC/1.0\r\n inside"]
    assert sum(r.length for r in found) == len(plain) and sum(bool(r.problem) for r in found) == 2
    packed = gzip.compress(record(b"A")) + gzip.compress(record(b"B" * 100))[:50] + gzip.compress(record(b"C") + record(b"D"))
    assert [r.payload for r in warc.salvage(packed)] == [b"A", None, b"C", b"D"]
    assert list(warc.salvage(b"")) == []


def test_records_around_damage_in_one_gzip_stream():
    # the records and the damage are made up for this test
    rng = random.Random(4)
    bodies = [rng.randbytes(3000) for _ in range(60)]
    records = [b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(b) + b + b"\r\n\r\n" for b in bodies]
    valid = lambda data: [r.payload for r in warc.salvage(data) if not r.problem]
    bad = gzip.compress(b"".join([*records[:20], records[20][:-50], *records[21:]]))
    assert valid(bad) == bodies[:20] + bodies[21:] and sum(bool(r.problem) for r in warc.salvage(bad)) == 1
    for level in (0, 9):  # stored as they are, or packed
        whole = gzip.compress(b"".join(records), level)
        cut = whole[:len(whole) // 2]
        assert valid(cut) == bodies[:len(valid(cut))] and len(valid(cut)) >= 28
        assert valid(cut + gzip.compress(records[0])) == [*valid(cut), bodies[0]]
        assert [bool(r.problem) for r in warc.salvage(cut)][-2:] == [False, True]
    assert valid(whole[:-8] + bytes(8)) == bodies


def test_archives_round_trip(spark):
    long = "é" * 80
    pages = [(3, "u", long), (1, None, long), (2, "a b", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", long), (7, "u", "WARC/1.1\r\n\r\n" * 20),
             (8, "http://a/\x85b\u2028c\u2029", "line breaks in the address")]
    path = f"{Scratch(spark, 'test').base}/archives"
    warc.write_archives(table(spark, pages, "page_id long, url string, html string"), path, "page_id", "url", "html")
    got = warc.read_archives(spark, path).collect()
    assert not any(r.problem for r in got) and len(got) == len(pages)
    by_id = {r.record_id: r for r in got}
    assert by_id["<urn:page:8>"].target_uri == pages[-1][1]
    for i, _, html in pages:
        r, data = by_id[f"<urn:page:{'' if i is None else i}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert r.record_type == ("revisit" if html == long and i != 1 else "response")
        assert r.refers_to == ("<urn:page:1>" if r.record_type == "revisit" else None)


def test_language_of_other_texts(spark):
    rng = random.Random(2)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(20))
    rows = [(make(x), x) for _ in range(40) for x in ("abcdefg", "hijklmn", "éèàçùôî")] + [(None, "abcdefg"), ("hi", None)]
    model = language.train(table(spark, rows, "text string, lang string"), "text", "lang")
    docs = table(spark, [(i, t) for i, t in enumerate([make("abcdefg"), make("éèàçùôî").upper(), None, "", "123 !?", "b" * 3000])])
    got = [r.p for r in docs.select("id", language.identify(docs, "text", model).alias("p")).orderBy("id").collect()]
    assert [p.lang for p in got] == ["abcdefg", "éèàçùôî", "und", "und", "und", "abcdefg"]
    assert all(0 <= p.score <= 1 for p in got)
    nothing = language.train(table(spark, [], "text string, lang string"), "text", "lang")
    assert {r[0] for r in docs.select(language.identify(docs, "text", nothing)["lang"]).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rows = [(t, 1) for t in texts(300)[:300] if t] + [(re.sub(" ", "!! ", t), 0) for t in texts(120, seed=3)[:120] if len(t) > 9]
    weights = quality.train(table(spark, rows, "text string, label int"), "text", "label")
    good, bad = [t for t in texts(50, seed=5)[:50] if len(t) > 9], [re.sub(" ", "!! ", t) for t in texts(50, seed=6)[:50] if t.count(" ") > 5]
    docs = table(spark, [(i, t) for i, t in enumerate([*good, *bad, *ODD])])
    score = [r[0] for r in docs.orderBy("id").select(quality.score(docs, "text", weights)).collect()]
    assert min(score) >= 0 and max(score) <= 1
    assert min(score[:len(good)]) > max(score[len(good):len(good) + len(bad)])


@pytest.mark.parametrize("bucket", [20_000, 2])
def test_repeated_strings(spark, bucket, monkeypatch):
    shared, rows = texts(4, 90, 8)[:4], []
    rng = random.Random(4)
    for i, t in enumerate(texts(150)):
        rows.append((i, t if t is None else t + "".join(rng.choice(shared)[rng.randrange(40):] + t[:20] for _ in range(rng.randrange(3)))))
    rows += [(1000, "xy" * 150), (1001, rows[0][1])]
    data, length = {i: (t or "").encode() for i, t in rows}, 100
    starts = Counter(x[p:p + length] for x in data.values() for p in range(len(x) - length + 1))
    find = repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda d, i, t, n: find(d, i, t, n, bucket))
    for r in repeats.remove_repeats(table(spark, rows), "id", "text", length).collect():
        gone = bytearray(len(data[r.id]))
        for p in range(len(gone) - length + 1):
            if starts[data[r.id][p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        assert (r.n_removed, bytes(r.kept)) == (sum(gone), bytes(b for b, g in zip(data[r.id], gone) if not g)), r.id
        assert r.n_spans == len(re.findall(b"\1+", bytes(gone)))


def test_apportionment_and_targets():
    rng = random.Random(3)
    for _ in range(200):
        votes, seats = [rng.choice([0, 1, 5, 7, rng.randrange(1000)]) for _ in range(rng.randrange(1, 9))], rng.randrange(60)
        want = [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            want[max(range(len(votes)), key=lambda i: (Fraction(votes[i], 2 * want[i] + 1), -i))] += 1
        assert mixing.apportion(votes, seats) == want
    assert mixing.targets({"a": 10, "b": 1000, None: 50}) == {"a": 30, "b": 880, None: 150}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(None if i % 50 == 0 else i, i, rng.choice(["a", "b", "B", None]), rng.randrange(300)) for i in range(600)]
    got = mixing.mix_sources(table(spark, rows, "id long, row long, source string, size long"), shard_words=9000).collect()
    assert len(got) == 600 and all(0 <= r.taken <= 3 * r.size for r in got)
    for s in ("a", "b", "B", None):
        mine = [r for r in got if r.source == s]
        assert abs(sum(r.taken for r in mine) - mine[0].target) < 300


@pytest.mark.parametrize("window, part", [(3, 1 << 20), (5, 40)])
def test_benchmark_matches(spark, window, part):
    rng = random.Random(window)
    make = lambda n: " ".join(rng.choice(["a", "b", "c", "D", "é"]) for _ in range(rng.randrange(n)))
    docs, items = [(i, make(40)) for i in range(100)] + [(100, None), (101, "")], [(i, make(9)) for i in range(9)] + [(9, None)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows: dict[tuple, set] = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - window + 1)) if w else ():
            windows.setdefault(tuple(w[k:k + window]), set()).add(str(i))
    found = decontaminate.match_benchmark(table(spark, docs), "text", table(spark, items), "id", "text", window=window, block_bytes=part)
    for r in found.collect():
        w, hit, ids = words(r.text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (x := tuple(w[k:k + size])) in windows:
                    hit |= set(range(k, k + size))
                    ids |= windows[x]
        spans = r.found.spans
        assert (r.found.n_words, set(r.found["items"])) == (len(w), ids)
        assert {p for a, b in zip(spans[::2], spans[1::2]) for p in range(a, b)} == hit


@pytest.mark.parametrize("most", [4096, 3])
def test_fingerprints_within_three_bits_are_linked(spark, most):
    rng = random.Random(most)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for v in values for _ in range(4)] + [0]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = simhash.fingerprint_links(table(spark, [(signed(v),) for v in values], "fingerprint long"), 3, most).collect()

    def groups(pairs):
        root = {signed(v): signed(v) for v in values}
        def top(v):
            while root[v] != v:
                v = root[v]
            return v
        for a, b in pairs:
            root[top(a)] = top(b)
        sets: dict[int, set] = {}
        for v in root:
            sets.setdefault(top(v), set()).add(v)
        return {frozenset(s) for s in sets.values()}

    assert groups(links) == groups((signed(a), signed(b)) for a in values for b in values if (a ^ b).bit_count() <= 3)


def test_cuckoo_index_keeps_live_digests():
    rng, index, live = random.Random(1), exact_dedup.CuckooIndex(4), {}
    for i in range(20_000):
        digest = hashlib.sha256(str(rng.randrange(6000)).encode()).digest()
        row = index.find(digest)
        assert (row is not None) == (digest in live)
        if row is None:
            index.insert(digest, i)
            live[digest] = i
        else:
            assert index.values[row] == live[digest]
            if rng.random() < 0.5:
                assert index.delete(digest) and not index.delete(digest)
                del live[digest]
    assert len(index) == len(live)


def test_exact_copies_and_index_changes(spark):
    rows = [(None if i == 7 else i, i, t) for i, t in enumerate(texts(80))] + [(3, 999, "a\n")]
    docs = Scratch(spark, "test").write(table(spark, rows, "id long, row long, text string").select("id", "row", exact_dedup.text_digest(F.col("text")).alias("digest")))
    same: dict[str, list] = {}
    for i, row, t in rows:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append((i is None, i or 0, row))
    want = {row: (min(g)[2] == row, len(g)) for g in same.values() for *_, row in g}
    assert {r.row: (r.kept, r.group_size) for r in exact_dedup.group_copies(docs).collect()} == want
    index = exact_dedup.update_index(None, exact_dedup.entries(docs))
    gone = index.orderBy("digest").limit(5).select("digest")
    assert exact_dedup.update_index(index, exact_dedup.entries(docs.limit(0)), gone).count() == len(same) - 5


def test_word_counts_and_model_scores(spark):
    rows = list(enumerate(texts(120)))
    docs = table(spark, rows)
    counts = Scratch(spark, "test").write(context_mixing.count_tokens(docs, "text"))
    model = context_mixing.train(docs, "text")
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    n = Counter(w for _, t in rows for w in split(t))
    whole = {}
    for most in (1 << 20, 20):  # all counts broadcast, or most of them joined
        scored, held = context_mixing.score(docs, "text", counts, model, most)
        assert held.total == sum(n.values())
        for r in scored.collect():
            words = split(rows[r.id][1])
            assert (r.n_tokens, r.n_known) == (len(words), len(words))
            assert math.isclose(r.base_score, sum(math.log10((n[w] + 1) / (sum(n.values()) + len(n) + 1)) for w in words), rel_tol=1e-9)
            assert r.score < 0 and r.score >= r.base_score - len(words) * math.log10(2) - 1e-6
            score, bits = whole.setdefault(r.id, (r.score, r.bits_per_byte))
            assert math.isclose(r.score, score, rel_tol=1e-9) and math.isclose(r.bits_per_byte, bits, rel_tol=1e-9)


def test_every_training_text_counts_in_the_bit_predictors(spark):
    rows = texts(30_000, 6)
    model = context_mixing.train(table(spark, list(enumerate(rows))), "text")
    size = len(context_mixing.ORDERS) << model.bits
    zero_one = np.zeros((2, size))
    for data, at in context_mixing._streams(pa.array([t for t in rows if t is not None]), 1 << 15):
        slots, turns, _ = context_mixing.bit_slots(data, at, model.code, model.bits)
        for turn in (0, 1):
            zero_one[turn] += np.bincount(slots[:, turns == turn].ravel(), minlength=size)
    seen = zero_one.any(0)
    assert np.allclose(model.odds[seen], np.log((zero_one[1] + 0.3) / (zero_one[0] + 0.3))[seen], atol=1e-5) and not model.odds[~seen].any()


def test_strict_patterns_and_added_spans(spark):
    # all addresses and numbers are made up for this test
    rng = random.Random(5)
    alphabet = "0123456789" * 3 + "..--  ++()@ab_é\x01\n@@.a"
    rows = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(120))) for _ in range(800)] + ODD + ["x 4539 1488 0343 6467 y", "1" * 5000, "a" * 30_000 + "@b.c"]
    rows += [f"please call ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} now" for _ in range(60)] + [f"order {rng.randrange(1000, 1999)}-{rng.randrange(10, 99)}-{rng.randrange(10, 99)}" for _ in range(60)]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in match.split(".")), "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    more = 0
    for r in pii.find(table(spark, list(enumerate(rows))), "id", "text").collect():
        want = sorted((m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(plain.items()) for m in re.finditer(p, rows[r.id] or "") if passes(kind, m[0]))
        assert [(s.start, s.kind, s.end) for s in r.spans if s.strict] == [(a, kind, b) for a, _, kind, b in want]
        added = [rows[r.id][s.start:s.end] for s in r.spans if not s.strict]
        more += rows[r.id] is not None and "call" in rows[r.id] and len(added)
        assert not (added and rows[r.id].startswith("order"))
    assert more == 60
