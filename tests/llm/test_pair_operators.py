"""Near copies by MinHash, aligned tokens and hard negatives against plain versions, on made-up rows."""

import hashlib
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkflow.llm import documents, hard_negatives, minhash, token_alignment

ODD = [None, "", " \n\t", "a", "A", "a b", "A  b", "é ß 漢字   x", "\x01 \x02", "word " * 3000]


def variants(n: int, seed: int) -> list[str]:
    """Groups of texts that differ in a few words, so that similarities lie on both sides of the limit."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    out = []
    while len(out) < n:
        base = rng.choices(words, k=rng.randrange(2, 80))
        for _ in range(rng.choice((1, 2, 12))):
            out.append(" ".join(w if rng.random() > 0.06 else rng.choice(words) for w in base))
    return out[:n]


def shingles(text: str | None, k: int) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").encode().split()
    return frozenset(tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))) if words else frozenset()


def smallest_reachable(sets: dict, percent: int) -> dict:
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("words, most", [(2, 1000), (5, 3)])
def test_near_copies_by_shingles_equal_all_pairs(spark, words, most):
    texts = variants(400, 3) + ODD + ODD[:5]
    docs = spark.createDataFrame([(f"t{i:04}", t, "x", 1) for i, t in enumerate(texts)], "id string, text string, digest string, n int")
    found = {r["id"]: r for r in minhash.group_near_copies(docs, "id", "text", words, most=most).collect()}
    sets = {f"t{i:04}": shingles(t, words) for i, t in enumerate(texts)}
    first = smallest_reachable(sets, 80)
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {i: (len(sets[i]), first[i], first[i] == i) for i in sets}


def test_near_copies_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (2, "a b c")], "id long, text string")
    rows = minhash.group_near_copies(docs, "id", "text", 2).collect()
    assert sorted((r["component_id"] or 0, r["kept"]) for r in rows) == [(0, True), (2, False), (2, True)]
    assert minhash.group_near_copies(docs.limit(0), "id", "text", 2).count() == 0


def test_sketches_rule_out_no_similar_pair():
    rng = np.random.default_rng(1)
    for n in (3, 40, 700):
        base = rng.integers(0, 1 << 63, n, np.uint64)
        for lost in range(0, n // 5 + 1, max(1, n // 20)):
            sets = [np.unique(base), np.unique(base[lost:])]
            a, b = minhash._sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
            common = len(np.intersect1d(*sets))
            if 100 * common >= 80 * (len(sets[0]) + len(sets[1]) - common):
                assert minhash._may_link(*map(minhash.pa.array, ([a], [b], [len(sets[0])], [len(sets[1])])), 80).to_pylist() == [True]


def test_products_of_sparse_rows_equal_dense_ones():
    rng = np.random.default_rng(2)
    for shape in ((1, 1, 1), (5, 9, 4), (30, 20, 40)):
        a, b = ((rng.random(s) < 0.3).astype(int) for s in (shape[:2], shape[1:]))
        rows = lambda m: token_alignment.Rows(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1])
        out = np.zeros((shape[0], shape[2]), int)
        i, j, n = token_alignment.product(rows(a), rows(b), shape[2])
        out[i, j] = n
        assert (out == a @ b).all() and len(i) == np.count_nonzero(out)
        assert (token_alignment.product(rows(a), rows(b.T).transposed(shape[2]), shape[2])[2] == n).all()


def test_links_of_overlapping_and_grouped_tokens():
    # "abcdef" as abc|d|ef and ab|cd|ef
    a, b = np.array([3, 4, 6]), np.array([2, 4, 6])
    assert list(zip(*(x.tolist() for x in token_alignment.overlaps(a, b)))) == [(0, 0, 2), (0, 1, 1), (1, 1, 1), (2, 2, 2)]
    assert list(zip(*(x.tolist() for x in token_alignment.shared_groups(a, b)))) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]


def plain_alignment(texts: dict, folder: str) -> dict:
    """Each text's row, from the tokenizers' own libraries and one token at a time."""
    import sentencepiece
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    size = lambda i: 1 if two.is_byte(i) else len(two.id_to_piece(i).replace("▁", " ").encode())
    parts, links = {}, {}
    for id_, text in texts.items():
        a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        if "▁" in (text or ""):
            a = b = []
        ends = np.cumsum([len(one.id_to_token(i)) for i in a]), np.cumsum([size(i) for i in b])
        cuts = sorted(set(ends[0].tolist()) & set(ends[1].tolist()))
        parts[id_] = len(a), len(b), [[[i for i, end in zip(ids, e) if low < end <= high] for ids, e in ((a, ends[0]), (b, ends[1]))] for low, high in zip([0, *cuts], cuts)]
        links[id_] = [(x[-1], y[-1]) for x, y in parts[id_][2]]
    counts = Counter(link for found in links.values() for link in found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    line = lambda groups: ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
    return {i: (n_a, n_b, len(g), len(g), sum(counts[x] == most[x[1]] for x in links[i]), sum(counts[x] for x in links[i]),
                hashlib.sha256(line(g).encode()).hexdigest() if g else "") for i, (n_a, n_b, g) in parts.items()}


def test_aligned_tokens_equal_a_plain_version(spark, tmp_path):
    texts = dict(enumerate([*variants(30, 5), *ODD, "<|endoftext|> <s> </s>", "a▁b", "don't  stop\n\n  123456", "x" * 3000, " " * 3000, "naïve 漢字漢字 🙂"]))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in documents.aligned_tokens(spark, str(tmp_path)).collect()}
    assert found == plain_alignment(texts, os.environ["TOKENIZER_DIR"])


def test_long_texts_are_aligned_in_pieces(monkeypatch):
    rng = np.random.default_rng(3)
    a, b = (np.unique(np.append(rng.integers(1, 5000, 1500), 5000)) for _ in range(2))
    whole = token_alignment._ending_together(a, b)
    monkeypatch.setattr(token_alignment, "_PIECE", 64)
    assert all((x == y).all() for x, y in zip(whole, token_alignment._ending_together(a, b)))
    assert (a[whole[0]] == np.intersect1d(a, b)).all()


def plain_negatives(rows: dict, anchors, positives=5, negatives=3) -> set:
    out = set()
    for a in filter(anchors, rows):
        score = lambda i: sum(x * y for x, y in zip(rows[a][1], rows[i][1]))
        order = sorted(rows, key=lambda i: (-score(i), i))
        for p in [i for i in order if i != a and rows[i][0] == rows[a][0]][:positives]:
            inside = [i for i in order if rows[i][0] != rows[a][0] and 50 * score(p) <= 100 * score(i) <= 95 * score(p)]
            out |= {(a, p, rank, i, score(p), score(i)) for rank, i in enumerate(inside[:negatives], 1)}
    return out


@pytest.mark.parametrize("size, per_part", [(40, 200_000), (1 << 30, 150)])
def test_hard_negatives_equal_all_pairs(spark, size, per_part):
    rng = random.Random(size)
    rows = {i: (rng.choice((1, 1, 1, 2, 3)), [rng.randrange(-size, size) for _ in range(3)]) for i in range(500)}
    for i in range(0, 100, 3):
        rows[i] = (rows[i][0], rows[99][1])  # many equal vectors
    rows[7] = (1, [0, 0, 0])
    odd = [(None, 1, [1, 2, 3]), (900, None, [1, 2, 3]), (901, 1, None), (902, 1, [1, None, 2])]
    vectors = spark.createDataFrame([(i, *r) for i, r in rows.items()] + odd + [(3, *rows[3])], "id long, label long, vector array<long>")
    found = hard_negatives.mine(vectors, F.col("id") % 10 == 0, per_part=per_part).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_negatives(rows, lambda i: i % 10 == 0)


def test_hard_negatives_without_rows(spark):
    empty = spark.createDataFrame([], "id long, label long, vector array<long>")
    assert hard_negatives.mine(empty, F.col("id") % 10 == 0).count() == 0
