"""Resampling, exact copies and spelling variants against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from adshard.llm import exact_dedup, importance, spelling
from adshard.llm.checksums import crc32_spans
from adshard.session import work_dir

CLASHING = "digest string, keep_id string, n long, word string, features string, rank int, node int, _kept_id int"
SCHEMA = f"doc_id long, text string, {CLASHING}"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", 1, "c", "d", 2, 3, 4) for i, t in rows], SCHEMA)


def test_checksums_match_zlib():
    rng = np.random.default_rng(2)
    data = rng.integers(0, 256, 5000).astype(np.uint8)
    start = rng.integers(0, 4800, 300)
    end = start + rng.integers(0, 200, 300)
    before = crc32_spans(data, start[::-1], end[::-1])
    got = crc32_spans(data, start, end, before)
    assert got.tolist() == [zlib.crc32(data[a:b], int(c)) for a, b, c in zip(start, end, before)]


def resampled(docs, target, percent, min_words, pairs, buckets):
    """``resample``, word by word."""
    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        grams = words + ([f"{a} {b}" for a, b in zip(words, words[1:])] if pairs else [])
        return len(words), [zlib.crc32(g.encode()) % buckets for g in grams]

    own = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for *_, f in own for b in f), Counter(b for x in target for b in features(x)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    rows, fit = {}, []
    for i, n_words, f in own:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets)))) for b in f)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        if n_words >= min_words:
            fit.append(i)
    fit.sort(key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(fit[:percent * len(fit) // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("pairs", [False, True])
def test_resampling_matches_brute_force(spark, pairs):
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "é", "ÀB", "x1", "日本", "z" * 90, *(f"w{i}" for i in range(60))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(150)]
    docs = list(enumerate([*texts, None, "", "--", "of, the;of", texts[0]], 1))
    target = [*texts[:3], None]
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    for head_size in (5, 1000):  # most features in the tail, and none
        got = importance.resample(table(spark, docs), wanted, percent=30, min_words=10, pairs=pairs, buckets=500, head_size=head_size)
        assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == resampled(docs, target, 30, 10, pairs, 500)


def test_resampling_of_odd_tables(spark):
    docs = table(spark, [(None, "a b c"), (1, "a b c"), (1, "a b c")])
    rows = importance.resample(docs, docs.limit(0), percent=100, min_words=1).collect()
    assert sorted((r.doc_id or 0, r["rank"]) for r in rows if r["rank"]) == [(1, 1), (1, 2)]
    assert [r.score for r in rows if r.doc_id is None] == [None]
    assert importance.resample(docs.limit(0), docs).count() == 0


def test_index_keeps_one_document_per_text(spark):
    path = work_dir(spark, "index")
    first = table(spark, [(1, "a"), (2, None), (3, "a"), (4, ""), (5, "A"), (6, "long " * 5000), (None, "x")])

    def look(docs):
        return {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.index_documents(docs, path, buckets=4).collect()}

    def row(i, keep, n, text):
        return i, keep, n, i == keep, hashlib.sha256(text.encode()).hexdigest()

    want = {row(1, 3, 2, "a"), row(3, 3, 2, "a"), row(2, 4, 2, ""), row(4, 4, 2, ""), row(5, 5, 1, "A"),
            row(6, 6, 1, "long " * 5000), row(None, None, 1, "x")}
    assert look(first) == want
    assert look(first) == want  # the same documents again
    later = table(spark, [(7, "a"), (8, "new"), (9, "new")])
    assert look(later) == {row(7, 3, 1, "a"), row(8, 9, 2, "new"), row(9, 9, 2, "new")}
    assert [r.doc_id for r in exact_dedup.new_documents(table(spark, [(10, "new"), (11, "newer")]), path, buckets=4).collect()] == [11]
    assert look(first.limit(0)) == set()


def test_many_copies_of_one_text(spark):
    docs = table(spark, [(i, "same" if i % 3 else f"own {i}") for i in range(3000)])
    rows = exact_dedup.index_documents(docs, work_dir(spark, "index"), buckets=4).collect()
    assert len(rows) == 3000 and {(r.keep_id, r.group_size) for r in rows if r.doc_id % 3} == {(2999, 2000)}
    assert all(r.kept and r.group_size == 1 for r in rows if r.doc_id % 3 == 0)


def near_words(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
            | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(8)
    stems = ["letters", "better", "butter", "réglé", "ÀÿÖab", "aaaaa", "aaaaaa", "q" * 80]
    words = []
    for stem in stems:
        for _ in range(60):
            i = rng.randrange(len(stem) + 1)
            typo = stem[:i] + rng.choice(["", "", "a", "é"]) + stem[i + rng.randrange(2):]
            words += [typo] * rng.choice([1, 2, 3, 3, 9, 20, 45])
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) + "日x1" for i in range(0, len(words), 50)] + [None, "", "BETTER-better"]
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    alphabet, near, form = set("".join(n)), {}, {}
    for w in n:
        near[w] = near_words(w, alphabet) & n.keys()
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        if best and n[best] >= 2 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    docs = table(spark, enumerate(texts))
    for words_per_subtree in (20_000, 10):  # few subtrees, and many of several blocks
        assert {tuple(r) for r in spelling.spelling_variants(docs, words_per_subtree=words_per_subtree).collect()} == want
    assert len(form) > 20 and spelling.spelling_variants(docs.limit(0)).count() == 0
