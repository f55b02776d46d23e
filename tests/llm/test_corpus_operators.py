"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adshard.llm import (byte_bpe, fingerprints, ngram_join, packing, passages, personal_data, quality, toxicity, url_filter,
                         vector_search)

# Column names that the operators use inside.
CLASHING = "key long, block long, found string, strict string, guest string, label int, cuts int, length int"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def table(spark, texts, first_id=1):
    rows = [(i, t, None, "s", None if t is None else len(t), 1, 2, "f", "s", "g", 3, 4, 5) for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n):
    """``n`` made-up words."""
    return [rng.choice("ba ke lo mi nu sa te vo".split()) + rng.choice("ra li no du".split()) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Texts with exact, near and partial copies of each other, and odd ones."""
    rng = random.Random(4)
    base = prose(rng, 120)
    near = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in (3, 50, 90)]
    shared = prose(rng, 70)
    parts = [" ".join([*prose(rng, 60), *shared, *prose(rng, 40)]) for _ in range(3)]
    broken = " ".join([*prose(rng, 30), *shared[:30], "inserted", *shared[30:], *prose(rng, 30)])
    return [" ".join(base), " ".join(base), *near, *parts, broken, " ".join(prose(rng, 150)), None, "", " \n", "one two", "One, two!"]


def word_list(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())


def test_ngram_join_finds_all_links(spark, corpus):
    def grams(text):
        w = word_list(text)
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: grams(t) for i, t in enumerate(corpus, 1)}

    def linked(a, b):
        return a == b or len(a & b) >= 0.8 * len(a | b)

    docs = table(spark, corpus).union(table(spark, corpus[:1]))  # a repeated row counts once
    for limits in ({}, {"block_docs": 2}):  # in one block, and over pairs of blocks
        got = {r.doc_id: r for r in ngram_join.ngram_jaccard_join(docs, **limits).collect()}
        assert {i: r.n_links for i, r in got.items()} == {
            i: sum(linked(a, b) for j, b in sets.items() if j != i) for i, a in sets.items()}
        assert [got[i].class_id for i in range(1, 6)] == [1] * 5
        assert [got[i].class_id for i in range(11, 16)] == [11, 11, 11, 14, 14]
    assert ngram_join.ngram_jaccard_join(docs.limit(0)).count() == 0


def test_bands_reach_their_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 160
    with pytest.raises(ValueError):
        ngram_join.choose_bands(0.01, 0.999)


def test_passages_cover_shared_text(spark, corpus):
    docs = table(spark, corpus)
    got = {(r.doc_id, r.source_id): r for r in passages.repeated_passages(docs).collect()}
    for doc in (7, 8):
        assert (got[doc, 6].start, got[doc, 6].end) == (60, 130)
    assert (got[9, 6].start, got[9, 6].end, got[9, 6].same_words) == (30, 101, 70)
    assert {d for d, _ in got} == {2, 3, 4, 5, 7, 8, 9}
    kept = {r.doc_id: r for r in passages.remove_repeated_passages(spark, docs, "").collect()}
    assert kept[7].text.split() == corpus[6].split()[:60] + corpus[6].split()[130:] and kept[7].n_chars == len(kept[7].text)
    assert kept[6].text == corpus[5] and kept[11].text is None and kept[2].text == "" and kept[7].cuts == 4
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_chains_follow_the_best_order():
    at, n = np.array([0, 10, 20, 200, 210]), passages.SEED_WORDS
    assert [c[:4] for c in passages.chains(at, at + 5)] == [(0, 20 + n, 5, 25 + n), (200, 210 + n, 205, 215 + n)]
    # A gap of a few words is bridged, a match out of order is not.
    assert [c[:4] for c in passages.chains(np.array([0, 10, 22, 24]), np.array([0, 10, 26, 3]))][0] == (0, 22 + n, 0, 26 + n)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def thue_morse(first):
    """Two words of 2,048 letters with equal polynomial hashes for every base."""
    return "".join("ab"[(bin(i).count("1") + first) % 2] for i in range(2048))


ODD_TEXTS = [f"{thue_morse(0)} x", f"{thue_morse(1)} x", thue_morse(0), None, "", "'s it's 'S ''re 'll'd", " a  b \n\n c\t", "日本語 ١٢ ² é ſ", "x" * 5000, "\r\n ", "<|endoftext|> a", "a\x1cb\x85c\xa0d"]


def test_bpe_matches_its_library(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    alphabet = ["'", "'s", "'re", " ", "  ", "\n", "a", "B", "é", "9", "!", "　", "the", "ing", "\r\n", "_", "😀"]
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(2000)]
    for r in byte_bpe.encode_documents(table(spark, texts), path, keep_ids=True).collect():
        text = texts[r.doc_id - 1] or ""
        ids = library.encode_ordinary(text)
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_perfect_hash_has_no_gaps():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(byte_bpe.PerfectHash(keys)(keys)) == list(range(5000))


def test_packing_keeps_every_token(spark, tokenizer_dir):
    path, rng = f"{tokenizer_dir}/byte_bpe_50k.json", random.Random(2)
    texts = ODD_TEXTS + [" ".join(prose(rng, rng.randrange(1, 60))) for _ in range(80)]
    rows = packing.pack(packing.tokenize_and_cut(table(spark, texts), path, limit=64, keep_ids=True), limit=64).collect()
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    sequences = {}
    for i, text in enumerate(texts, 1):
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], np.uint32), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece):
            own = ids[r.start:r.start + r.length]
            assert r.start == at and zlib.crc32(own) == r.ids_crc32 and np.frombuffer(r.ids, np.uint16).tolist() == own.tolist()
            assert r.length == 64 or r.piece == 0
            at += r.length
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    for placed in sequences.values():
        ends = [0, *(a + n for a, n in sorted(placed))]
        assert [a for a, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1


def test_plan_prefers_exact_fits():
    counts = np.zeros(11, np.int64)
    counts[[7, 6, 5, 3, 2, 1]] = [2, 1, 1, 1, 2, 2]
    assert packing.plan_sequences(counts, 10) == [((7, 3), 1), ((7, 2, 1), 1), ((6, 2, 1), 1), ((5,), 1)]


def test_url_rules(spark):
    urls = ["http://a.com/x", "HTTP://WWW.Example.COM/en/a?b", "x://example.com/en/", "http://fr.net/fr/x#y", "http://net/es", "http://a.com",
            "http://a.com:80/", "ftp://mycom/", None, "no scheme", "://", "http://a.b.example.com/en/://c"]
    want = ["com/", "www.example.com/en/", "example.com/en/", "net/fr/", None, None, None, None, None, None, None, "example.com/en/"]
    docs = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(urls)] * 3, "page_id long, url string, html string, block int")
    rules = spark.createDataFrame([*url_filter.STANDARD_RULES, (None, "a", "/")], "verdict string, host string, path string")
    for rows_per_block in (100, 4):
        got = url_filter.judge_urls(docs, rules, rows_per_block=rows_per_block).collect()
        assert sorted((r.page_id, r.rule or "") for r in got) == sorted((i, w or "") for i, w in enumerate(want) for _ in range(3))
    assert {(r.page_id, r.host, r.path, r.verdict) for r in got} >= {
        (1, "www.example.com", "/en/a", "allow"), (2, "example.com", "/en/", "block"), (5, "a.com", "", "allow"), (8, "", "", "allow")}
    assert url_filter.judge_urls(docs.limit(0), rules).count() == 0


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=6).round(2).tolist() for i in range(1, 301)}
    vectors[200] = vectors[7]
    odd = [(400, None), (500, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (600, [float("nan")] * 6), (700, [float("inf")] * 6), (800, []), (900, [1.0, 2.0])]
    docs = spark.createDataFrame([*vectors.items(), (7, vectors[7]), *odd], "vec_id long, embedding array<double>")
    got = vector_search.top_k_inner_product(docs, F.col("vec_id") % 100 == 0, k=5, block_rows=64, block_queries=2)
    whole = {i: np.floor(np.array(v) * 1024).astype(np.int64) for i, v in vectors.items()}
    want = []
    for q in (100, 200, 300):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == want
    assert vector_search.top_k_inner_product(docs.limit(0), F.lit(True)).count() == 0


def test_fingerprints_count_common_paragraphs(spark):
    rng = random.Random(5)
    texts = [None, "", "One. Two. Three. Four.", "a\n\nb\na"] + [
        "\n".join(" ".join(prose(rng, 30)) for _ in range(n)) for n in (1, 8, 40, 300)]
    texts.append(texts[-2])
    got = {r.doc_id: r for r in fingerprints.compare_versions(table(spark, texts), rows_per_block=2).collect()}

    def parts(text):
        return {p for p in re.split(r"[\n.!?]+", text) if p}

    def alike(a, b):
        return 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1

    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        r = got[i + 1]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == pytest.approx(alike(parts(text), parts(edited)))
        assert r.near_next == pytest.approx(alike(parts(text), parts(after)))
    assert got[7].fingerprint == got[9].fingerprint != got[8].fingerprint
    assert fingerprints.compare_versions(table(spark, ["a"]).limit(0)).count() == 0


def test_fingerprints_with_far_and_missing_ids(spark):
    texts = ["a\nb", "b\nc", "d", "a\nb\nc\nd"]
    ids = [None, 5, 6, 1 << 62]
    rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    got = {r.doc_id: r.near_next for r in fingerprints.compare_versions(rows, rows_per_block=1).collect()}
    assert got == pytest.approx({None: 0.5, 5: 0, 6: 0.4, 1 << 62: 2 / 3})
    nameless = fingerprints.compare_versions(rows.selectExpr("CAST(NULL AS long) AS doc_id", "text")).collect()
    assert len(nameless) == 4 and all(r.edited_sha256 and r.near_next is not None for r in nameless)


def test_larger_sketches_recover_all_differences(spark):
    rng = random.Random(8)
    sizes = [(0, 20, 0), (30, 30, 0), (500, 400, 900), (3000, 10, 50), (6000, 7000, 0)]  # only in one, only in the other, shared
    rows = []
    for i, (a, b, shared) in enumerate(sizes):
        words = [str(rng.random()) for _ in range(a + b + shared)]
        rows.append((i, "\n".join(words[:a + shared]), "\n".join(words[a:])))
    found = spark.createDataFrame(rows, "id int, x string, y string").selectExpr(
        "id", f"{fingerprints.paragraphs('x')} AS a", f"{fingerprints.paragraphs('y')} AS b") \
        .selectExpr("id", f"{fingerprints.differing('a', 'b')} AS n", "size(array_except(a, b)) + size(array_except(b, a)) AS want").collect()
    assert len(found) == len(sizes) and all(r.n == r.want for r in found)


def test_fingerprints_of_short_and_long_versions_agree(spark):
    rng = random.Random(6)
    sentences = [" ".join(prose(rng, 10)) + "." for _ in range(25)]
    texts = ["".join(sentences), "".join(sentences[:12]), ""]  # the long text's edited version keeps three quarters of it
    assert len(texts[0]) > 1300 and len(texts[1]) < 1000
    got = {r.doc_id: r for r in fingerprints.compare_versions(table(spark, texts)).collect()}
    assert got[1].near_next == pytest.approx(24 / 37) and got[1].near_edited > 0.6


# Made-up personal data.
PERSONAL = ["a@b.com@c.d x@y.z-+q@w.e.r é@é.com", "1.2.3.4.5 256.1.1.1 0001.2.3.4", "4111 1111 1111 1111, 4111-1111-1111-1112, 4242424242424242",
            "+1 (555) 123-4567 +1-- 2 +++12345678 +12 34", None, "", "9" * 3000, "a" * 20000, "日1.1.1.1日😀+4412345678", "a@b.c" * 50]
FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")), "phone": 8 <= len(digits) <= 15}[kind]


def test_strict_personal_data(spark):
    got = {r.doc_id: r for r in personal_data.personal_data_report(table(spark, PERSONAL)).collect()}
    for i, text in enumerate(PERSONAL, 1):
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in FORMATS.items() for m in re.finditer(p, text or "") if is_valid(k, m[0])]
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) - set(got[i].spans.split(",")) <= {""}
    masked = {r.doc_id: r for r in personal_data.redact_documents(spark, table(spark, PERSONAL), "").collect()}
    assert masked[9].text == "日[IP]日😀[PHONE]" and masked[9].n_chars == 14 and masked[9].found == "f" and masked[5].text is None


def test_trees_accept_other_spellings(spark):
    texts = [f"write to user{i}@mail{i % 7}.com or call +1 ({200 + i}) 555-{1000 + i} now" for i in range(60)]
    texts += ["write to joe (at) mail (dot) com now", "order 12/30/2020 of 1000 units"]
    got = {r.doc_id: r for r in personal_data.personal_data_report(table(spark, texts)).collect()}
    assert got[61].spans == "email:9:32" and got[61].n_email == 0 and got[62].spans == ""


def test_loose_addresses_with_a_plain_at_sign(spark):
    # Made-up addresses; no text holds a bracketed "at".
    texts = [f"write to user{i}@mail{i % 7}.com now" for i in range(60)]
    texts += ["write to jane.doe @ example.com now", "write to jane@example [dot] com now"]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(table(spark, texts)).collect()}
    assert (got[61], got[62]) == ("email:9:31", "email:9:31")


def test_addresses_of_one_spelling_are_found(spark):
    # Made-up addresses: more in a loose spelling than in the strict one, and near misses.
    texts = [f"write to user{i}@mail{i % 7}.com now" for i in range(20)]
    texts += [f"write to name{i} (at) host{i % 5} (dot) org now" for i in range(60)] + [f"look {i} @ this . then go" for i in range(20)]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(table(spark, texts)).collect()}
    assert sum(got[i].startswith("email:9:") for i in range(21, 81)) >= 54
    assert not any(got[i] for i in range(81, 101))


def test_rare_kinds_are_learned(spark):
    # Made-up numbers: one text in 200 has a phone number in the strict format.
    texts = [f"order {i} of {i % 9} units" for i in range(3980)]
    texts += [f"please call +1 ({200 + i}) 555-{1000 + i} now" for i in range(20)]
    decide = personal_data.train(table(spark, texts), max_documents=40)
    assert decide["phone"] != "false" and decide["card"] == "false"


def held_out_accuracy(rows, labels):
    known = {r.doc_id: r[1] for r in labels.collect() if r[1] is not None}
    own = [(known[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in known]
    return [np.mean([p == y for y, p in own if y == side]) for side in (0, 1)]


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    low, good = held_out_accuracy(quality.score_quality(docs, labels).collect(), labels.select("doc_id", "quality"))
    assert low > 0.9 and good > 0.99


def test_toxicity_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    clean, toxic = held_out_accuracy(toxicity.score_toxicity(docs, labels).collect(), labels.select("doc_id", "toxic"))
    assert clean > 0.98 and toxic > 0.85


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity])
def test_classifiers_score_odd_rows(spark, score):
    docs = table(spark, [None, "", "!!!", "word " * 3000, "fine text"])
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (4, 0, 1), (5, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        rows = score(docs, known).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert score(docs.limit(0), labels).count() == 0


def test_network_slopes_match_differences(monkeypatch):
    monkeypatch.setattr(toxicity, "_WINDOW", 7)
    rng, network = np.random.default_rng(0), toxicity.GatedNetwork()
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    x, label = rng.normal(size=(5, 7, 3)), np.array([0, 1, 1, 0, 1.0])

    def loss():
        z = network.logits(x.reshape(-1, 3), np.arange(35).reshape(5, 7)).astype(np.float64)
        return np.mean(np.log1p(np.exp(z)) - label * z)

    for name, slope in network.gradients(x, label).items():
        p, i = network.p[name], (0,) * slope.ndim
        kept, ends = p[i], []
        for step in (0.01, -0.01):
            p[i] = kept + step
            ends.append(loss())
        p[i] = kept
        assert slope[i] == pytest.approx((ends[0] - ends[1]) / 0.02, abs=1e-5)


def test_fuzzy_and_split_passages_are_found(spark):
    rng = random.Random(11)
    docs, wanted, clean = [], {}, set()

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    def add(text, want=None):
        docs.append(" ".join(text))
        if want:
            wanted[len(docs)] = want
        else:
            clean.add(len(docs))

    for every in (5, 6, 8, 10, 12) * 12:  # at least 80 of 100 words agree
        own = words(99)
        add([*words(30), *own, *words(30)])
        add([*words(40), *(f"other{rng.randrange(10 ** 9)}" if i % every == every - 1 else w for i, w in enumerate(own)), *words(20)], (40, 139))
    for _ in range(30):  # earlier documents have one half each
        own = words(70)
        add([*words(30), *own[:35], *words(30)])
        add([*words(30), *own[35:], *words(30)])
        add([*words(30), *own, *words(20)])
        add([*words(25), *own, *words(25)], (25, 95))
    got = {}
    for r in passages.repeated_passages(table(spark, docs)).collect():
        got.setdefault(r.doc_id, []).append((r.start, r.end))
    assert not clean & set(got)
    covered = [any(min(b, d) - max(a, c) >= 0.9 * (d - c) for a, b in got.get(i, [])) for i, (c, d) in wanted.items()]
    assert np.mean(covered) > 0.9 and all(covered[60:])
