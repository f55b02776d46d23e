"""Fuzzy passages that documents share, by chaining and aligning common word runs."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adshard.llm import words as W
from adshard.session import checkpoint_root, ship_package
from adshard.sources.tables import read_table

PART = 4  # equal words on each side of a seed's middle word, which may differ
SEED_WORDS = 2 * PART + 1
ONE_IN = 4  # seeds kept: those whose hash this number divides
SPREAD = 16  # neighbouring seeds on one diagonal lie at most so far apart
LINK = (24, 64)  # words from a seed to the one that it is linked with
PAGE = 128  # words in a stored page
MARGIN = 64  # words around a chain that its alignment may add
REACH = 24  # words that an alignment step may skip
SLACK = 0.15  # how much less alike a stretch may be than the passage as a whole
_SKIP_COST = 0.25  # per word that a chain skips in either document


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A fixed share of all seeds, chosen by their hashes, so equal passages have equal seeds whatever surrounds them."""
    for batch in W.slices(batches):
        w = W.words(batch.column("text"))
        part, first = W.grams(w, PART)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        at = np.arange(len(part)) - first[:-1][text]
        begin = np.flatnonzero(at[PART + 1:] > PART)  # the second part lies in the same text
        value = W.mix(part[begin] * np.uint64(3) + part[begin + PART + 1])
        again = np.zeros(len(value), bool)  # in a run that repeats itself, few seeds are enough
        for back in range(1, min(SPREAD, len(value))):
            again[back:] |= value[back:] == value[:-back]
        keep = (value % np.uint64(ONE_IN) == 0) & (~again | (at[begin] % SPREAD == 0))
        doc = batch.column("doc_id").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(value[keep].view(np.int64)), pa.array(doc[text[begin[keep]]]),
                                          pa.array(at[begin[keep]].astype(np.int32))], names=["seed", "doc_id", "at"])


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words as 16-bit hashes, in pages."""
    for batch in W.slices(batches):
        w = W.words(batch.column("text"))
        counts = w.counts()
        pages = -(-counts // PAGE)
        text = np.repeat(np.arange(len(counts)), pages)
        page = np.arange(len(text)) - np.repeat(np.cumsum(pages) - pages, pages)
        begin = w.first[:-1][text] + page * PAGE
        ends = np.append(begin, len(w.hash)).astype(np.int32) * 2
        short = (w.hash >> np.uint64(48)).astype(np.uint16)
        data = pa.BinaryArray.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(ends), pa.py_buffer(short)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), pa.array(page.astype(np.int32)), data],
                                         names=["doc", "page", "words"])


class _BestBefore:
    """A Fenwick tree that holds, for each prefix of positions, the best score entered there."""

    def __init__(self, size: int):
        self._best = [(0.0, -1)] * (size + 1)

    def enter(self, position: int, score: float, item: int) -> None:
        i = position + 1
        while i < len(self._best):
            if self._best[i][0] < score:
                self._best[i] = (score, item)
            i += i & -i

    def up_to(self, position: int) -> tuple[float, int]:
        best, i = (0.0, -1), position + 1
        while i:
            best = max(best, self._best[i])
            i -= i & -i
        return best


def chains(at: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int, int, list[int]]]:
    """Colinear groups of seed matches as (start, end, other start, other end, anchors) in words.

    The anchors are listed as start and other start in turn.

    ``at`` and ``other`` are a match's positions in two documents, sorted. Matches that
    follow each other at equal distance join to one anchor. An anchor continues the best
    chain that ends before it in both documents, less a cost for each word skipped, if
    that is worth more than starting anew; the tree finds that chain.
    """
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at - other) != 0) | (np.diff(at) > SEED_WORDS + SPREAD)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(at)) - 1
    starts, ends = at[begin].tolist(), (at[last] + SEED_WORDS).tolist()
    other_starts, other_ends = other[begin].tolist(), (other[last] + SEED_WORDS).tolist()
    if len(begin) == 1:
        return [(starts[0], ends[0], other_starts[0], other_ends[0], [starts[0], other_starts[0]])]
    ranks = sorted(set(other_ends))
    tree = _BestBefore(len(ranks))
    by_end = sorted(range(len(begin)), key=ends.__getitem__)
    score, before, entered = [0.0] * len(begin), [-1] * len(begin), 0
    for i in range(len(begin)):  # in order of their starts
        while entered < len(by_end) and ends[by_end[entered]] <= starts[i]:
            j = by_end[entered]
            tree.enter(bisect_left(ranks, other_ends[j]), score[j] + _SKIP_COST * (ends[j] + other_ends[j]), j)
            entered += 1
        best, j = tree.up_to(bisect_left(ranks, other_starts[i] + 1) - 1)
        gain = best - _SKIP_COST * (starts[i] + other_starts[i])
        score[i] = ends[i] - starts[i]
        if j >= 0 and gain > 0:
            score[i] += gain
            before[i] = j
    found, used = [], set()
    for i in sorted(range(len(begin)), key=lambda i: (-score[i], i)):
        if i in used:
            continue
        links = [i]
        while before[links[-1]] >= 0 and before[links[-1]] not in used:
            links.append(before[links[-1]])
        used.update(links)
        anchors = [x for j in reversed(links) for x in (starts[j], other_starts[j])]
        found.append((anchors[0], ends[i], anchors[1], other_ends[i], anchors))
    return found


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for group in W.runs(batches, ["doc_id", "source_id"]):
        doc, source = group.column("doc_id")[0].as_py(), group.column("source_id")[0].as_py()
        rows += [(doc, source, *c) for c in chains(group.column("at").to_numpy(), group.column("source_at").to_numpy())]
        if len(rows) > 10_000:
            yield _batch(rows, _CHAIN)
            rows = []
    if rows:
        yield _batch(rows, _CHAIN)


_CHAIN = pa.schema([(k, pa.int64()) for k in ("doc_id", "source_id", "a", "b", "c", "d")] + [("anchors", pa.list_(pa.int64()))])
_PASSAGE = pa.schema([(k, pa.int64()) for k in (
    "doc_id", "source_id", "start", "end", "source_start", "source_end", "same_words")])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _walk(x: np.ndarray, y: np.ndarray, likeness: float) -> tuple[tuple[int, int, int], tuple[int, int, int]]:
    """How far two word lists run on alike from their starts, with small differences, and the words matched.

    After a difference the walk goes on at the same distance if two words agree within the next few, else at the
    nearest place where four words agree. Each word matched counts for an end, each word passed against it:
    by a little less than ``likeness`` for the first end returned, by ``likeness`` for the second, nearer one.
    """
    i = j = matched = 0
    rates = (likeness - SLACK, likeness)
    best, end = [0.0, 0.0], [(0, 0, 0), (0, 0, 0)]
    while True:
        n = min(len(x) - i, len(y) - j)
        differ = x[i:i + n] != y[j:j + n]
        same = int(np.argmax(differ)) if differ.any() else n
        i, j, matched = i + same, j + same, matched + same
        for k, rate in enumerate(rates):
            gain = matched - rate * max(i, j)
            if gain > best[k] - 1e-9:
                best[k], end[k] = gain, (i, j, matched)
        near = ~differ[same:same + 5]
        pair = np.flatnonzero(near[:-1] & near[1:])
        if len(pair):
            step = int(pair[0])
            i, j, matched = i + step, j + step, matched + int(near[:step].sum())
            continue
        a, b = x[i:i + REACH + 3], y[j:j + REACH + 3]
        if len(a) < 4 or len(b) < 4 or matched - rates[0] * max(i, j) < best[0] - REACH:
            return end[0], end[1]
        a = np.lib.stride_tricks.sliding_window_view(a, 4).copy().view(np.uint64)
        b = np.lib.stride_tricks.sliding_window_view(b, 4).copy().view(np.uint64)
        p, q = np.nonzero(a == b.T)
        if not len(p):
            return end[0], end[1]
        nearest = int(np.argmin(p + q))
        i, j = i + int(p[nearest]), j + int(q[nearest])


def _aligned(min_words: int, likeness: float):
    """The passages that chains grow to, from the words of both documents around them."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for group in W.runs(batches, ["doc_id", "source_id", "a", "c"]):
            doc, source, anchors = (group.column(k)[0].as_py() for k in ("doc_id", "source_id", "anchors"))
            side, page = group.column("side").to_numpy(), group.column("page").to_numpy()
            text = group.column("words").to_pylist()
            parts = []
            for s in (0, 1):  # rows that repeat a document repeat its pages
                own = {int(page[i]): text[i] for i in np.flatnonzero(side == s)}
                parts.append((min(own, default=0) * PAGE, np.frombuffer(b"".join(own[k] for k in sorted(own)), np.uint16)))
            (low, x), (other_low, y) = parts
            done = -1
            for a, c in zip(anchors[::2], anchors[1::2]):
                if a < done:
                    continue
                forth = _walk(x[a - low:], y[c - other_low:], likeness)
                back = _walk(x[:a - low][::-1], y[:c - other_low][::-1], likeness)
                # The longer passage counts if it is alike enough as a whole.
                for (ahead, other_ahead, right), (behind, other_behind, left) in zip(forth, back):
                    if left + right >= likeness * max(ahead + behind, other_ahead + other_behind) - 1e-9:
                        break
                done = a + ahead
                if behind + ahead >= min_words:
                    rows.append((doc, source, a - behind, done, c - other_behind, c + other_ahead, left + right))
        if rows:
            yield _batch(rows, _PASSAGE)

    return align


def _with_first(seeds: DataFrame) -> DataFrame:
    """The seeds that several documents have, with the first of these documents and the seed's place there."""
    first = seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("o"), F.max("doc_id").alias("last")) \
        .filter("last <> o.doc_id").select("seed", F.col("o.doc_id").alias("source_id"), F.col("o.at").alias("source_at"))
    return seeds.join(first, "seed")


def _passages(seeds: DataFrame, pages: DataFrame, min_words: int, likeness: float) -> DataFrame:
    """Chain the seeds that each two documents share and align the texts around the chains."""
    order = ["doc_id", "source_id", "at", "source_at"]
    chained = seeds.filter("doc_id <> source_id").select(*order).repartition("doc_id").sortWithinPartitions(*order).mapInArrow(
        _chained, "doc_id long, source_id long, a long, b long, c long, d long, anchors array<long>").checkpoint()

    def pages_of(start: str, end: str):
        return F.sequence(F.floor(F.greatest(F.col(start) - MARGIN, F.lit(0)) / PAGE).cast("int"),
                          F.floor((F.col(end) + MARGIN) / PAGE).cast("int"))

    wanted = chained.select("*", F.col("doc_id").alias("doc"), F.lit(0).alias("side"), F.explode(pages_of("a", "b")).alias("page")) \
        .unionByName(chained.select("*", F.col("source_id").alias("doc"), F.lit(1).alias("side"),
                                    F.explode(pages_of("c", "d")).alias("page")))
    return wanted.join(pages, ["doc", "page"]).repartition("doc_id", "source_id") \
        .sortWithinPartitions("doc_id", "source_id", "a", "c") \
        .mapInArrow(_aligned(min_words, likeness), "doc_id long, source_id long, start long, end long, "
                    "source_start long, source_end long, same_words long").distinct().checkpoint()


def repeated_passages(docs: DataFrame, min_words: int = 50, likeness: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with one of a smaller id.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``source_id``, the passage's words ``start`` to ``end`` (exclusive, from 0), where
    it stands in the source, and ``same_words``, the number of words that agree, at least
    ``likeness`` of the passage. Passages of a document may overlap if it shares them with several.

    A seed is nine words of which the middle one may differ, so texts in which every fifth word is
    replaced still share seeds. Seeds are matched with the first document that has them, so a
    passage in n documents gives n - 1 results, not all pairs. If earlier documents hold only parts of
    a passage, its seeds lead to them instead; so what no passage covers is matched once more by
    pairs of seeds that stand some way apart, with the first document that has both.

    Null and short texts have no passages; rows with a null id are left out; rows that repeat an id
    count as one document.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .filter("doc_id IS NOT NULL")
    pages = texts.mapInArrow(_pages, "doc long, page int, words binary")
    repeated = _with_first(texts.mapInArrow(_seeds, "seed long, doc_id long, at int")).checkpoint()
    found = _passages(repeated, pages, min_words, likeness)

    covered = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("covered"))
    left = repeated.join(covered, "doc_id", "left").filter(
        "covered IS NULL OR NOT exists(covered, c -> at >= c.start AND at < c.end)").select("seed", "doc_id", "at").distinct()
    ahead = F.first("seed").over(Window.partitionBy("doc_id").orderBy("at").rangeBetween(*LINK))
    linked = left.withColumn("other", ahead).filter("other IS NOT NULL").select(F.xxhash64("seed", "other").alias("seed"), "doc_id", "at")
    return found.unionByName(_passages(_with_first(linked), pages, min_words, likeness))


_CUTS = "_repeated_word_ranges"


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the word ranges in the column ``_CUTS``, each from its first word to the next kept one."""
    for batch in W.slices(batches):
        w = W.words(batch.column("text"))
        kept = []
        for i, (text, cuts) in enumerate(zip(batch.column("text").to_pylist(), batch.column(_CUTS).to_pylist())):
            if not text or not cuts:
                kept.append(text)
                continue
            raw, base = text.encode("utf-8"), w.text_start[i]
            start, end = w.start[w.first[i]:w.first[i + 1]] - base, w.end[w.first[i]:w.first[i + 1]] - base
            out, at = [], 0
            for cut in sorted((c["start"], min(c["end"], len(start))) for c in cuts):
                if cut[0] >= cut[1]:
                    continue
                out.append(raw[at:max(at, int(start[cut[0]]))])
                at = max(at, int(start[cut[1]]) if cut[1] < len(start) else len(raw))
            kept.append(b"".join([*out, raw[at:]]).decode("utf-8"))
        columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != _CUTS}
        columns["text"] = pa.array(kept, batch.schema.field("text").type)
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with each repeated passage left only where it stands first; ``n_chars``, if there, follows the text."""
    found = repeated_passages(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias(_CUTS))
    joined = docs.join(found, "doc_id", "left").select(*docs.columns, _CUTS)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    kept = joined.mapInArrow(_without, schema)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return repeated_passages(read_table(spark, root, "documents"))
