"""Words that differ by one letter from a more frequent word, and the word that each leads to.

Words stand in a trie of letter counts: letters are dealt to groups, and each level holds how
many letters of one group a word has. One inserted, deleted or replaced letter changes the
counts by at most one surplus and one deficit, so a search through the trie may spend one of
each. Spark deals the words to subtrees by their first levels; a task searches one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshard.llm import words as W
from adshard.session import checkpoint_root, ship_package

LEVELS = 13  # groups of letters
_WIDE = 64  # letters from which on a word is compared by itself
_LEAF = 16  # words that a search compares without going deeper

# The letters A-Z, a-z and U+00C0 to U+00FF fit into one byte each. Frequent letters are parted.
_GROUP = np.arange(256) % LEVELS
_GROUP[[ord(c) for c in "eaisnrtoludcmpgbvhfqyxjkzw"]] = [i % LEVELS for i in range(26)]
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), 0xC3]] = True


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, which of them are letters, start and end of each run of letters, and each text's start."""
    data, text_start = W.utf8(column)
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == 0xC3  # U+00C0 to U+00FF are this byte and one more
    return data, inside, *W.spans(inside, text_start), text_start


def _count(min_letters: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            data, inside, start, end, _ = letter_runs(batch.column("text"))
            counts = pc.value_counts(W.joined(W.lower(data), inside, start, end))
            counts = counts.filter(pc.greater_equal(pc.utf8_length(counts.field("values")), min_letters))
            yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], names=["word", "n"])

    return count


class _Spelled:
    """Words as bytes of one letter each, with their letter counts."""

    def __init__(self, words: pa.Array, n: np.ndarray):
        self.text, self.n = words, n
        self.raw = [w.encode("latin-1") for w in words.to_pylist()]
        self.length = np.fromiter(map(len, self.raw), np.int64, len(self.raw))
        code = np.frombuffer(b"".join(self.raw), np.uint8)
        row = np.repeat(np.arange(len(self.raw)), self.length)
        self.counts = np.bincount(row * LEVELS + _GROUP[code], minlength=len(self.raw) * LEVELS).reshape(-1, LEVELS)
        at = np.arange(len(code)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        short = (self.length <= _WIDE)[row]
        width = int(self.length[self.length <= _WIDE].max(initial=0)) + 1
        self.left = np.zeros((len(self.raw), width), np.uint8)
        self.left[row[short], at[short]] = code[short]
        self.right = np.zeros((len(self.raw), width), np.uint8)
        self.right[row[short], (self.length[row] - 1 - at)[short]] = code[short]


def _one_edit(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + len(a) + 1 - len(b):] == b[i + 1:]


def _verified(a: _Spelled, b: _Spelled, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which of the pairs (word i of a, word j of b) are one edit apart."""
    la, lb = a.length[i], b.length[j]
    near = np.abs(la - lb) <= 1
    wide = (la > _WIDE) | (lb > _WIDE)
    for k in np.flatnonzero(near & wide):
        near[k] = _one_edit(a.raw[i[k]], b.raw[j[k]])
    k = np.flatnonzero(near & ~wide)
    width = min(a.left.shape[1], b.left.shape[1])

    def alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Letters that agree before the first that differs."""
        differs = x[:, :width] != y[:, :width]
        return np.where(differs.any(axis=1), differs.argmax(axis=1), width)

    head = alike(a.left[i[k]], b.left[j[k]])
    tail = alike(a.right[i[k]], b.right[j[k]])
    short, long = np.minimum(la, lb)[k], np.maximum(la, lb)[k]
    near[k] = (np.minimum(head, short) + np.minimum(tail, short) >= long - 1) & ((la != lb)[k] | (head < long))
    return near


def _search(words: _Spelled, order: np.ndarray, guests: _Spelled) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of guests and words whose letter counts differ by one surplus and one deficit at most.

    ``order`` sorts the words by their counts, so each node of the trie is a range of it. The search
    goes depth first; a node is visited once, by all guests that reach it with what they have left.
    """
    counts, once = words.counts[order], np.ones(len(guests.n), np.int64)
    stack = [(0, 0, len(order), np.arange(len(guests.n)), once, once)]
    while stack:
        level, low, high, at, surplus, deficit = stack.pop()
        if level == LEVELS or high - low <= _LEAF:
            change = counts[None, low:high, level:] - guests.counts[at, None, level:]
            fits = (np.maximum(change, 0).sum(axis=2) <= surplus[:, None]) & (np.maximum(-change, 0).sum(axis=2) <= deficit[:, None])
            guest, word = np.nonzero(fits)
            yield at[guest], order[low + word]
            continue
        own = guests.counts[at, level]
        cuts = [low, *(np.flatnonzero(np.diff(counts[low:high, level])) + low + 1).tolist(), high]
        for a, b in zip(cuts[:-1], cuts[1:]):
            change = counts[a, level] - own
            reach = np.flatnonzero((change <= surplus) & (-change <= deficit))
            if len(reach):
                stack.append((level + 1, a, b, at[reach], surplus[reach] - np.maximum(change[reach], 0),
                              deficit[reach] - np.maximum(-change[reach], 0)))


def _visits(levels: int):
    """Each word once for its own subtree, and as a guest for every subtree where near words can be."""
    unit = np.eye(levels, dtype=np.int64)
    none = np.zeros(levels, np.int64)
    moves = [none, *unit, *-unit, *(unit[a] - unit[b] for a in range(levels) for b in range(levels) if a != b)]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _Spelled(batch.column("word"), batch.column("n").to_numpy()).counts[:, :levels]
            for guest, move in [(False, none), *((True, m) for m in moves)]:
                there = counts + move
                real = np.flatnonzero((there >= 0).all(axis=1))
                node = np.zeros(len(real), np.int64)
                for level in range(levels):
                    node = node * 1_000_003 + there[real, level]
                row = pa.array(real)
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.full(len(real), guest)),
                                                  batch.column("word").take(row), batch.column("n").take(row)],
                                                 names=["node", "guest", "word", "n"])

    return visit


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each guest of a subtree the number of near words there, and the most frequent."""
    subtree, stored, words, order = None, [], None, None
    for batch in batches:
        key = [batch.column(c).to_numpy() for c in ("node", "block")]
        guest = batch.column("guest").to_numpy(zero_copy_only=False)
        new = np.zeros(batch.num_rows, bool)
        for c in (*key, guest):
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows] if batch.num_rows else [0]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if (key[0][a], key[1][a]) != subtree:
                subtree, stored, words = (key[0][a], key[1][a]), [], None
            part = batch.slice(a, b - a)
            if not guest[a]:
                stored.append(part)
                continue
            if not stored:
                continue
            if words is None:
                table = pa.Table.from_batches(stored).combine_chunks()
                words = _Spelled(table.column("word").combine_chunks(), table.column("n").to_numpy())
                order = np.lexsort(words.counts.T[::-1])
                rank = np.argsort(np.argsort(np.array(words.raw, object)))  # bytes sort as code points do
            guests = _Spelled(part.column("word"), part.column("n").to_numpy())
            pairs = [(i[hit], j[hit]) for i, j in _search(words, order, guests)
                     if (hit := _verified(guests, words, i, j)).any()]
            if not pairs:
                continue
            i, j = (np.concatenate(x) for x in zip(*pairs))
            best = np.lexsort((rank[j], -words.n[j], i))
            i, j = i[best], j[best]
            first = np.flatnonzero(np.append(True, i[1:] != i[:-1]))
            yield pa.RecordBatch.from_arrays(
                [part.column("word").take(pa.array(i[first])), pa.array(np.diff(np.append(first, len(i)))),
                 pa.array(words.n[j[first]]), words.text.take(pa.array(j[first]))], names=["word", "n_near", "form_n", "form"])


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2,
                      words_per_subtree: int = 20_000) -> DataFrame:
    """The words of all texts, each with the more frequent spelling that it is a variant of.

    ``docs`` has ``text``; other columns are ignored. A word is a longest run of the letters A-Z, a-z
    and U+00C0 to U+00FF, with A-Z in lower case; those of fewer than ``min_letters`` letters or
    ``min_count`` occurrences are left out. Two words are near if one letter inserted, deleted or
    replaced makes them equal. Returns ``word``; ``form``, its most frequent near word (of equally
    frequent ones the first in code-point order) if that is ``ratio`` times as frequent, else null;
    ``root``, where following the forms ends; ``n``; ``n_near``; and ``form_n``. Null texts have no words.

    The number of trie levels dealt out grows with the vocabulary. A subtree of more than
    ``words_per_subtree`` words is searched in several tasks, each with some of its words.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms lead to ever more frequent words")
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    words = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count(min_letters), "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count).checkpoint()
    levels = 2
    while levels < LEVELS and 4 ** levels * words_per_subtree // 2 < words.count():
        levels += 1
    visits = words.mapInArrow(_visits(levels), "node long, guest boolean, word string, n long")
    # One row at most for every ``words_per_subtree`` words.
    large = visits.filter("NOT guest").groupBy("node").agg(F.count(F.lit(1)).alias("size")) \
        .filter(F.col("size") > words_per_subtree).select("node", F.ceil(F.col("size") / words_per_subtree).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.hash("word"), parts)
    dealt = visits.join(F.broadcast(large), "node", "left").select("node", "guest", "word", "n", F.explode(
        F.when(F.col("guest"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))).alias("block"))
    near = dealt.repartition("node", "block").sortWithinPartitions("node", "block", "guest") \
        .mapInArrow(_near, "word string, n_near long, form_n long, form string") \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    leads = F.coalesce(-F.col("best.less") >= ratio * F.col("n"), F.lit(False))
    found = words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n")).checkpoint()

    # Each turn doubles how far a word looks ahead. Counts double at every step, so few turns are needed.
    roots = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        looked = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = looked.select("word", "root")
        if looked.filter("next IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
