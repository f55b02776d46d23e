"""Document fingerprints that tell how many paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup sketch of a text's paragraph digests: each
digest is added to three of its cells. Subtracting two sketches cancels what the versions
share; peeling then recovers the rest, cell by cell. Everything is Spark SQL on columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adshard.session import checkpoint_root
from adshard.sources.tables import read_table

_WIDTH = 16  # cells in each of the three rows of a fingerprint
_QUANTILES = 200  # ranges of ids with about equally many documents

# A digest is a 30-bit hash of a paragraph, followed by 14 bits that check it, under a leading 1.
_MARK = 1 << 44
_CHECK = "(xxhash64({0}) & 16383L)"


def paragraphs(text: str) -> str:
    """SQL for the distinct digests of a text's paragraphs, which end at line breaks and sentence ends.

    Texts of any length are cut alike, so that a short and a long version keep what they share.
    """
    parts = f"split({text}, '[\\n.!?]+')"
    hashes = f"transform(filter({parts}, p -> p <> ''), p -> xxhash64(p) & 1073741823L)"
    return f"array_distinct(transform({hashes}, h -> {_MARK}L + shiftleft(h, 14) + {_CHECK.format('h')}))"


def _in_cell(digest: str, cell: str) -> str:
    """Each row of cells places a digest by ten other bits."""
    row = f"14 + 10 * cast({cell} div {_WIDTH} AS int)"
    return f"((shiftright(abs({digest}), {row}) & {_WIDTH - 1}) = ({cell} & {_WIDTH - 1}))"


def sketch(digests: str) -> str:
    """SQL for the cells of a sketch: in each the sum of the digests that belong to it.

    A row's digests are dealt to quarters first, so that each cell looks through a quarter of them.
    """
    def row(shift: int) -> str:
        quarters = f"transform(sequence(0, {_WIDTH - 1}, {_WIDTH // 4}), q -> filter({digests}, d -> (shiftright(d, {shift}) & {_WIDTH - _WIDTH // 4}) = q))"
        return (f"flatten(transform({quarters}, (part, i) -> transform(sequence(i * {_WIDTH // 4}, i * {_WIDTH // 4} + {_WIDTH // 4 - 1}), "
                f"c -> aggregate(part, 0L, (t, d) -> if((shiftright(d, {shift}) & {_WIDTH - 1}) = c, t + d, t)))))")

    return f"concat({', '.join(row(14 + 10 * r) for r in range(3))})"


def peeled(difference: str, rounds: int = 12) -> str:
    """SQL for how many digests a difference of sketches holds; null if some cannot be recovered.

    A cell with a valid digest, added or subtracted, holds nothing else. The digest is
    counted and taken out of all its cells, which may lay bare others.
    """
    valid = (f"abs(x) >= {_MARK}L AND abs(x) < {2 * _MARK}L "
             f"AND (abs(x) & 16383L) = {_CHECK.format('(shiftright(abs(x), 14) & 1073741823L)')}")
    taken = f"transform(s.cells, (x, c) -> aggregate(b, x, (r, d) -> if({_in_cell('d', 'c')}, r - d, r)))"
    turn = (f"transform(array(array_distinct(filter(s.cells, x -> {valid}))), b -> if(size(b) = 0, s, "
            f"named_struct('cells', {taken}, 'found', s.found + size(b))))[0]")
    return (f"aggregate(sequence(1, {rounds}), named_struct('cells', {difference}, 'found', 0), (s, i) -> {turn}, "
            "s -> if(forall(s.cells, x -> x = 0L), s.found, NULL))")


def _minus(a: str, b: str) -> str:
    return f"zip_with({a}, {b}, (x, y) -> x - y)"


def _dealt(digests: str, parts: str, turn: str) -> str:
    """SQL for digests dealt to ``parts`` * ``parts`` blocks, by other hashes in each turn."""
    hashed = f"transform({digests}, d -> named_struct('d', d, 'h', xxhash64(d, {turn})))"
    coarse = f"transform(array({hashed}), hashed -> transform(sequence(0, {parts} - 1), i -> filter(hashed, r -> pmod(r.h, {parts}) = i)))[0]"
    fine = f"transform(sequence(0, {parts} - 1), j -> transform(filter(part, r -> pmod(shiftright(r.h, 32), {parts}) = j), r -> r.d))"
    return f"flatten(transform({coarse}, part -> {fine}))"


def differing(a: str, b: str, turns: int = 30) -> str:
    """SQL for how many digests two texts do not share, from larger and larger sketches of both.

    A larger sketch has a block of cells for about every 16 digests. What cannot be recovered from its
    block is sketched again in the next turn, in more blocks than it needs and among other digests. Each turn
    recovers nearly all that is left.
    """
    blocks = (f"zip_with({_dealt('s.a', 's.parts', 'turn')}, {_dealt('s.b', 's.parts', 'turn')}, (mine, other) -> "
              f"named_struct('a', mine, 'b', other, 'n', {peeled(_minus(sketch('mine'), sketch('other')))}))")
    left = {side: f"flatten(transform(filter(blocks, k -> k.n IS NULL), k -> k.{side}))" for side in "ab"}
    parts = "greatest(2, cast(ceil(sqrt((size({0}) + size({1})) / 16)) AS int))"
    step = (f"transform(array({blocks}), blocks -> named_struct('a', {left['a']}, 'b', {left['b']}, "
            f"'parts', {parts.format(left['a'], left['b'])} + turn, 'found', s.found + aggregate(blocks, 0, (n, k) -> n + coalesce(k.n, 0))))[0]")
    return (f"aggregate(sequence(1, {turns}), named_struct('a', {a}, 'b', {b}, 'parts', {parts.format(a, b)}, 'found', 0), "
            f"(s, turn) -> if(size(s.a) + size(s.b) = 0, s, {step}), s -> s.found)")


def likeness(a: str, b: str) -> str:
    """SQL for the share of paragraphs that two texts have in common, from 0 to 1.

    ``a`` and ``b`` are columns with ``digests`` and ``cells``. Where texts differ in more paragraphs than
    the fingerprints' cells can tell apart, larger sketches of both are compared.
    """
    both = f"(size({a}.digests) + size({b}.digests))"
    apart = f"coalesce({peeled(_minus(f'{a}.cells', f'{b}.cells'))}, {differing(f'{a}.digests', f'{b}.digests')})"
    return f"if({both} = 0, 1D, 1D - {apart} / {both})"


def _printed(text: str, side: str) -> str:
    """SQL for a fingerprint as text: a hash of the whole text and the cells."""
    return f"concat(lower(hex(xxhash64({text}))), ':', array_join(transform({side}.cells, x -> lower(hex(x))), ','))"


def _with_next(docs: DataFrame, rows_per_block: int, max_blocks: int) -> DataFrame:
    """Each document with the text and digests of the next by id, the first after the last.

    Documents are dealt to blocks by ranges of ids: quantiles first, so that a few far ids don't empty the
    rest, then equal ranges within each. A block also gets the first document
    of the next one, so that its last document finds its successor there.
    """
    shares = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    bounds, n = docs.agg(F.percentile_approx("doc_id", shares), F.count(F.lit(1))).first()
    parts = min(max_blocks, n // rows_per_block) // _QUANTILES + 1
    bounds = sorted(set(bounds or [0]))
    place = F.greatest(F.lit(1), F.size(F.filter(F.lit(bounds), lambda x: x <= F.col("doc_id"))))
    low, high = (F.element_at(F.lit([*bounds, bounds[-1]]), place + i).cast("double") for i in (0, 1))
    within = F.floor((F.col("doc_id") - low) / (high - low + 1) * parts)
    docs = docs.withColumn("block", F.coalesce(place * parts + F.greatest(F.lit(0), F.least(F.lit(parts - 1), within)), F.lit(0)))
    heads = docs.filter("doc_id IS NOT NULL").groupBy("block").agg(F.min("doc_id").alias("doc_id"))
    before = F.lag("block").over(Window.orderBy("block"))
    last = heads.agg(F.max("block").alias("last"))
    heads = heads.withColumn("before", before).join(last).select("doc_id", F.coalesce("before", "last").alias("into"))
    # At most max_blocks rows of two numbers.
    guests = docs.join(F.broadcast(heads), "doc_id").drop("block").withColumnRenamed("into", "block")
    rows = docs.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    order = Window.partitionBy("block").orderBy("guest", "doc_id", "text")
    nothing = F.expr("named_struct('text', '', 'now', named_struct('digests', filter(now.digests, d -> false), 'cells', transform(now.cells, c -> 0L)))")
    return rows.withColumn("next", F.coalesce(F.lead(F.struct("text", "now")).over(order), nothing)).filter("NOT guest").drop("guest", "block")


def compare_versions(docs: DataFrame, rows_per_block: int = 2000, max_blocks: int = 100_000) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    The edited version replaces the last quarter of a text's characters by as many from the
    start of the next document (by ``doc_id``; the first follows the last), or by all that it has.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns per row ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    fingerprint to the edited text's (``near_edited``) and the next document's (``near_next``).

    Null texts are empty; texts without paragraphs are wholly alike. Rows that repeat an id follow
    each other by text, rows with a null id come first. If all ids are null, an empty text follows the last row.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def described(df: DataFrame, name: str, text: str) -> DataFrame:
        df = df.withColumn("digests", F.expr(paragraphs(text)))
        return df.withColumn(name, F.expr(f"named_struct('digests', digests, 'cells', {sketch('digests')})")).drop("digests")

    paired = _with_next(described(texts, "now", "text"), rows_per_block, max_blocks)
    edited = paired.withColumn("edited", F.expr(
        "concat(left(text, length(text) - length(text) div 4), left(next.text, cast(length(text) div 4 AS int)))"))
    edited = described(edited, "then", "edited")
    return edited.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.expr(_printed("text", "now")).alias("fingerprint"), F.expr(_printed("edited", "then")).alias("edited_fingerprint"),
        F.expr(likeness("now", "then")).alias("near_edited"), F.expr(likeness("now", "next.now")).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each."""
    return compare_versions(read_table(spark, root, "documents"))
