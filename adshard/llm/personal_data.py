"""Personal data in texts: strict formats, and looser spellings that boosted trees choose among.

Generators propose e-mail and IP addresses, card and phone numbers in many spellings. What
keeps to a strict format is taken. Trees judge the rest by format and context; they learn
from the strict finds of the corpus, rewritten in looser spellings, against near misses and
candidates written in other ways. Everything that runs on texts is Spark SQL.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.llm.boosting import fit_trees
from adshard.session import checkpoint_root
from adshard.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Strict formats. The look-behinds and possessive repeats change no match; they keep long runs cheap.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser spellings.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[(\[{] ?at ?[)\]}]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[{] ?dot ?[)\]}]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?: ?(?:\.|[(\[{] ?dot ?[)\]}]) ?[0-9]{1,3}+){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{3,6}+(?:[ ._/-]{1,3}[0-9]{3,6}+){2,4}(?![0-9])",
    "phone": r"(?<![0-9+])(?:00[0-9]{1,3}[ ./-]?)?\(?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{3,4}[ ./-][0-9]{3,4}(?![0-9])",
}
# What a text must hold for a pattern to be worth trying; for the others any digit.
_NEEDS = {("email", True): "contains({0}, '@')", ("email", False): r"{0} RLIKE r'@|[(\[{{] ?at ?[)\]}}]'", ("phone", True): "contains({0}, '+')"}
_ANY_DIGIT = "{0} RLIKE '[0-9]'"
_CUES = {
    "email": "mail|contact|kontakt|correo|courriel|write|@", "ip": "ip|host|server|address|adresse",
    "card": "card|visa|karte|carte|tarjeta|credit|konto", "phone": "phone|call|tel|fax|mobil|ruf|cell|555",
}
FEATURES = ["digits", "letters", "marks", "size", "groups", "luhn", "octets", "cue", "at", "joined", "before", "after"]


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _spans(text: str, kind: str, strict: bool) -> str:
    """SQL for the leftmost matches of a pattern: start, end (exclusive), value and the text around."""
    pattern = _quoted((STRICT if strict else LOOSE)[kind])
    step = ("named_struct('at', s.at + length(s.gap) + length(m.value), 'gap', m.gap, 'out', concat(s.out, array(named_struct("
            "'start', s.at + length(s.gap), 'end', s.at + length(s.gap) + length(m.value), 'value', m.value, "
            "'before', right(s.gap, 24), 'after', left(m.gap, 1)))))")
    none = "cast(array() AS array<struct<start: int, end: int, value: string, before: string, after: string>>)"
    found = (f"transform(array(split({text}, {pattern}, -1)), p -> aggregate(zip_with(slice(p, 2, size(p)), "
             f"regexp_extract_all({text}, {pattern}, 0), (g, v) -> named_struct('gap', g, 'value', v)), "
             f"named_struct('at', 0, 'gap', p[0], 'out', {none}), (s, m) -> {step}, s -> s.out))[0]")
    needs = _NEEDS.get((kind, strict), _ANY_DIGIT).format(text)
    return f"if({needs}, if({text} RLIKE {pattern}, {found}, {none}), {none})"


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _luhn(value: str) -> str:
    """SQL for whether the digits pass the Luhn check: from the right, every second one counts double."""
    doubled = "cast(substr(d, length(d) - i, 1) AS int) * (1 + i % 2)"
    return (f"transform(array({_digits(value)}), d -> aggregate(sequence(0, length(d) - 1), 0L, "
            f"(t, i) -> t + ({doubled}) div 10 + ({doubled}) % 10) % 10 = 0)[0]")


def _octets(value: str) -> str:
    """SQL for whether all number groups are at most 255."""
    return f"forall(regexp_extract_all({value}, '[0-9]+', 0), o -> o RLIKE '^0*(?:[0-9]{{1,2}}|1[0-9]{{2}}|2[0-4][0-9]|25[0-5])$')"


_VALID = {
    "email": "true", "ip": _octets("m.value"),
    "card": f"if(length({_digits('m.value')}) BETWEEN 16 AND 19, {_luhn('m.value')}, false)",
    "phone": f"length({_digits('m.value')}) BETWEEN 8 AND 15",
}


def _features(value: str, before: str, after: str, kind: str) -> dict[str, str]:
    """SQL for what the trees know of a candidate; every feature is a number."""
    digits = _digits(value)
    of = {
        "digits": f"length({digits})", "letters": f"length(regexp_replace({value}, '[^A-Za-z]', ''))",
        "marks": f"length(regexp_replace({value}, '[A-Za-z0-9 ]', ''))", "size": f"length({value})",
        "groups": f"size(regexp_extract_all({value}, '[0-9]+', 0))",
        "luhn": f"if(length({digits}) BETWEEN 12 AND 19, {_luhn(value)}, false)", "octets": _octets(value),
        "cue": f"lower({before}) RLIKE '{_CUES[kind]}'", "at": f"{value} RLIKE '@|[^A-Za-z]at[^A-Za-z]'",
        "joined": f"{value} RLIKE '^[0-9]+$'", "before": f"{before} RLIKE '[A-Za-z0-9.,:/$#-]$'",
        "after": f"{after} RLIKE '[A-Za-z0-9:/%-]'",
    }
    return {name: f"cast({of[name]} AS double)" for name in FEATURES}


# How strict finds are rewritten into looser spellings, and into near misses that are no personal data.
_SPELLINGS = {
    "email": [("@", " (at) "), ("@", "[at]"), (r"@([A-Za-z0-9-]+)\.", " (at) $1 (dot) "),
              ("@", " @ "), (r"@([A-Za-z0-9-]+)\.", "@$1 [dot] ")],
    "ip": [(r"\.", "[dot]"), (r"\.", " . ")],
    "card": [(r"^([0-9]{4})[ -]?([0-9]{4})[ -]?([0-9]{4})[ -]?", "$1.$2.$3."), (r"^([0-9]{4})[ -]?([0-9]{4})[ -]?([0-9]{4})[ -]?", "$1 / $2 / $3 / ")],
    "phone": [(r"^\+[0-9]+ ?", ""), (r"^\+[0-9]+ ?\(?([0-9]{2,4})\)? ?", "$1-"), (r"^\+", "00")],
}
_NEAR_MISSES = {
    "email": [],
    "ip": [(r"^[0-9]+\.", "700[dot]"), (r"\.[0-9]+$", " . 934")],
    "card": [(r"^([0-9]{4})[ -]?([0-9]{4})[ -]?([0-9]{4})[ -]?([0-9]{3})[0-8]$", "$1.$2.$3.$49"), (r"^([0-9]{4})[ -]?([0-9]{4})[ -]?([0-9]{4})[ -]?.*$", "$1-$2-$3")],
    "phone": [(r"^\+[0-9]+ ?\(?([0-9]{2})[0-9]*\)? ?([0-9]{3})[ -]?([0-9]{4})$", "$1.$2.$3"), (r"^\+.*([0-9]{3})[ -]([0-9]{4})$", "20$1 $1 $2")],
}


def _strict(text: str, kind: str) -> str:
    return f"filter({_spans(text, kind, True)}, m -> {_VALID[kind]})"


def _clear_of(spans: str) -> str:
    return f"NOT exists({spans}, s -> s.start < m.end AND m.start < s.end)"


def _examples(found: DataFrame, kind: str) -> DataFrame:
    """Labelled candidates of a kind: strict finds in other spellings, their near misses, and loose finds apart from them.

    ``shape`` is how a candidate is written, whatever its letters and digits are.
    """
    ways = [f"named_struct('value', regexp_replace(m.value, {_quoted(a)}, '{b}'), 'before', m.before, 'after', m.after, 'label', {label}, 'loose', false)"
            for label, spellings in ((1, _SPELLINGS[kind]), (0, _NEAR_MISSES[kind])) for a, b in spellings]
    rewritten = f"flatten(transform(sure_{kind}, m -> array({', '.join(ways)})))"
    apart = (f"transform(filter(loose_{kind}, m -> {_clear_of(f'sure_{kind}')}), "
             "m -> named_struct('value', m.value, 'before', m.before, 'after', m.after, 'label', 0, 'loose', true))")
    features = _features("value", "before", "after", kind)
    shape = r"regexp_replace(regexp_replace(value, '[A-Za-z_%+-]*[A-Za-z][A-Za-z0-9_%+-]*', 'a'), '[0-9]', '9')" if kind != "email" else \
        r"regexp_replace(regexp_replace(value, '[A-Za-z0-9_%+-]+', 'a'), '([.]a)+', '')"
    return found.select(F.expr(f"inline(concat({rewritten}, {apart}))")) \
        .select(F.lit(kind).alias("kind"), F.xxhash64("value", "before").alias("key"), "label", "loose", F.expr(shape).alias("shape"),
                *[F.expr(features[n]).alias(n) for n in FEATURES])


def _sample(docs: DataFrame, max_documents: int) -> DataFrame:
    """Texts to learn from: ``max_documents`` of any, and for each kind a quarter as many that have strict finds of it.

    Texts are drawn by their hashes, so that only these are sorted; copies count once.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).filter("text RLIKE '[0-9@]'").withColumn("key", F.xxhash64("text"))
    known = texts.select("key", *[F.expr(f"size({_strict('text', kind)}) > 0").alias(kind) for kind in KINDS]).distinct().checkpoint()
    drawn = [known.select("key").orderBy("key").limit(max_documents)]
    drawn += [known.filter(kind).select("key").orderBy("key").limit(-(-max_documents // 4)) for kind in KINDS]
    keys = functools.reduce(DataFrame.unionByName, drawn).distinct()  # at most twice max_documents numbers
    return texts.join(F.broadcast(keys), "key").groupBy("key").agg(F.min("text").alias("text")).repartition(32)


def _first_half(key: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Every second key of each label, so that both halves have examples of a label with two keys."""
    half = np.zeros(len(key), bool)
    for side in (0, 1):
        half[label == side] = np.unique(key[label == side], return_inverse=True)[1] % 2 == 0
    return half


def _without_likely_finds(rows: pd.DataFrame) -> pd.DataFrame:
    """The examples without loose finds that are written, and check out, just like a rewritten strict find: they may well be real."""
    own = pd.MultiIndex.from_frame(rows[["shape", "luhn", "octets"]])
    return rows[~(rows["loose"] & own.isin(own[rows["label"] == 1]))]


def train(docs: DataFrame, max_documents: int = 4000, precision: float = 0.99) -> dict[str, str]:
    """For each kind SQL that decides on a candidate ``m``, learned from at most twice ``max_documents`` documents.

    Of each kind's examples half fit the trees and half set the threshold: the lowest from
    which on at least ``precision`` of them are right. A kind without strict finds in any
    document accepts no candidate.
    """
    sample = _sample(docs, max_documents)
    # Each pattern runs once over the sample; all examples come from the spans it leaves.
    found = sample.select(*[F.expr(_strict("text", kind)).alias(f"sure_{kind}") for kind in KINDS],
                          *[F.expr(_spans("text", kind, False)).alias(f"loose_{kind}") for kind in KINDS]).checkpoint()
    examples = functools.reduce(DataFrame.unionByName, [_examples(found, kind) for kind in KINDS]).toPandas()
    decide = {}
    for kind in KINDS:
        rows = _without_likely_finds(examples[examples["kind"] == kind]).sort_values(["key", "label", *FEATURES])
        label, x = rows["label"].to_numpy(float), rows[FEATURES].to_numpy(float)
        half = _first_half(rows["key"].to_numpy(), label)
        if not label[half].any() or not label[~half].any():
            decide[kind] = "false"
            continue
        trees, _, score = fit_trees(x[half], label[half], [f"f.{n}" for n in FEATURES], x[~half])
        order = np.argsort(-score, kind="stable")
        right = np.cumsum(label[~half][order]) / np.arange(1, len(order) + 1)
        last = np.append(np.diff(score[order]) != 0, True)  # equal scores stand or fall together
        good = np.flatnonzero((right >= precision) & last)
        own = ", ".join(f"'{n}', {sql}" for n, sql in _features("m.value", "m.before", "m.after", kind).items())
        decide[kind] = f"transform(array(named_struct({own})), f -> {trees} >= {score[order][good[-1]] - 1e-4:.6f}D)[0]" if len(good) else "false"
    return decide


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in each text, as spans of characters.

    ``docs`` has ``text`` and any other columns; every row is kept. Added are ``strict`` and
    ``found`` (the strict spans and those that the trees accept), both arrays of ``kind`` (its place in
    ``KINDS``), ``start`` and ``end`` (exclusive), in this order. Strict spans of different kinds
    may overlap; accepted ones overlap nothing. A null text is empty.
    """
    checkpoint_root(docs.sparkSession)
    decide = train(docs)
    out = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    for kind in KINDS:
        out = out.withColumn(f"_{kind}", F.expr(_strict("_text", kind)))
    out = out.withColumn("_taken", F.concat(*[f"_{kind}" for kind in KINDS]))
    for kind in KINDS:
        if decide[kind] == "false":
            out = out.withColumn(f"_more_{kind}", F.expr("slice(_taken, 1, 0)"))
            continue
        out = out.withColumn(f"_more_{kind}", F.expr(f"filter({_spans('_text', kind, False)}, m -> {_clear_of('_taken')} AND {decide[kind]})"))
        out = out.withColumn("_taken", F.concat("_taken", f"_more_{kind}"))

    def listed(prefix: str) -> str:
        return ", ".join(f"transform({prefix}{k}, m -> named_struct('kind', {i}, 'start', m.start, 'end', m.end))" for i, k in enumerate(KINDS))

    out = out.withColumn("strict", F.expr(f"concat({listed('_')})")).withColumn("found", F.expr(f"array_sort(concat(strict, {listed('_more_')}))"))
    return out.drop("_text", "_taken", *[f"{p}{k}" for p in ("_", "_more_") for k in KINDS])


def _written(spans: str) -> str:
    names = ", ".join(f"'{k}'" for k in KINDS)
    return f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')"


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, how many strict finds of each kind, their digest, and all spans as text."""
    found = find_personal_data(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    counts = [F.expr(f"cast(size(filter(strict, s -> s.kind = {i})) AS bigint)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(F.expr(_written("strict")), 256).alias("base_sha256"),
                        F.expr(_written("found")).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in all documents."""
    return personal_data_report(read_table(spark, root, "documents"))


def redact_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind in brackets; ``n_chars``, if there, follows the text."""
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    names = ", ".join(f"'[{k.upper()}]'" for k in KINDS)
    by_place = "array_sort(transform(found, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind)))"
    step = ("if(m.end <= s.at, s, named_struct('at', m.end, 'out', concat(s.out, if(m.start < s.at, '', "
            f"concat(substr(text, s.at + 1, m.start - s.at), array({names})[m.kind])))))")
    clean = f"aggregate({by_place}, named_struct('at', 0, 'out', ''), (s, m) -> {step}, s -> concat(s.out, substr(text, s.at + 1)))"
    masked = found.withColumn("text", F.expr(f"if(size(found) = 0, text, {clean})")).select("row", "text")
    own = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.select(*[own.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
