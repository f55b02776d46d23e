"""UPDATE and DELETE as DataFrame transforms.

A mutation is bound to a frame in two parts: a non-NULL boolean ``hit`` computed
from the old row (the rows the statement selects) and, for updates, the new
column values. Every assignment reads the old row, as one SQL UPDATE does.
``mark`` keeps the hit flags as columns so that a rewrite counts exactly the rows
it changes; ``apply`` returns the table after the statements.

Several mutations chain: each sees the previous one's result, and a row deleted
by one is invisible to the next.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshard.operators.relational import all_not_null

DELETED = "_deleted"
_ASKS, _OLD = "_asks", "_old"


def hit_col(i: int) -> str:
    return f"_hit_{i}"


@dataclass
class Mutation:
    """One UPDATE or DELETE statement over a table.

    ``bind(df, tag)`` gets the frame with the flag ``DELETED`` and returns it with any helper columns (named with ``tag``),
    the selection condition, the assignments and the helper names to drop. A statement that joins another table has
    ``reach``, a condition on the row alone without which it selects nothing.
    """

    name: str
    is_delete: bool
    bind: Callable[[DataFrame, str], tuple[DataFrame, Column, dict[str, Column], list[str]]]
    reach: Column | None = None


def _lit_or_col(v: Any) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def where_update(name: str, assign: Mapping[str, Any], where: Column) -> Mutation:
    """``UPDATE t SET col = value, ... WHERE where`` with constant or row-level values."""

    def bind(df, tag):
        return df, where, {c: _lit_or_col(v) for c, v in assign.items()}, []

    return Mutation(name, False, bind)


def lookup_update(name: str, mapping: DataFrame, on: Sequence[str], assign: Mapping[str, str],
                  where: Column, fail_on_duplicates: bool = True) -> Mutation:
    """``UPDATE t SET col = (SELECT m.src FROM m WHERE m.key = t.key), ... WHERE where``.

    Each assignment is a correlated scalar subquery: a selected row with no mapping
    row gets NULL, overwriting what was there. With ``fail_on_duplicates``, a
    selected row whose key has two or more mapping rows (identical ones included)
    fails the job; duplicates that no selected row uses are harmless. The mapping
    is reduced to one row per key before the join, so rows never multiply.
    """
    sources = sorted(set(assign.values()))
    reduced = mapping.filter(all_not_null(on)).groupBy(*on).agg(
        F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in sources])

    def bind(df, tag):
        m = reduced.select(
            *[F.col(k).alias(f"{tag}_key_{k}") for k in on],
            F.col("_n").alias(f"{tag}_n"),
            *[F.col(c).alias(f"{tag}_v_{c}") for c in sources],
        )
        cond = [F.col(k) == F.col(f"{tag}_key_{k}") for k in on]
        out = df.join(m, cond, "left")
        n = F.coalesce(F.col(f"{tag}_n"), F.lit(0))
        hit = F.coalesce(where, F.lit(False)) & ~F.col(DELETED)
        if fail_on_duplicates:
            msg = F.concat(F.lit(f"{name}: mapping key has several rows: "),
                           F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("NULL")) for k in on]))
            hit = F.when(hit & (n > 1), F.raise_error(msg).cast("boolean")).otherwise(hit)
        values = {t: F.when(n == 1, F.col(f"{tag}_v_{s}")) for t, s in assign.items()}
        helpers = [f"{tag}_key_{k}" for k in on] + [f"{tag}_n"] + [f"{tag}_v_{c}" for c in sources]
        return out, hit, values, helpers

    return Mutation(name, False, bind, where)


def join_update(name: str, source: DataFrame, on: Mapping[str, str], assign: Mapping[str, str],
                where: Column, fail_on_duplicates: bool = True, changing: str | None = None) -> Mutation:
    """``UPDATE t SET col = s.src, ... FROM s WHERE where AND t.key = s.key``.

    Only rows with a matching source row are selected; they take every assigned
    value, NULL included. Unmatched rows keep their values. ``on`` maps table
    columns to source columns. A table row matching several source rows fails the
    job when ``fail_on_duplicates`` is set. With ``changing``, only rows whose column of
    that name gets another value are selected.
    """
    src_keys = list(on.values())
    sources = sorted(set(assign.values()))
    reduced = source.filter(all_not_null(src_keys)).groupBy(*src_keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in sources])

    def bind(df, tag):
        m = reduced.select(
            *[F.col(sk).alias(f"{tag}_key_{i}") for i, sk in enumerate(src_keys)],
            F.col("_n").alias(f"{tag}_n"),
            *[F.col(c).alias(f"{tag}_v_{c}") for c in sources],
        )
        cond = [F.col(tk) == F.col(f"{tag}_key_{i}") for i, tk in enumerate(on)]
        out = df.join(m, cond, "left")
        n = F.coalesce(F.col(f"{tag}_n"), F.lit(0))
        hit = F.coalesce(where, F.lit(False)) & (n > 0) & ~F.col(DELETED)
        if changing is not None:
            hit = hit & ~F.col(changing).eqNullSafe(F.col(f"{tag}_v_{assign[changing]}"))
        if fail_on_duplicates:
            hit = F.when(hit & (n > 1), F.raise_error(F.lit(f"{name}: a row matches several source rows"))
                         .cast("boolean")).otherwise(hit)
        values = {t: F.col(f"{tag}_v_{s}") for t, s in assign.items()}
        helpers = [f"{tag}_key_{i}" for i in range(len(src_keys))] + [f"{tag}_n"] + [f"{tag}_v_{c}" for c in sources]
        return out, hit, values, helpers

    return Mutation(name, False, bind, where)


def where_delete(name: str, where: Column) -> Mutation:
    """``DELETE FROM t WHERE where``; rows where ``where`` is NULL stay."""

    def bind(df, tag):
        return df, where, {}, []

    return Mutation(name, True, bind)


def keys_delete(name: str, keys: DataFrame, on: Mapping[str, str], where: Column | None = None) -> Mutation:
    """``DELETE FROM t WHERE key IN (SELECT key FROM keys) AND where``.

    NULL keys on either side never match; listing a key twice changes nothing.
    """
    key_cols = list(on.values())
    distinct = keys.select(*key_cols).filter(all_not_null(key_cols)).distinct()

    def bind(df, tag):
        m = distinct.select(*[F.col(kc).alias(f"{tag}_key_{i}") for i, kc in enumerate(key_cols)]) \
            .withColumn(f"{tag}_listed", F.lit(True))
        cond = [F.col(tc) == F.col(f"{tag}_key_{i}") for i, tc in enumerate(on)]
        out = df.join(m, cond, "left")
        hit = F.coalesce(F.col(f"{tag}_listed"), F.lit(False))
        if where is not None:
            hit = hit & F.coalesce(where, F.lit(False))
        return out, hit, {}, [f"{tag}_key_{i}" for i in range(len(key_cols))] + [f"{tag}_listed"]

    return Mutation(name, True, bind, F.lit(True) if where is None else where)


def mark(df: DataFrame, mutations: Sequence[Mutation], chained: bool = True) -> DataFrame:
    """Apply ``mutations`` in order, keeping flags instead of removing rows.

    Adds ``_hit_<i>`` (row selected by mutation ``i``) and ``_deleted``. Updated
    columns hold their new values; deleted rows are still present. With
    ``chained=False`` every mutation is judged against the original row and
    nothing is changed: a preview of each statement on its own.
    """
    cur = df.withColumn(DELETED, F.lit(False))
    for i, m in enumerate(mutations):
        cur, hit, assign, helpers = m.bind(cur, f"_m{i}")
        cur = cur.withColumn(hit_col(i), F.coalesce(hit, F.lit(False)) & ~F.col(DELETED))
        if not chained:
            pass
        elif m.is_delete:
            cur = cur.withColumn(DELETED, F.col(DELETED) | F.col(hit_col(i)))
        elif assign:
            cur = cur.withColumns({c: F.when(F.col(hit_col(i)), v).otherwise(F.col(c)) for c, v in assign.items()})
        if helpers:
            cur = cur.drop(*helpers)
    return cur


def mark_apart(df: DataFrame, mutations: Sequence[Mutation], joins: Collection[int]) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`mark` in two frames: those out of reach of the mutations numbered in ``joins``, and the others.

    The first frame does without these joins, so its rows stay where they are however large the joined tables.
    """
    def passed_by(m: Mutation) -> Mutation:
        def bind(cur, tag):
            return cur.withColumn(_ASKS, F.col(_ASKS) | (m.reach & ~F.col(DELETED))), F.lit(False), {}, []

        return Mutation(m.name, m.is_delete, bind)

    # A row that no join has selected so far is still what it would be with the joins, so each reach is judged rightly.
    seen = mark(df.withColumns({_OLD: F.struct(*df.columns), _ASKS: F.lit(False)}),
                [passed_by(m) if i in joins else m for i, m in enumerate(mutations)])
    return (seen.filter(~F.coalesce(F.col(_ASKS), F.lit(False))).drop(_OLD, _ASKS),
            mark(seen.filter(_ASKS).select(f"{_OLD}.*"), mutations))


def apply(df: DataFrame, mutations: Sequence[Mutation]) -> DataFrame:
    """The table after ``mutations``, with the input's columns in their order."""
    return mark(df, mutations).filter(~F.col(DELETED)).select(*df.columns)


def update_where(df: DataFrame, assign: Mapping[str, Any], where: Column) -> DataFrame:
    """Set columns to values where ``where`` is TRUE; see :func:`where_update`."""
    return apply(df, [where_update("update_where", assign, where)])


def update_lookup(df: DataFrame, mapping: DataFrame, on: Sequence[str], assign: Mapping[str, str],
                  where: Column, fail_on_duplicates: bool = True) -> DataFrame:
    """Set columns from a scalar lookup where ``where`` is TRUE; see :func:`lookup_update`."""
    return apply(df, [lookup_update("update_lookup", mapping, on, assign, where, fail_on_duplicates)])


def update_from(df: DataFrame, source: DataFrame, on: Mapping[str, str], assign: Mapping[str, str],
                where: Column, fail_on_duplicates: bool = True) -> DataFrame:
    """Set columns from matching source rows; see :func:`join_update`."""
    return apply(df, [join_update("update_from", source, on, assign, where, fail_on_duplicates)])


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is TRUE; NULL keeps the row."""
    return apply(df, [where_delete("delete_where", where)])


def delete_by_keys(df: DataFrame, keys: DataFrame, on: Mapping[str, str], where: Column | None = None) -> DataFrame:
    """Remove rows whose key is listed in ``keys`` and where ``where`` is TRUE."""
    return apply(df, [keys_delete("delete_by_keys", keys, on, where)])


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``target`` by column name, with no de-duplication.

    Columns ``rows`` lacks are NULL; the result keeps ``target``'s column order.
    """
    return target.unionByName(rows, allowMissingColumns=True).select(*target.columns)
