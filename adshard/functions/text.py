"""Text expressions: number cells, product numbers, list joining and normalization."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_SPACES = re.compile(r"\s+")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: Column | str) -> Column:
    """A report number cell as BIGINT: thousands separators removed; '-', NULL or junk give NULL."""
    return F.regexp_replace(_col(c), ",", "").try_cast("bigint")


def is_count_cell(c: Column | str) -> Column:
    """TRUE when a number cell is NULL, '-', or digits with optional ',' thousands separators."""
    col = _col(c)
    digits = col.rlike(r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\z") & parse_count(col).isNotNull()
    return col.isNull() | (col == "-") | digits


def sheet_product_id(c: Column | str) -> Column:
    """A product number as a spreadsheet delivered it, with a float's trailing '.0' removed.

    ``'123.0'`` becomes ``'123'``; ``''`` becomes NULL; spaces and leading zeros stay.
    """
    col = _col(c)
    return F.when(col == "", F.lit(None).cast("string")).otherwise(
        F.regexp_replace(col, r"^([0-9]+)\.0\z", "$1")
    )


def clean_product_no(c: Column | str) -> Column:
    """Product number trimmed of outer spaces and of a float's trailing '.0'."""
    return F.regexp_replace(F.trim(_col(c)), r"^([0-9]+)\.0\z", "$1")


def join_strings(c: Column | str, sep: str = ",") -> Column:
    """Join an array of strings in order; an empty array, a NULL array or any NULL element gives ''."""
    col = _col(c)
    return F.when(col.isNull() | F.exists(col, lambda x: x.isNull()), F.lit("")).otherwise(
        F.array_join(col, sep)
    )


def normalize_python(s: str | None, strip_suffixes: tuple[str, ...] = ()) -> str | None:
    """NFKC, lower case, outer white space removed, inner white-space runs made one space.

    With ``strip_suffixes``, a trailing ``(name)`` for any listed name is removed too.
    """
    if s is None:
        return None
    out = _SPACES.sub(" ", unicodedata.normalize("NFKC", s).lower()).strip()
    for name in strip_suffixes:
        suffix = f"({name.lower()})"
        if out.endswith(suffix):
            out = out[: -len(suffix)].rstrip()
            break
    return out


def _normalizer(strip_suffixes: tuple[str, ...] = ()):
    def normalize_series(s: pd.Series) -> pd.Series:
        return s.map(lambda v: normalize_python(v, strip_suffixes), na_action="ignore")

    return pandas_udf(normalize_series, "string")


def normalize_text(c: Column | str, strip_suffixes: tuple[str, ...] = ()) -> Column:
    """Spelling-insensitive form of a text: NFKC, lower case, single inner spaces, trimmed.

    With ``strip_suffixes``, a trailing parenthesised name from the list is removed.
    Spark has no Unicode normalization built in, so this runs as an Arrow-batched
    pandas UDF; callers apply it to distinct values only.
    """
    return _normalizer(tuple(strip_suffixes))(_col(c))
