"""Date expressions: report-day parsing, shard labels, month and week starts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet serial day numbers (1900 date system, as spreadsheets count it).
EXCEL_EPOCH = _dt.date(1899, 12, 30)
# Largest serial day a spreadsheet accepts: 9999-12-31.
EXCEL_MAX_SERIAL = 2958465


def parse_report_day(c: Column | str) -> Column:
    """Read a report's day cell as a date, or NULL when it is unreadable.

    Accepted, after trimming outer spaces: ``yyyyMMdd``, ``yyyy-MM-dd``,
    ``yyyy.MM.dd`` and whole spreadsheet serial numbers 1..2958465 counted from
    1899-12-30. Impossible dates, blanks, junk and NULL give NULL; never an error.
    """
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    serial = s.try_cast("int")
    return (
        F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))
        .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"), F.try_to_date(s, "yyyy.MM.dd"))
        .when(
            s.rlike(r"^[0-9]{1,7}$") & serial.between(1, EXCEL_MAX_SERIAL),
            F.date_add(F.lit(EXCEL_EPOCH), serial),
        )
    )


def day_label(d: Column | str, prefix: str, pattern: str = "yyyyMMdd", offset_days: int = 0) -> Column:
    """``prefix`` followed by the day shifted by ``offset_days`` and formatted with ``pattern``.

    This names day shards such as ``ad_total_20220310``; ``offset_days=-1`` gives
    the label of the previous day.
    """
    col = F.col(d) if isinstance(d, str) else d
    return F.concat(F.lit(prefix), F.date_format(F.date_add(col, offset_days), pattern))


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "week")
