"""Column expressions shared by the jobs: day parsing, labels, text clean-up and sums."""

from adshard.functions.dates import day_label, month_start, parse_report_day, week_start
from adshard.functions.text import clean_product_no, join_strings, normalize_text, parse_count, sheet_product_id
from adshard.functions.aggregates import total

__all__ = [
    "day_label", "month_start", "parse_report_day", "week_start",
    "clean_product_no", "join_strings", "normalize_text", "parse_count", "sheet_product_id",
    "total",
]
