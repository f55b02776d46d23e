"""adshard: maintenance and reporting jobs for date-partitioned search-advertising tables on Spark.

The library reads delivered reports (TSV text, workbooks, typed report lines),
splits them by day, backfills missing brand, ad-type and keyword-category columns
from mapping tables, deletes rows by predicate or key list, appends mapping rows,
and reports on the daily fact table. Every job is a Spark DataFrame plan; only the
per-day affected-row counts come back to the Python driver.
"""

__version__ = "0.1.0"
