"""Object keys of dated snapshot exports and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '<date>/<table>/<table>_<date>_batch_<n>.csv' with the same date and table
# word twice.  Groups: 1 date, 2 table, 3 batch number.
BATCH_KEY_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/\2_\1_batch_([0-9]+)\.csv\z"


def batch_object_key(snapshot_date: Column, table: Column, batch: Column) -> Column:
    """``<date>/<table>/<table>_<date>_batch_<n>.csv`` for one export batch."""
    d = F.date_format(snapshot_date, "yyyy-MM-dd")
    return F.format_string("%s/%s/%s_%s_batch_%d.csv", d, table, table, d, batch)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
