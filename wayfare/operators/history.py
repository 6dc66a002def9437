"""One history out of the full copies that every snapshot date stores.

A record is a table and an id.  Each run of snapshot dates on which its row
stays the same is one version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.snapshot import batch_objects
from wayfare.schema import EXPORT_COLUMNS, PRIMARY_KEYS, STORED_SCHEMAS, TABLES
from wayfare.session import materialize
from wayfare.sources.object_store import decode_csv_objects

RECORD = ("table_name", "row_id")
_KINDS = {f.name: f.dataType.typeName() for t in TABLES for f in STORED_SCHEMAS[t].fields}


def _by_value(column: str) -> F.Column:
    """The text of a column, alike for equal numbers and dates; what can't be read as one stays as it is."""
    kind, text = _KINDS.get(column, "string"), F.col(column)
    if kind == "string":
        return text
    value = text.try_cast("date" if kind == "date" else "decimal(38,6)")
    return F.coalesce(value.cast("string"), text)


def dated_records(objects: DataFrame) -> DataFrame:
    """Every data row of all batch objects: ``table_name, row_id, snapshot_date`` and ``record``.

    ``record`` holds the texts of the table's exported columns, in their order.
    The objects are read once for all tables.
    """
    columns = sorted({c for t in TABLES for c in EXPORT_COLUMNS[t]})
    stored = batch_objects(objects).filter(F.col("table_name").isin(*TABLES)).select("object_key", "body")
    rows = batch_objects(decode_csv_objects(stored, columns))
    record, row_id = F.lit(None), F.lit(None)
    for table in TABLES:
        own = F.col("table_name") == table
        record = F.when(own, F.array(*map(_by_value, EXPORT_COLUMNS[table]))).otherwise(record)
        row_id = F.when(own, F.col(PRIMARY_KEYS[table])).otherwise(row_id)
    return rows.select("table_name", row_id.try_cast("decimal(38,6)").try_cast("bigint").alias("row_id"), "snapshot_date", record.alias("record"))


@dataclass(frozen=True)
class History:
    """``versions``: ``table_name, row_id, version, first_date, last_date, changed_columns`` and ``record``.
    ``set_aside``: ``table_name, row_id, snapshot_date, reason, rows`` of what is no part of them."""

    versions: DataFrame
    set_aside: DataFrame


def record_versions(records: DataFrame) -> History:
    """The versions of every record of ``records``, as :func:`dated_records` gives them.

    Equal rows of a date count once.  A record whose rows differ within a date
    counts as absent on it (``differing_rows``), and rows without an id belong
    to no record (``no_id``).  Absence ends no version, since an export may have
    stopped part way.  ``changed_columns`` are those that differ from the version
    before, by name; a first version has none.
    """
    low, high = F.min("record").alias("record"), F.max("record").alias("_other")
    reason = F.when(F.col("row_id").isNull(), "no_id").when(~F.col("record").eqNullSafe(F.col("_other")), "differing_rows")
    days = records.groupBy(*RECORD, "snapshot_date").agg(low, high, F.count("*").alias("rows")).withColumn("reason", reason).drop("_other")
    # With the reason written down, the scan for rows set aside skips the blocks that hold none.
    days = materialize(days, "records-by-date")
    set_aside = days.filter("reason is not null").select(*RECORD, "snapshot_date", "reason", "rows")

    # A record has one row per snapshot date at most.
    dates = Window.partitionBy(*RECORD).orderBy("snapshot_date")
    ever = dates.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, day_before = F.lag("record").over(dates), F.lag("snapshot_date").over(dates)
    kept = days.filter("reason is null").withColumns({"_before": before, "_day_before": day_before, "_last": F.last("snapshot_date").over(ever)})
    # A version is the row it starts with, and lasts until the date before the next start.
    starts = kept.filter(F.col("_before").isNull() | (F.col("_before") != F.col("record")))
    last_date = F.coalesce(F.lead("_day_before").over(dates), F.col("_last"))
    versions = starts.withColumns({"version": F.row_number().over(dates), "last_date": last_date}).withColumnRenamed("snapshot_date", "first_date")
    names = F.lit(None)
    for table in TABLES:
        names = F.when(F.col("table_name") == table, F.array(*map(F.lit, EXPORT_COLUMNS[table]))).otherwise(names)
    record, old = F.col("record"), F.col("_before")
    changed = F.filter(names, lambda name, i: ~F.get(record, i).eqNullSafe(F.get(old, i)))
    changed = F.when(old.isNull(), F.array().cast("array<string>")).otherwise(F.array_sort(changed))
    return History(versions.select(*RECORD, "version", "first_date", "last_date", changed.alias("changed_columns"), "record"), set_aside)
