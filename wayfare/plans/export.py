"""Export the stored tables as a dated snapshot of gzip CSV batch objects.

Each table is numbered in key order (customers by id, destinations by id,
bookings with their destination name by booking id) and cut into
consecutive batches of ``batch_size`` rows.  A batch is written only when the
store holds no object under its key; an existing object with the same number
of data rows is reported ``skipped``, one with another count ``stale`` and
left untouched.  The manifest lists every batch with its status.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.keys import batch_object_key
from wayfare.functions.money import money_text
from wayfare.operators.numbering import DEFAULT_ROWS_PER_BUCKET, KeyRanges, assign_batches, key_ranges
from wayfare.operators.report import denormalize_bookings
from wayfare.schema import BATCH_SIZE, EXPORT_COLUMNS, MONEY_COLUMNS, PRIMARY_KEYS, TABLES
from wayfare.session import materialize
from wayfare.sinks.csv_objects import encode_csv_objects
from wayfare.sources.object_store import ObjectStore, count_data_rows

MANIFEST_COLUMNS = ("table_name", "batch", "object_key", "row_count", "first_id", "last_id", "status")


def export_rows(customers: DataFrame, destinations: DataFrame, bookings: DataFrame) -> dict[str, DataFrame]:
    """The rows each table exports, in file column order."""
    return {
        "customer": customers.select(*EXPORT_COLUMNS["customer"]),
        "destination": destinations.select(*EXPORT_COLUMNS["destination"]),
        "booking": denormalize_bookings(bookings, destinations).select(*EXPORT_COLUMNS["booking"]),
    }


def as_text(table: str, column: str) -> F.Column:
    """A column of ``table`` as its export files write it."""
    c = F.col(column)
    if column in MONEY_COLUMNS.get("booking", ()) and table == "booking":
        return money_text(c)
    if column == "booking_date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def numbered_batches(
    rows: dict[str, DataFrame],
    snapshot_date: str,
    batch_size: int = BATCH_SIZE,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    ranges: dict[str, KeyRanges] | None = None,
) -> dict[str, DataFrame]:
    """Every exported row with ``position``, ``batch`` and its ``object_key``."""
    out = {}
    for table, df in rows.items():
        key = PRIMARY_KEYS[table]
        numbered = assign_batches(df, key, batch_size, rows_per_bucket, ranges and ranges[table])
        out[table] = numbered.withColumn(
            "object_key", batch_object_key(F.lit(snapshot_date).cast("date"), F.lit(table), F.col("batch"))
        )
    return out


def batch_manifest(numbered: dict[str, DataFrame]) -> DataFrame:
    """One row per table and batch: key, row count, first and last id."""
    parts = []
    for table, df in numbered.items():
        key = PRIMARY_KEYS[table]
        parts.append(
            df.groupBy("batch", "object_key").agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.min(key).cast("bigint").alias("first_id"),
                F.max(key).cast("bigint").alias("last_id"),
            ).select(F.lit(table).alias("table_name"), "batch", "object_key", "row_count", "first_id", "last_id")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def stored_batch_rows(store: ObjectStore, snapshot_date: str, manifest: DataFrame) -> DataFrame:
    """``object_key, stored_rows`` for objects already stored under a manifest key."""
    existing = store.with_prefix(f"{snapshot_date}/").join(manifest.select("object_key"), "object_key", "left_semi")
    return count_data_rows(existing.select("object_key", "body")).withColumnRenamed("data_rows", "stored_rows")


def with_status(manifest: DataFrame, stored: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("stored_rows").isNull(), F.lit("written"))
        .when(F.col("stored_rows") == F.col("row_count"), F.lit("skipped"))
        .otherwise(F.lit("stale"))
    )
    return manifest.join(stored, "object_key", "left").select(*MANIFEST_COLUMNS[:-1], status.alias("status"))


def export_snapshot(
    store: ObjectStore,
    customers: DataFrame,
    destinations: DataFrame,
    bookings: DataFrame,
    snapshot_date: str,
    batch_size: int = BATCH_SIZE,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Write the missing batches of the snapshot and return the manifest.

    The manifest is written down before any object is, so it reports
    the state the run started from.  Existing objects are never overwritten.
    """
    rows = export_rows(customers, destinations, bookings)
    # The manifest needs the keys alone; whole rows are read once, for the objects.
    keys = {t: df.select(PRIMARY_KEYS[t]) for t, df in rows.items()}
    ranges = {t: key_ranges(df, PRIMARY_KEYS[t], rows_per_bucket) for t, df in keys.items()}
    manifest = materialize(batch_manifest(numbered_batches(keys, snapshot_date, batch_size, ranges=ranges)), "batches")
    numbered = numbered_batches(rows, snapshot_date, batch_size, ranges=ranges)
    manifest = materialize(with_status(manifest, stored_batch_rows(store, snapshot_date, manifest)), "manifest")
    to_write = manifest.filter(F.col("status") == "written").select("object_key")
    encoded = []
    for table in TABLES:
        cols = EXPORT_COLUMNS[table]
        rows = numbered[table].join(to_write, "object_key", "left_semi")
        texts = rows.select("object_key", "position", *[as_text(table, c).alias(c) for c in cols])
        encoded.append(encode_csv_objects(texts, cols))
    # One append for the three tables' objects; the manifest has left out existing keys.
    store.put(reduce(lambda a, b: a.unionByName(b), encoded))
    return manifest


def stale_batches(
    store: ObjectStore,
    customers: DataFrame,
    destinations: DataFrame,
    bookings: DataFrame,
    snapshot_date: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Stored batch objects of the date whose row count differs from what an export gives now.

    Batches are consecutive slices in key order, so batch n of a table of N
    rows holds ``min(batch_size, N - batch_size * (n - 1))`` rows (0 past the
    end): only the row count of each table is needed, not the numbering.
    """
    from wayfare.operators.snapshot import batch_objects

    sizes = reduce(
        lambda a, b: a.unionByName(b),
        [
            df.agg(F.count(F.lit(1)).alias("_n")).select(F.lit(table).alias("table_name"), "_n")
            for table, df in export_rows(customers, destinations, bookings).items()
        ],
    )
    objects = batch_objects(store.with_prefix(f"{snapshot_date}/")).filter(
        (F.col("snapshot_date") == F.lit(snapshot_date).cast("date")) & F.col("table_name").isin(*TABLES)
    )
    counted = count_data_rows(objects.select("object_key", "table_name", "batch", "body"))
    current = F.greatest(F.lit(0), F.least(F.lit(batch_size), F.col("_n") - F.lit(batch_size) * (F.col("batch").cast("bigint") - 1)))
    # sizes holds one row per table.
    out = counted.join(F.broadcast(sizes), "table_name").select(
        "table_name",
        "batch",
        "object_key",
        F.col("data_rows").cast("bigint").alias("stored_rows"),
        current.cast("bigint").alias("current_rows"),
    )
    return out.filter(F.col("stored_rows") != F.col("current_rows"))


def export_snapshot_files(
    root: str,
    customers: DataFrame,
    destinations: DataFrame,
    bookings: DataFrame,
    snapshot_date: str,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Export the snapshot as partitioned gzip CSV files below ``root``
    (``<table>/snapshot_date=<d>/batch=<n>/``), writing only missing batches."""
    from wayfare.sinks.snapshot_files import write_snapshot_files

    numbered = numbered_batches(export_rows(customers, destinations, bookings), snapshot_date, batch_size)
    for table in TABLES:
        cols = EXPORT_COLUMNS[table]
        texts = numbered[table].select("batch", "position", *[as_text(table, c).alias(c) for c in cols])
        write_snapshot_files(texts, root, table, snapshot_date, cols)
