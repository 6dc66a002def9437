"""Reading dated snapshots back from an object store.

A snapshot of date D is every object whose key starts with ``D/``.  The
report reads keys that do not end with ``/`` and end with ``.csv``; a key
containing ``booking`` is a booking object, else one containing
``destination`` is a destination object, and the rest are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.keys import BATCH_KEY_PATTERN, utc_date
from wayfare.schema import EXPORT_COLUMNS, STORED_SCHEMAS
from wayfare.sources.object_store import count_data_rows, decode_csv_objects


class SnapshotError(FileNotFoundError):
    """A snapshot, or one of the tables the report needs, is absent."""


def _selected(key: F.Column) -> F.Column:
    return ~key.endswith("/") & key.endswith(".csv")


def routed_table(key: F.Column) -> F.Column:
    """'booking' for a selected key containing booking, else 'destination' for one
    containing destination, else null."""
    return F.when(_selected(key) & key.contains("booking"), F.lit("booking")).when(
        _selected(key) & key.contains("destination"), F.lit("destination")
    )


def list_snapshot_objects(objects: DataFrame, snapshot_date: str) -> DataFrame:
    """Objects of the date with ``selected`` and ``routed_table``; fails if none exist."""
    key = F.col("object_key")
    listed = objects.select("object_key").filter(key.startswith(f"{snapshot_date}/"))
    if listed.isEmpty():
        raise SnapshotError(f"no objects under {snapshot_date}/")
    return listed.select("object_key", _selected(key).alias("selected"), routed_table(key).alias("routed_table"))


def require_tables(objects: DataFrame, snapshot_date: str, tables) -> None:
    """Fail unless the date has objects and at least one is routed to each of
    ``tables``.  One aggregation over the keys of the date answers all checks."""
    key = F.col("object_key")
    counts = (
        objects.select("object_key")
        .filter(key.startswith(f"{snapshot_date}/"))
        .agg(
            F.count(F.lit(1)).alias("_all"),
            *[F.count(F.when(routed_table(key) == t, 1)).alias(t) for t in tables],
        )
        .first()
    )
    if not counts["_all"]:
        raise SnapshotError(f"no objects under {snapshot_date}/")
    for t in tables:
        if not counts[t]:
            raise SnapshotError(f"no {t} objects under {snapshot_date}/")


def routed_objects(objects: DataFrame, snapshot_date: str, table: str, checked: bool = False) -> DataFrame:
    """Objects (with bodies) routed to ``table``; fails if the date has no
    objects or none is routed to ``table`` (unless ``checked`` says the caller
    already made sure).  Only keys are read for the checks."""
    if not checked:
        require_tables(objects, snapshot_date, [table])
    key = F.col("object_key")
    return objects.filter(key.startswith(f"{snapshot_date}/")).filter(routed_table(key) == table)


BOOKING_FIELDS = (
    "booking_id",
    "customer_id",
    "booking_date",
    "cost_per_passenger",
    "number_of_passengers",
    "total_booking_value",
    "destination",
)
DESTINATION_FIELDS = ("destination_id", "destination", "country", "popular_season")


def _number(c: str) -> F.Column:
    return F.col(c).try_cast("decimal(38,6)")


def decode_bookings(objects: DataFrame) -> DataFrame:
    """Typed booking rows of the given objects, ``object_key`` first."""
    raw = decode_csv_objects(objects, BOOKING_FIELDS)
    return raw.select(
        "object_key",
        _number("booking_id").try_cast("bigint").alias("booking_id"),
        _number("customer_id").try_cast("bigint").alias("customer_id"),
        F.col("booking_date").try_cast("date").alias("booking_date"),
        _number("cost_per_passenger").try_cast("decimal(10,2)").alias("cost_per_passenger"),
        _number("number_of_passengers").try_cast("int").alias("number_of_passengers"),
        _number("total_booking_value").try_cast("decimal(10,2)").alias("total_booking_value"),
        "destination",
    )


def decode_destinations(objects: DataFrame) -> DataFrame:
    """Typed destination rows of the given objects, ``object_key`` first."""
    raw = decode_csv_objects(objects, DESTINATION_FIELDS)
    return raw.select(
        "object_key",
        _number("destination_id").try_cast("bigint").alias("destination_id"),
        "destination",
        "country",
        "popular_season",
    )


def snapshot_bookings(objects: DataFrame, snapshot_date: str, checked: bool = False) -> DataFrame:
    return decode_bookings(routed_objects(objects, snapshot_date, "booking", checked))


def snapshot_destinations(objects: DataFrame, snapshot_date: str, checked: bool = False) -> DataFrame:
    return decode_destinations(routed_objects(objects, snapshot_date, "destination", checked))


def batch_objects(objects: DataFrame) -> DataFrame:
    """Objects whose key is exactly a batch key, with ``snapshot_date``,
    ``table_name`` and ``batch`` parsed from it."""
    key = F.col("object_key")
    parsed = objects.filter(key.rlike(BATCH_KEY_PATTERN)).select(
        "*",
        F.regexp_extract(key, BATCH_KEY_PATTERN, 1).try_cast("date").alias("snapshot_date"),
        F.regexp_extract(key, BATCH_KEY_PATTERN, 2).alias("table_name"),
        F.regexp_extract(key, BATCH_KEY_PATTERN, 3).try_cast("int").alias("batch"),
    )
    return parsed.filter(F.col("snapshot_date").isNotNull() & (F.col("batch") > 0))


def typed_rows(texts: DataFrame, table: str, kept: Sequence[str] = ("object_key",)) -> DataFrame:
    """Decoded text rows with the exported columns of ``table`` typed, after those of ``kept`` that there are.

    Text that is no number or date, or doesn't fit its column, gives null.
    """
    kinds = {f.name: f.dataType.simpleString() for f in STORED_SCHEMAS[table].fields}

    def typed(c: str) -> F.Column:
        kind = kinds.get(c, "string")
        value = F.col(c) if kind in ("string", "date") else _number(c)
        return value.try_cast(kind).alias(c)

    return texts.select(*[c for c in kept if c in texts.columns], *[typed(c) for c in EXPORT_COLUMNS[table]])


def snapshot_rows(objects: DataFrame, snapshot_date: str, table: str) -> DataFrame:
    """Typed data rows of the batch objects of ``table`` in the snapshot of ``snapshot_date``."""
    batches = batch_objects(objects.filter(F.col("object_key").startswith(f"{snapshot_date}/{table}/")))
    return typed_rows(decode_csv_objects(batches, EXPORT_COLUMNS[table]), table).drop("object_key")


def snapshot_inventory(objects: DataFrame) -> DataFrame:
    """Per snapshot date and table: objects, data rows, largest batch number,
    missing batch numbers and objects written after the snapshot date (UTC)."""
    return (
        count_data_rows(batch_objects(objects).select("snapshot_date", "table_name", "batch", "last_modified", "body"))
        .groupBy("snapshot_date", "table_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("objects"),
            F.sum("data_rows").cast("bigint").alias("data_rows"),
            F.max("batch").cast("int").alias("max_batch"),
            F.countDistinct("batch").alias("_distinct"),
            F.count(F.when(utc_date(F.col("last_modified")) > F.col("snapshot_date"), 1))
            .cast("bigint")
            .alias("late_objects"),
        )
        .withColumn("missing_batches", (F.col("max_batch") - F.col("_distinct")).cast("bigint"))
        .select("snapshot_date", "table_name", "objects", "data_rows", "max_batch", "missing_batches", "late_objects")
    )


def snapshot_object_sizes(objects: DataFrame) -> DataFrame:
    """Per snapshot date and table: batch objects, their bytes, and the smallest and
    largest object (of equal ones, the first key)."""
    size = F.col("size_bytes")
    return (
        batch_objects(objects.select("object_key", "size_bytes"))
        .groupBy("snapshot_date", "table_name")
        .agg(
            F.count("*").alias("objects"),
            F.sum(size).alias("total_bytes"),
            F.min(F.struct(size.alias("size"), "object_key")).alias("smallest"),
            F.min(F.struct((-size).alias("size"), "object_key")).alias("largest"),
        )
        .select(
            "snapshot_date",
            "table_name",
            "objects",
            "total_bytes",
            F.col("smallest.size").alias("smallest_bytes"),
            F.col("smallest.object_key").alias("smallest_key"),
            (-F.col("largest.size")).alias("largest_bytes"),
            F.col("largest.object_key").alias("largest_key"),
        )
    )


def snapshot_duplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Booking ids delivered on more than one data line, with the objects holding them."""
    return (
        bookings.filter(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("occurrences"),
            F.array_sort(F.collect_set("object_key")).alias("object_keys"),
        )
        .filter(F.col("occurrences") > 1)
    )


__all__ = [
    "SnapshotError",
    "require_tables",
    "batch_objects",
    "decode_bookings",
    "decode_destinations",
    "list_snapshot_objects",
    "routed_objects",
    "routed_table",
    "snapshot_bookings",
    "snapshot_destinations",
    "snapshot_duplicate_bookings",
    "snapshot_inventory",
    "snapshot_object_sizes",
    "snapshot_rows",
    "typed_rows",
]
