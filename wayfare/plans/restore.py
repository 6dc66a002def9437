"""Rebuild the stored tables from a snapshot after the warehouse is lost.

A snapshot names a booking's destination where the stored table has its id.
The id comes back only where the name leaves no doubt.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.snapshot import SnapshotError, batch_objects, snapshot_rows
from wayfare.schema import PRIMARY_KEYS, STORED_SCHEMAS, TABLES
from wayfare.session import materialize
from wayfare.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Restored:
    """``bookings``: the restored ones.  ``set_aside``: ``table_name, row_id, reason, record`` of
    every other distinct row.  ``missing_batches``: ``table_name, batch`` below each table's highest."""

    bookings: DataFrame
    set_aside: DataFrame
    missing_batches: DataFrame


def missing_batches(objects: DataFrame, snapshot_date: str) -> DataFrame:
    """``table_name, batch`` of the numbers below each table's highest that no object has.

    Fails if one of the three tables has no object.
    """
    spark = objects.sparkSession
    names = objects.select("object_key").filter(F.col("object_key").startswith(f"{snapshot_date}/"))
    found = batch_objects(names).filter(F.col("table_name").isin(*TABLES)).select("table_name", "batch")
    last = {r["table_name"]: r["last"] for r in found.groupBy("table_name").agg(F.max("batch").alias("last")).collect()}
    absent = [t for t in TABLES if t not in last]
    if absent:
        raise SnapshotError(f"no {', '.join(absent)} objects under {snapshot_date}/")
    numbers = [spark.range(1, n + 1).select(F.lit(t).alias("table_name"), F.col("id").cast("int").alias("batch")) for t, n in last.items()]
    return reduce(lambda a, b: a.unionByName(b), numbers).join(found, ["table_name", "batch"], "left_anti")


def _judged(rows: DataFrame, table: str) -> DataFrame:
    """Distinct ``rows`` with the ``reason`` to set one aside: no number or date where there should be one, or an id with differing rows."""
    key = PRIMARY_KEYS[table]
    rows = materialize(rows.distinct(), f"{table}-rows")
    differing = rows.groupBy(key).count().filter("count > 1").select(key, F.lit(True).alias("_differs"))
    typed = [c for c, kind in rows.dtypes if kind != "string"]
    absent = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in typed])
    reason = F.when(absent, "incomplete").when(F.col("_differs"), "differing_rows")
    return rows.join(differing, key, "left").withColumn("reason", reason).drop("_differs")


def _aside(judged: DataFrame, table: str) -> DataFrame:
    fields = [c for c in judged.columns if c != "reason"]
    return judged.filter("reason is not null").select(
        F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_id"), "reason", F.to_json(F.struct(*fields)).alias("record")
    )


def restore_from_snapshot(objects: DataFrame, snapshot_date: str, warehouse: Warehouse, aside_path: str) -> Restored:
    """Write the customers, destinations and bookings of a snapshot into an empty ``warehouse``.

    Rows that are equal in every value count once.  A booking is restored if its
    customer is, and if exactly one destination has its name and is restored.
    All other rows are written to ``aside_path`` with a reason: ``incomplete``,
    ``differing_rows``, ``no_customer``, ``no_destination`` or
    ``several_destinations``.  Nothing is written if a table has no objects.
    """
    gaps = missing_batches(objects, snapshot_date)
    judged = {t: _judged(snapshot_rows(objects, snapshot_date, t), t) for t in TABLES}
    kept = {t: judged[t].filter("reason is null").drop("reason") for t in ("customer", "destination")}
    names = judged["destination"].groupBy("destination").agg(F.min("destination_id").alias("_low"), F.max("destination_id").alias("_high"))
    ids = names.join(kept["destination"].select(F.col("destination_id").alias("_low"), F.lit(True).alias("_kept")), "_low", "left")
    known = kept["customer"].select("customer_id", F.lit(True).alias("_customer"))
    named = judged["booking"].join(ids, "destination", "left").join(known, "customer_id", "left")
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_customer").isNull(), "no_customer")
        .when(F.col("_low") != F.col("_high"), "several_destinations")
        .when(F.col("_kept").isNull(), "no_destination")
    )
    exported = [c for c in judged["booking"].columns if c != "reason"]
    bookings = materialize(named.select(*exported, F.col("_low").alias("destination_id"), reason.alias("reason")), "named-bookings")
    aside = [_aside(judged[t], t) for t in kept] + [_aside(bookings.drop("destination_id"), "booking")]
    reduce(lambda a, b: a.unionByName(b), aside).write.mode("append").parquet(aside_path)
    for table, rows in kept.items():
        warehouse.append(rows, table)
    restored = bookings.filter("reason is null").select(*[f.name for f in STORED_SCHEMAS["booking"].fields])
    warehouse.append(restored, "booking")
    return Restored(restored, bookings.sparkSession.read.parquet(aside_path), gaps)
