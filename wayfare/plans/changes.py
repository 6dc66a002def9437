"""Export only what has changed since a full snapshot.

The changed rows of a table lie in objects named
``changes/<base>_<date>/<table>/rows_<n>.csv``, with all exported columns, and
the ids of removed rows in ``removed_<n>.csv`` beside them.  No such key is
taken for a part of a dated snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.changes import changed_rows, with_changes
from wayfare.operators.numbering import assign_batches
from wayfare.operators.snapshot import snapshot_rows, typed_rows
from wayfare.plans.export import as_text, export_rows
from wayfare.schema import BATCH_SIZE, EXPORT_COLUMNS, PRIMARY_KEYS, TABLES
from wayfare.session import materialize
from wayfare.sinks.csv_objects import encode_csv_objects
from wayfare.sources.object_store import ObjectStore, decode_csv_objects


def _folder(base_date: str, date: str, table: str) -> str:
    return f"changes/{base_date}_{date}/{table}/"


def export_changes(
    store: ObjectStore,
    customers: DataFrame,
    destinations: DataFrame,
    bookings: DataFrame,
    base_date: str,
    date: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Store the differences between the tables and the snapshot of ``base_date``.

    Returns ``table_name``, ``row_id`` and ``change`` for every id that differs.
    Objects that the store already holds stay as they are.
    """
    listed, encoded = [], []
    for table, rows in export_rows(customers, destinations, bookings).items():
        key, folder = PRIMARY_KEYS[table], _folder(base_date, date, table)
        changes = materialize(changed_rows(rows, snapshot_rows(store.objects(), base_date, table), key), f"{table}-changes")
        listed.append(changes.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_id"), "change"))
        gone = F.col("change") == "removed"
        for name, kept, columns in (("rows", ~gone, EXPORT_COLUMNS[table]), ("removed", gone, (key,))):
            numbered = assign_batches(changes.filter(kept), key, batch_size)
            texts = numbered.select(
                F.concat(F.lit(f"{folder}{name}_"), F.col("batch").cast("string"), F.lit(".csv")).alias("object_key"),
                "position",
                *[as_text(table, c).alias(c) for c in columns],
            )
            encoded.append(encode_csv_objects(texts, columns))
    objects = reduce(lambda a, b: a.unionByName(b), encoded)
    held = store.with_prefix(f"changes/{base_date}_{date}/").select("object_key")
    store.put(objects.join(held, "object_key", "left_anti"))
    return reduce(lambda a, b: a.unionByName(b), listed)


def rows_with_changes(store: ObjectStore, base_date: str, date: str, table: str) -> DataFrame:
    """The rows of ``table`` as of ``date``: the snapshot of ``base_date`` and the changes stored since."""
    if table not in TABLES:
        raise ValueError(f"no table {table!r}")
    key, folder = PRIMARY_KEYS[table], _folder(base_date, date, table)
    stored = typed_rows(decode_csv_objects(store.with_prefix(folder), EXPORT_COLUMNS[table]), table)
    gone = F.col("object_key").startswith(f"{folder}removed_")
    changes = stored.withColumn("change", F.when(gone, "removed").otherwise("stored")).drop("object_key")
    return with_changes(snapshot_rows(store.objects(), base_date, table), changes, key)
