"""Exported changes, and a warehouse rebuilt from a snapshot.  All rows are made up."""

from datetime import date
from decimal import Decimal

import pytest

from wayfare.operators.snapshot import SnapshotError
from wayfare.plans.changes import export_changes, rows_with_changes
from wayfare.plans.export import export_rows, export_snapshot
from wayfare.plans.restore import restore_from_snapshot
from wayfare.schema import STORED_SCHEMAS, TABLES
from wayfare.sinks.csv_objects import csv_gzip
from wayfare.sources.object_store import ObjectStore
from wayfare.sources.warehouse import Warehouse


def tables(spark, customers, destinations, bookings):
    rows = {
        "customer": [(i, "Ana", name, f"c{i}@example.com", "") for i, name in customers],
        "destination": [(i, name, "Norway", "Winter") for i, name in destinations],
        "booking": [(i, c, d, date(2025, 1, i), Decimal(cost), 2, Decimal(cost) * 2) for i, c, d, cost in bookings],
    }
    return {t: spark.createDataFrame(rows[t], STORED_SCHEMAS[t]) for t in TABLES}


OLD = ([(1, "Reis"), (2, 'Lund, "Jr."'), (3, "Sato\nline")], [(1, "Oslo"), (2, "Bergen"), (3, "Paris"), (4, "Paris")], [(1, 1, 1, "9.50"), (2, 2, 2, "8"), (3, 3, 1, "7"), (4, 1, 3, "6")])
NEW = ([(1, "Reis"), (2, "Lund"), (4, "Roy")], [(1, "Oslo"), (2, "Åre"), (3, "Paris"), (4, "Paris")], [(1, 1, 1, "9.50"), (2, 2, 2, "8"), (4, 1, 3, "6.01"), (5, 4, 1, "1")])


def test_base_plus_changes_gives_the_stored_rows(spark, scratch):
    store, old, new = ObjectStore.create(spark, f"{scratch}/bucket"), tables(spark, *OLD), tables(spark, *NEW)
    export_snapshot(store, *old.values(), "2026-12-29", batch_size=2)
    held = {r.object_key: bytes(r.body) for r in store.objects().collect()}
    changes = export_changes(store, *new.values(), "2026-12-29", "2026-12-31", batch_size=2).collect()
    assert sorted(map(tuple, changes)) == [
        *[("booking", 2, "changed"), ("booking", 3, "removed"), ("booking", 4, "changed"), ("booking", 5, "added")],
        *[("customer", 2, "changed"), ("customer", 3, "removed"), ("customer", 4, "added"), ("destination", 2, "changed")],
    ]
    assert held.items() <= {r.object_key: bytes(r.body) for r in store.objects().collect()}.items()
    for table, rows in export_rows(*new.values()).items():
        assert sorted(rows_with_changes(store, "2026-12-29", "2026-12-31", table).collect()) == sorted(rows.collect())
    again = export_changes(store, *new.values(), "2026-12-29", "2026-12-31", batch_size=2).count()
    assert again == len(changes) and store.objects().count() == store.objects().select("object_key").distinct().count()


def test_restored_tables_and_rows_set_aside(spark, scratch):
    store, old = ObjectStore.create(spark, f"{scratch}/bucket"), tables(spark, *OLD)
    export_snapshot(store, *old.values(), "2026-12-29", batch_size=2)
    fields = ["booking_id", "customer_id", "booking_date", "cost_per_passenger", "number_of_passengers", "total_booking_value", "destination"]
    more = [
        ("1", "1", "2025-01-01", "9.5", "2", "19", "Oslo"),  # booking 1 in other words
        ("6", "9", "2025-01-06", "1", "1", "1", "Oslo"),
        ("7", "1", "", "1", "1", "1", "Oslo"),
        ("8", "1", "2025-01-08", "1", "1", "1", "oslo"),
        ("9", "1", "2025-01-09", "1", "1", "1", "Oslo"),
        ("9", "1", "2025-01-09", "1", "1", "1", "Bergen"),
    ]
    key = "2026-12-29/booking/booking_2026-12-29_batch_5.csv"
    store.put(spark.createDataFrame([(key, csv_gzip(fields, more))], "object_key string, body binary"))
    warehouse = Warehouse.create(spark, f"{scratch}/warehouse")
    found = restore_from_snapshot(store.objects(), "2026-12-29", warehouse, f"{scratch}/aside")
    assert [tuple(r) for r in found.missing_batches.orderBy("batch").collect()] == [("booking", 3), ("booking", 4)]
    for table in ("customer", "destination"):
        assert sorted(warehouse.read(table).collect()) == sorted(old[table].collect())
    assert sorted(found.bookings.collect()) == sorted(warehouse.read("booking").collect()) == sorted(old["booking"].filter("booking_id < 4").collect())
    aside = sorted((r.row_id, r.reason) for r in found.set_aside.collect())
    assert aside == [(4, "several_destinations"), (6, "no_customer"), (7, "incomplete"), (8, "no_destination"), (9, "differing_rows"), (9, "differing_rows")]


def test_nothing_is_restored_without_every_table(spark, scratch):
    store = ObjectStore.create(spark, f"{scratch}/bucket")
    store.put(spark.createDataFrame([("2026-12-29/booking/booking_2026-12-29_batch_1.csv", b"")], "object_key string, body binary"))
    warehouse = Warehouse.create(spark, f"{scratch}/warehouse")
    with pytest.raises(SnapshotError, match="customer, destination"):
        restore_from_snapshot(store.objects(), "2026-12-29", warehouse, f"{scratch}/aside")
    assert warehouse.read("customer").count() == 0
