import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wayfare.operators.snapshot import decode_bookings, decode_destinations
from wayfare.plans.export import export_snapshot, stale_batches
from wayfare.schema import STORED_SCHEMAS
from wayfare.sources.object_store import ObjectStore, body_text


def _tables(spark, n_bookings, names=None):
    """Made-up stored tables for the tests."""
    names = names or ["Paris", "Oslo", 'Nolo, "Old" Town', "Évora"]
    customers = spark.createDataFrame(
        [(i, f"F{i}", f"L{i}", f"u{i}@example.com", f"555-{i:04d}") for i in range(1, 8)], STORED_SCHEMAS["customer"]
    )
    destinations = spark.createDataFrame(
        [(i + 1, n, "Country", "Summer") for i, n in enumerate(names)], STORED_SCHEMAS["destination"]
    )
    bookings = spark.createDataFrame(
        [
            (b, 1 + b % 7, 1 + b % len(names), dt.date(2024, 1, 1) + dt.timedelta(days=b % 300),
             Decimal("100.50") + b, 1 + b % 3, (Decimal("100.50") + b) * (1 + b % 3))
            for b in range(1, n_bookings + 1)
        ],
        STORED_SCHEMAS["booking"],
    )
    return customers, destinations, bookings


def _statuses(manifest, table="booking"):
    return {r.batch: (r.row_count, r.status) for r in manifest.filter(F.col("table_name") == table).collect()}


def test_export_round_trip_and_rerun(spark, scratch):
    customers, destinations, bookings = _tables(spark, 120)
    store = ObjectStore.create(spark, f"{scratch}/bucket")
    manifest = export_snapshot(store, customers, destinations, bookings, "2026-01-02", rows_per_bucket=17)
    assert _statuses(manifest) == {1: (50, "written"), 2: (50, "written"), 3: (20, "written")}
    first = {r.batch: (r.first_id, r.last_id) for r in manifest.filter("table_name = 'booking'").collect()}
    assert first == {1: (1, 50), 2: (51, 100), 3: (101, 120)}

    objects = store.objects()
    back = decode_bookings(objects.filter(F.col("object_key").contains("/booking/"))).drop("object_key")
    expected = bookings.join(destinations.select("destination_id", "destination"), "destination_id").drop("destination_id")
    assert sorted(back.collect()) == sorted(expected.select(*back.columns).collect())
    dests = decode_destinations(objects.filter(F.col("object_key").contains("/destination/"))).drop("object_key")
    assert sorted(dests.collect()) == sorted(destinations.collect())

    text = body_text(objects.filter(F.col("object_key").endswith("booking_2026-01-02_batch_1.csv")).first().body)
    assert text.splitlines()[0] == (
        "booking_id,customer_id,booking_date,cost_per_passenger,number_of_passengers,total_booking_value,destination"
    )
    assert text.splitlines()[1].split(",")[3] == "101.50"

    again = export_snapshot(store, customers, destinations, bookings, "2026-01-02")
    assert {r.status for r in again.collect()} == {"skipped"}
    assert store.objects().count() == objects.count()


def test_grown_table_adds_a_batch_and_reports_the_short_one_stale(spark, scratch):
    customers, destinations, small = _tables(spark, 60)
    store = ObjectStore.create(spark, f"{scratch}/bucket")
    export_snapshot(store, customers, destinations, small, "2026-01-02")
    _, _, grown = _tables(spark, 120)
    manifest = export_snapshot(store, customers, destinations, grown, "2026-01-02")
    assert _statuses(manifest) == {1: (50, "skipped"), 2: (50, "stale"), 3: (20, "written")}
    stale = stale_batches(store, customers, destinations, grown, "2026-01-02").collect()
    assert [(r.table_name, r.batch, r.stored_rows, r.current_rows) for r in stale] == [("booking", 2, 10, 50)]
    # the stale object is left untouched
    short = store.objects().filter(F.col("object_key").endswith("booking_2026-01-02_batch_2.csv")).collect()
    assert len(short) == 1 and len(body_text(short[0].body).splitlines()) == 11
