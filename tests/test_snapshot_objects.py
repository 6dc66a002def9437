import datetime as dt
import gzip

from pyspark.sql import functions as F

from wayfare.operators.snapshot import list_snapshot_objects, snapshot_bookings, snapshot_inventory
from wayfare.sinks.csv_objects import csv_gzip
from wayfare.sources.object_store import OBJECT_SCHEMA

HEADER = ["booking_id", "customer_id", "booking_date", "cost_per_passenger", "number_of_passengers", "total_booking_value", "destination"]


def _obj(key, body, day=1):
    return (key, len(body), dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc), body)


def _store(spark):
    book = csv_gzip(HEADER, [["1", "7", "2026-01-01", "200.5", "2", "401.0", "Paris"], ["2", "8", "2026-01-02", "10.99", "1", "10.99", "Oslo"]])
    dest = csv_gzip(["destination_id", "destination", "country", "popular_season"],
                    [["1", "Paris", "France", "Spring"], ["2", 'Nolo, "Old" Town', "X", "Summer"], ["3", "Paris", "USA", "Winter"]])
    plain = "destination_id,destination,country,popular_season\n9,Ghost,Y,Summer\n".encode()
    rows = [
        _obj("2026-03-01/", b""),
        _obj("2026-03-01/booking/", b""),
        _obj("2026-03-01/booking/booking_2026-03-01_batch_1.csv", book),
        _obj("2026-03-01/booking_archive/booking_2026-02-20_batch_1.csv", book, day=2),
        _obj("2026-03-01/destination/destination_2026-03-01_batch_1.csv", dest),
        _obj("2026-03-01/destination/destination_2026-03-01_batch_1.csv.bak", dest),
        _obj("2026-03-01/destination/README.txt", b"notes"),
        _obj("2026-03-01/logs/run.log", b"log"),
        _obj("2026-03-02/destination/destination_2026-03-02_batch_3.csv", gzip.compress(plain), day=3),
    ]
    return spark.createDataFrame(rows, OBJECT_SCHEMA)


def test_selection_and_routing(spark):
    got = {r.object_key: (r.selected, r.routed_table) for r in list_snapshot_objects(_store(spark), "2026-03-01").collect()}
    assert got["2026-03-01/"] == (False, None)
    assert got["2026-03-01/booking_archive/booking_2026-02-20_batch_1.csv"] == (True, "booking")
    assert got["2026-03-01/destination/destination_2026-03-01_batch_1.csv.bak"] == (False, None)
    assert got["2026-03-01/logs/run.log"] == (False, None)
    assert not any(k.startswith("2026-03-02") for k in got)


def test_decoded_types(spark):
    b = snapshot_bookings(_store(spark), "2026-03-01").filter(F.col("booking_id") == 1).first()
    assert str(b.cost_per_passenger) == "200.50" and b.booking_date == dt.date(2026, 1, 1)


def test_inventory_counts_only_well_formed_batch_keys(spark):
    inv = {(r.snapshot_date.isoformat(), r.table_name): tuple(r)[2:] for r in snapshot_inventory(_store(spark)).collect()}
    assert inv == {
        ("2026-03-01", "booking"): (1, 2, 1, 0, 0),
        ("2026-03-01", "destination"): (1, 3, 1, 0, 0),
        ("2026-03-02", "destination"): (1, 1, 3, 2, 1),
    }
