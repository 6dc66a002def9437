"""The history of snapshots against hand-worked cases.  All rows are made up."""

from datetime import date

from pyspark.sql import functions as F

from wayfare.operators.history import record_versions
from wayfare.plans.history import snapshot_history
from wayfare.schema import EXPORT_COLUMNS
from wayfare.sinks.csv_objects import csv_gzip
from wayfare.sources.object_store import ObjectStore

BOOKING = ("7", "1", "2025-01-01", "200.5", "2", "401", "Oslo")


def stored(day, table, rows, batch=1):
    return f"2026-03-{day:02}/{table}/{table}_2026-03-{day:02}_batch_{batch}.csv", csv_gzip(EXPORT_COLUMNS[table], rows)


def test_versions_of_every_record(spark, scratch):
    def ana(last, email="a@example.com"):
        return ("1", "Ana", last, email, "")

    objects = [
        stored(1, "customer", [ana("Reis"), ana("Reis"), ("2", "Bo", "Lund", "b@example.com", "5")]),
        stored(2, "customer", [ana("Reis"), ("", "No", "Id", "n@example.com", "")]),
        stored(2, "customer", [("2", "Bo", "Lund", "b@example.com", "6"), ("2", "Bo", "Lund", "b@example.com", "7")], batch=2),
        stored(3, "customer", [ana("reis", "z@example.com"), ("2.0", "Bo", "Lund", "b@example.com", "5")]),
        stored(5, "customer", [ana("Reis")]),
        stored(1, "booking", [BOOKING]),
        stored(3, "booking", [("7.0", "1", "2025-01-01", "200.50", "2.0", "401.00", "Oslo")]),
        stored(4, "booking", [(*BOOKING[:5], "400", "Oslo")]),
        ("2026-03-04/booking/notes.csv", b"booking_id\n9\n"),
        stored(1, "destination", []),
    ]
    store = ObjectStore.create(spark, f"{scratch}/bucket")
    store.put(spark.createDataFrame(objects[:-4], "object_key string, body binary"))
    early = {tuple(r)[:4] for r in snapshot_history(store.objects(), f"{scratch}/early").collect()}
    store.put(spark.createDataFrame(objects[-4:], "object_key string, body binary"))
    found = sorted(map(tuple, snapshot_history(store.objects(), f"{scratch}/history").collect()))

    def day(n):
        return date(2026, 3, n)

    assert found == [
        ("booking", 7, 1, day(1), day(3), []),
        ("booking", 7, 2, day(4), day(4), ["total_booking_value"]),
        ("customer", 1, 1, day(1), day(2), []),
        ("customer", 1, 2, day(3), day(3), ["email", "last_name"]),
        ("customer", 1, 3, day(5), day(5), ["email", "last_name"]),
        ("customer", 2, 1, day(1), day(3), []),
    ]
    assert early <= {r[:4] for r in found}
    values = spark.read.parquet(f"{scratch}/history/booking").orderBy("version").select("version", F.col("total_booking_value").cast("string"), "destination")
    assert [tuple(r) for r in values.collect()] == [(1, "401.00", "Oslo"), (2, "400.00", "Oslo")]
    aside = sorted((r.row_id or 0, r.snapshot_date, r.reason) for r in spark.read.parquet(f"{scratch}/history/set_aside").collect())
    assert aside == [(0, day(2), "no_id"), (2, day(2), "differing_rows")]


def test_history_of_an_empty_bucket(spark, scratch):
    assert snapshot_history(ObjectStore.create(spark, f"{scratch}/bucket").objects(), f"{scratch}/history").count() == 0


def test_versions_are_found_in_one_sorted_pass(spark):
    ana, bo = ["1", "Ana"], ["1", "Bo"]
    rows = [("customer", 1, date(2026, 3, d), r) for d, r in ((1, ana), (1, ana), (2, bo), (4, bo), (5, ana), (5, bo), (7, bo), (8, ana))]
    records = spark.createDataFrame([*rows, ("customer", None, date(2026, 3, 1), ana)], "table_name string, row_id bigint, snapshot_date date, record array<string>")
    history = record_versions(records)
    found = sorted((r.version, r.first_date.day, r.last_date.day, r.record) for r in history.versions.collect())
    assert found == [(1, 1, 1, ana), (2, 2, 7, bo), (3, 8, 8, ana)]
    assert sorted((r.snapshot_date.day, r.reason, r.rows) for r in history.set_aside.collect()) == [(1, "no_id", 1), (5, "differing_rows", 2)]
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (history.versions, history.set_aside)]
    assert "Aggregate" not in plans[0]
    # Blocks without any row set aside are skipped.
    assert "PushedFilters: [IsNotNull(reason)]" in plans[1]
