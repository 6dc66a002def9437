"""Snapshots read from a folder of files, raw CSV files, reruns of the load, and hot keys."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from golden import CUSTOMER_CSV, write_inputs
from wayfare import jobs
from wayfare.operators.cleanse import late_booking_rows
from wayfare.operators.constraints import annotate
from wayfare.operators.snapshot import snapshot_object_sizes
from wayfare.plans.daily import daily_run
from wayfare.plans.load import load_star_schema
from wayfare.schema import STORED_SCHEMAS
from wayfare.session import checkpoint_root
from wayfare.sources import Warehouse, read_raw_inputs
from wayfare.sources.object_store import OBJECT_SCHEMA


def test_resumed_load_leaves_the_quarantine_as_it_is(spark, scratch):
    # Two made-up customers share an email.
    customer = CUSTOMER_CSV + "6,Fay,Holt,ana@example.com,1-555-0106\n"
    raw = read_raw_inputs(spark, write_inputs(scratch, customer=customer))
    warehouse = Warehouse.create(spark, f"{scratch}/wh")
    kept = []
    for _ in range(2):
        load_star_schema(raw, warehouse, f"{scratch}/quarantine", resume=True)
        kept.append(sorted(map(str, spark.read.parquet(f"{scratch}/quarantine").collect())))
    assert kept[0] and kept[0] == kept[1]


def test_report_from_raw_files_leaves_no_file(spark, small_tables):
    def written():
        return {path for path, _, _ in os.walk(checkpoint_root(spark).removeprefix("file:"))}

    before = written()
    assert jobs.report_from_raw_files(spark, small_tables).count()
    assert written() == before


def test_rows_of_a_hot_customer_are_split(spark, scratch):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    day, cost = dt.date(2024, 1, 1), Decimal("1.00")
    rows = [(b, 1 if b % 2 else b, 1, day, cost, 1, cost) for b in range(1, 20_001)]
    bookings = spark.createDataFrame(rows, STORED_SCHEMAS["booking"]).repartition(8)
    stored = spark.createDataFrame([], STORED_SCHEMAS["booking"])
    customers = spark.range(1, 19_999).withColumnRenamed("id", "customer_id")
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        marked = annotate("booking", bookings, stored, {"customer_id": customers})
        broken = [r.booking_id for r in marked.collect() if r.reasons]
        plan = marked._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert broken == [20_000]
    assert "skew=true" in plan


def test_late_rows_and_object_sizes(spark):
    columns = "line_no bigint, booking_id string, customer_id string, booking_date string, destination string, number_of_passengers string, cost_per_passenger string"
    dates = ["2023-12-31", "12/31/2023", "2024-01-01", "soon", None]
    raw = spark.createDataFrame([(i, "1", None, date, "Paris", "x", "2") for i, date in enumerate(dates)], columns)
    cost = Decimal("1.00")
    stored = spark.createDataFrame([(1, 1, 1, dt.date(2024, 1, day), cost, 1, cost) for day in (1, 2)], STORED_SCHEMAS["booking"])
    late = late_booking_rows(raw, stored).collect()
    assert [(r.line_no, r.booking_date, r.number_of_passengers) for r in late] == [(i, dt.date(2023, 12, 31), "x") for i in (0, 1)]
    assert late_booking_rows(raw, stored.limit(0)).count() == 0

    def key(n):
        return f"2026-01-01/booking/booking_2026-01-01_batch_{n}.csv"

    sizes = {key(1): 5, key(10): 9, key(2): 9, key(3): 5, "2026-01-01/booking/": 0, key(4) + ".bak": 99}
    objects = spark.createDataFrame([(k, n, dt.datetime(2026, 1, 1), b"") for k, n in sizes.items()], OBJECT_SCHEMA)
    assert [tuple(r) for r in snapshot_object_sizes(objects).collect()] == [(dt.date(2026, 1, 1), "booking", 4, 28, 5, key(1), 9, key(10))]


@pytest.mark.parametrize("header", ["row", ""])
def test_the_first_column_of_bookings_is_the_label(spark, scratch, header):
    from golden import BOOKING_CSV

    booking = BOOKING_CSV.replace("row,", f"{header},", 1) + '9,110,1,2023-03-04,"Par\nis",1,2\n'
    raw = read_raw_inputs(spark, write_inputs(scratch, booking=booking), multiline=True)
    rows = {r.line_no: r.destination for r in raw["booking"].collect()}
    assert len(rows) == 10 and rows[0] == "Paris" and rows[9] == "Par\nis"
