"""Numbers beyond the stored types are reported and set aside, never replaced.  All rows are made up."""

from golden import BOOKING_CSV, write_inputs
from wayfare.operators.cleanse import cleanse_bookings, destination_mapping, prepare_bookings
from wayfare.operators.constraints import check_numeric_range
from wayfare.plans.load import cleanse_inputs, load_star_schema
from wayfare.sources.raw_files import read_raw_file
from wayfare.sources.warehouse import Warehouse

LARGE = """9,110,1,2023-06-05,Oslo,1,12345678901.00
10,111,1,2023-06-06,Oslo,1,1234567890123.00
11,112,1,2023-06-07,Oslo,5000000000000,100.00
12,113,1,2023-06-08,Oslo,1,a lot
13,114,1,2023-06-09,Oslo,100000000000000000000,10.00
14,115,1,2023-06-09,Oslo,1,1000000000000000000000000
15,116,1,2023-06-09,Oslo,1e40,-1e50
"""


def test_large_and_unreadable_numbers_are_quarantined(spark, scratch):
    paths = write_inputs(scratch, booking=BOOKING_CSV + LARGE)
    raw = {t: read_raw_file(spark, p, t, label="row" if t == "booking" else None) for t, p in paths.items()}
    warehouse = Warehouse.create(spark, f"{scratch}/warehouse")
    found = {(r.column_name, r.value) for r in check_numeric_range(cleanse_inputs(raw, warehouse).cleansed).collect()}
    assert {
        ("cost_per_passenger", "12345678901.00"),
        ("cost_per_passenger", "1234567890123.00"),
        ("number_of_passengers", "5000000000000"),
        ("number_of_passengers", "100000000000000000000"),
        ("total_booking_value", "1000000000000000000000.00"),
        ("cost_per_passenger", "1000000000000000000000000.00"),
    } <= found
    load_star_schema(raw, warehouse, f"{scratch}/quarantine")
    assert {r.booking_id for r in warehouse.read("booking").collect()} == {101, 102, 103, 104}
    reasons = {r.row_id: r.reasons for r in spark.read.parquet(f"{scratch}/quarantine").filter("table_name = 'booking'").collect()}
    assert reasons == {**{i: ["numeric_range"] for i in (109, 110, 111, 112, 114, 115, 116) if i in reasons}, 113: ["not_null"]}
    assert {114, 115, 116} <= set(reasons)


def test_cleansed_bookings_keep_large_numbers(spark, scratch):
    paths = write_inputs(scratch, booking=BOOKING_CSV + LARGE)
    raw = {t: read_raw_file(spark, p, t, label="row" if t == "booking" else None) for t, p in paths.items()}
    names = raw["destination"].select("destination_id", "destination")
    rows = cleanse_bookings(prepare_bookings(raw["booking"], destination_mapping(names, names.limit(0))))
    kinds = dict(rows.dtypes)
    assert (kinds["cost_per_passenger"], kinds["number_of_passengers"], kinds["total_booking_value"]) == ("decimal(20,2)", "bigint", "decimal(38,2)")
    found = {r.booking_id: (r.number_of_passengers, str(r.total_booking_value)) for r in rows.collect()}
    assert found[112] == (5_000_000_000_000, "500000000000000.00") and found[114] == (None, "1000000000000000000000.00")
