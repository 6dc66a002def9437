import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import BOOKING_CSV, DESTINATION_CSV, EXPECTED_REPORT, write_inputs
from wayfare.operators import cleanse as C
from wayfare.plans.daily import daily_run
from wayfare.plans.load import LoadRejected, cleanse_inputs, load_star_schema, validate
from wayfare.sources.object_store import ObjectStore
from wayfare.sources.raw_files import read_raw_file
from wayfare.sources.warehouse import Warehouse


def _raw(spark, paths):
    return {t: read_raw_file(spark, paths[t], t, label="row") if t == "booking" else read_raw_file(spark, paths[t], t) for t in paths}


def _report_rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_daily_run_through_warehouse_and_snapshot(spark, scratch):
    raw = _raw(spark, write_inputs(scratch))
    wh = Warehouse.create(spark, f"{scratch}/wh")
    store = ObjectStore.create(spark, f"{scratch}/bucket")
    report = daily_run(raw, wh, store, f"{scratch}/quarantine", "2024-01-01", strict=True)
    assert _report_rows(report) == EXPECTED_REPORT
    assert wh.read("booking").count() == 4
    keys = sorted(r.object_key for r in store.objects().collect())
    assert keys == [
        "2024-01-01/booking/booking_2024-01-01_batch_1.csv",
        "2024-01-01/customer/customer_2024-01-01_batch_1.csv",
        "2024-01-01/destination/destination_2024-01-01_batch_1.csv",
    ]


def _violations(spark, scratch, **files):
    raw = _raw(spark, write_inputs(scratch, **files))
    wh = Warehouse.create(spark, f"{scratch}/wh")
    return {(r.table_name, r.rule, r.column_name, r.value): r.violations for r in validate(cleanse_inputs(raw, wh)).collect()}


def test_booking_for_dropped_customer_breaks_foreign_key(spark, scratch):
    booking = BOOKING_CSV + "9,110,3,2023-06-05,Paris,1,10.00\n"
    assert _violations(spark, scratch, booking=booking) == {("booking", "foreign_key", "customer_id", "3"): 1}


def test_unlisted_seasons_break_the_enum(spark, scratch):
    destination = DESTINATION_CSV + "7,Rome,Italy,fall\n8,Nice,France, winter\n"
    assert _violations(spark, scratch, destination=destination) == {
        ("destination", "enum", "popular_season", "Fall"): 1,
        ("destination", "enum", "popular_season", " winter"): 1,
    }


def test_length_limit_is_inclusive_and_ignores_trailing_spaces(spark, scratch):
    from golden import CUSTOMER_CSV

    thirty, thirty_one = "A" * 30, "B" * 31
    customer = CUSTOMER_CSV + f"6,{thirty},X,x6@example.com,1\n7,{thirty_one},Y,y7@example.com,2\n8,{thirty}   ,Z,z8@example.com,3\n"
    assert _violations(spark, scratch, customer=customer) == {("customer", "length", "first_name", thirty_one): 1}


def test_second_destination_with_the_same_name_fans_out(spark, scratch):
    destination = DESTINATION_CSV + "9,Paris,USA,Summer\n"
    got = _violations(spark, scratch, destination=destination)
    assert got == {("booking", "unique", "booking_id", "101"): 2, ("booking", "unique", "booking_id", "102"): 2}


def test_bad_date_is_flagged_not_parsed(spark, scratch):
    booking = BOOKING_CSV + "9,111,1,02/30/2023,Paris,1,10.00\n"
    raw = _raw(spark, write_inputs(scratch, booking=booking))
    dates = {r.line_no: (r.booking_date, r.status) for r in C.parse_booking_dates(raw["booking"]).collect()}
    assert dates[9] == (None, "bad")
    assert dates[1] == (dt.date(2023, 3, 4), "ok")
    assert dates[6] == (None, "missing")


def test_strict_load_twice_is_rejected_without_writing(spark, scratch):
    paths = write_inputs(scratch)
    wh = Warehouse.create(spark, f"{scratch}/wh")
    load_star_schema(_raw(spark, paths), wh, f"{scratch}/q", strict=True)
    before = {t: wh.read(t).count() for t in ("customer", "destination", "booking")}
    with pytest.raises(LoadRejected) as err:
        load_star_schema(_raw(spark, paths), wh, f"{scratch}/q", strict=True)
    rules = {r.rule for r in err.value.violations.collect()}
    assert rules == {"unique"}
    assert {t: wh.read(t).count() for t in before} == before


def test_missing_input_fails_before_any_write(spark, scratch):
    paths = write_inputs(scratch)
    paths["booking"] = f"{scratch}/absent.csv"
    wh = Warehouse.create(spark, f"{scratch}/wh")
    with pytest.raises(Exception):
        raw = _raw(spark, paths)
        load_star_schema(raw, wh, f"{scratch}/q")
    assert wh.read("customer").count() == 0


def test_all_costs_missing_leaves_a_null_median(spark, scratch):
    booking = "row,booking_id,customer_id,booking_date,destination,number_of_passengers,cost_per_passenger\n0,1,1,2023-01-01,Paris,1,\n"
    raw = _raw(spark, write_inputs(scratch, booking=booking))
    inputs = cleanse_inputs(raw, Warehouse.create(spark, f"{scratch}/wh"))
    assert inputs.median.value is None
    got = _violations(spark, f"{scratch}", booking=booking)
    assert got[("booking", "not_null", "cost_per_passenger", None)] == 1
    assert got[("booking", "not_null", "total_booking_value", None)] == 1
