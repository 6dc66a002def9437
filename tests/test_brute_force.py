"""Jobs without a SQL statement, checked against plain Python over the same rows."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from wayfare import jobs
from wayfare.operators import constraints as K
from wayfare.operators.numbering import assign_serial_ids
from wayfare.operators.report import report_reconciliation
from wayfare.operators.snapshot import snapshot_duplicate_bookings
from wayfare.schema import STORED_SCHEMAS

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]


def _python_date(text):
    """Independent reading of the date layouts, tried in order."""
    if text is None:
        return None, "missing"

    def day(y, m, d):
        try:
            return dt.date(int(y), int(m), int(d))
        except ValueError:
            return None

    tries = []
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?", text)
    if m:
        tries.append(day(m[1], m[2], m[3]))
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})", text)
    if m:
        tries.append(day(m[1], m[2], m[3]))
    for sep in ("/", "-"):
        m = re.fullmatch(rf"(\d{{1,2}}){sep}(\d{{1,2}}){sep}(\d{{4}})", text)
        if m:
            tries += [day(m[3], m[1], m[2]), day(m[3], m[2], m[1])]
    m = re.fullmatch(r"([A-Za-z]+) (\d{1,2}), (\d{4})", text)
    if m and m[1] in MONTHS:
        tries.append(day(m[3], MONTHS.index(m[1]) + 1, m[2]))
    m = re.fullmatch(r"(\d{1,2}) ([A-Za-z]{3}) (\d{4})", text)
    if m and m[2] in [n[:3] for n in MONTHS]:
        tries.append(day(m[3], [n[:3] for n in MONTHS].index(m[2]) + 1, m[1]))
    found = next((d for d in tries if d is not None), None)
    return found, "ok" if found else "bad"


def test_dates_of_the_whole_booking_file(spark, data_root):
    rows = jobs.parse_booking_dates(spark, f"{data_root}/sf0.01").collect()
    statuses = Counter()
    for r in rows:
        assert (r.booking_date, r.status) == _python_date(r.booking_date_text), r.booking_date_text
        statuses[r.status] += 1
    assert statuses["ok"] and statuses["bad"] and statuses["missing"]


def test_serial_ids_follow_the_largest_id_in_name_order(spark):
    rows = [(None, "b", "X", "Summer"), (None, "a", "Z", "Spring"), (None, "a", "Y", "Winter"), (None, "a", "Y", "Winter")]
    incoming = spark.createDataFrame(rows, STORED_SCHEMAS["destination"])
    used = spark.createDataFrame([(7,), (40,), (None,)], "destination_id bigint")
    for per_bucket in (1_000_000, 2):
        out = assign_serial_ids(incoming, "destination_id", ["destination", "country", "popular_season"], used,
                                rows_per_bucket=per_bucket).collect()
        got = sorted((r.destination_id, r.destination, r.country) for r in out)
        assert got == [(41, "a", "Y"), (42, "a", "Y"), (43, "a", "Z"), (44, "b", "X")]


def test_numeric_ranges_of_money_and_integers(spark):
    rows = [
        (1, 1, 1, dt.date(2024, 1, 1), Decimal("99999999.99"), 1, Decimal("99999999.99")),
        (2, 1, 1, dt.date(2024, 1, 1), Decimal("100000000.00"), 2, Decimal("200000000.00")),
        (3_000_000_000, 1, 1, dt.date(2024, 1, 1), Decimal("-100000000.005"), 1, Decimal("1.00")),
    ]
    bookings = spark.createDataFrame(
        rows,
        "booking_id bigint, customer_id bigint, destination_id bigint, booking_date date, "
        "cost_per_passenger decimal(18,3), number_of_passengers bigint, total_booking_value decimal(18,2)",
    )
    got = {(r.column_name, r.value): r.rows for r in K.check_numeric_range({"booking": bookings}).collect()}
    assert got == {
        ("cost_per_passenger", "100000000.00"): 1,
        ("total_booking_value", "200000000.00"): 1,
        ("booking_id", "3000000000"): 1,
        ("cost_per_passenger", "-100000000.01"): 1,
    }


def test_emails_compare_exactly_and_stored_rows_count(spark):
    schema = STORED_SCHEMAS["customer"]
    # made-up customers for the test
    stored = spark.createDataFrame([(1, "A", "B", "a@x.example", "1"), (2, "C", "D", "c@x.example", "2")], schema)
    incoming = spark.createDataFrame(
        [(3, "E", "F", "A@x.example", "3"), (4, "G", "H", "c@x.example", "4"), (4, "G", "H", "g@x.example", "4")], schema
    )
    got = {(r.column_name, r.value): (r.occurrences, r.stored_occurrences)
           for r in K.check_unique({"customer": incoming}, {"customer": stored}).collect()}
    assert got == {("email", "c@x.example"): (2, 1), ("customer_id", "4"): (2, 0)}


def test_snapshot_duplicates_list_their_objects(spark):
    rows = [("k/b", 1), ("k/a", 1), ("k/a", 1), ("k/c", 2), ("k/c", None)]
    df = spark.createDataFrame(rows, "object_key string, booking_id bigint")
    got = [(r.booking_id, r.occurrences, r.object_keys) for r in snapshot_duplicate_bookings(df).collect()]
    assert got == [(1, 3, ["k/a", "k/b"])]


def test_reconciliation_per_stored_row(spark):
    dest = spark.createDataFrame([(1, "Paris"), (2, "Oslo"), (3, "Paris")], "destination_id bigint, destination string")
    snap = spark.createDataFrame([("Paris", 2), ("Paris", 2), ("Rome", 5)], "destination string, total_bookings_per_destination bigint")
    store = spark.createDataFrame([("Paris", 3), ("Paris", 3), ("Oslo", 1)], "destination string, total_bookings_per_destination bigint")
    got = sorted(tuple(r) for r in report_reconciliation(dest, snap, store).collect())
    assert got == [(1, "Paris", 2, 3, 1), (2, "Oslo", 0, 1, 1), (3, "Paris", 2, 3, 1)]


def test_filled_values_are_the_median_and_one(spark, small_tables):
    audit = jobs.imputation_audit(spark, small_tables).first()
    filled = jobs.fill_booking_defaults(spark, small_tables)
    costs = {r.cost_per_passenger for r in filled.filter(F.col("cost_filled")).collect()}
    assert costs == {audit.median_cost}
    passengers = {r.number_of_passengers for r in filled.filter(F.col("passengers_filled")).collect()}
    assert passengers == {1}
