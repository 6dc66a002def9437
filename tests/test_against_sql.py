"""Jobs compared row for row with DuckDB statements of what they compute."""

from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from wayfare import jobs
from wayfare.operators import cleanse, constraints, numbering, report
from wayfare.sources import raw_files

TABLES = ("customer_file", "destination_file", "booking_file", "customer_db", "destination_db", "booking_db")

PAIRS = {
    "scan_customer_file": raw_files.RAW_CUSTOMER_SCAN_SQL,
    "scan_destination_file": raw_files.RAW_DESTINATION_SCAN_SQL,
    "scan_booking_file": raw_files.RAW_BOOKING_SCAN_SQL,
    "cleanse_customers": cleanse.CLEANSED_CUSTOMERS_SQL,
    "normalize_season": cleanse.NORMALIZED_SEASONS_SQL,
    "cleanse_destinations": cleanse.CLEANSED_DESTINATIONS_SQL,
    "read_destination_mapping": cleanse.DESTINATION_MAPPING_SQL,
    "resolve_destination_ids": cleanse.RESOLVED_DESTINATION_IDS_SQL,
    "median_cost": cleanse.MEDIAN_COST_SQL,
    "denormalize_bookings": report.DENORMALIZED_BOOKINGS_SQL,
    "bookings_per_destination": report.BOOKINGS_PER_DESTINATION_SQL,
    "value_passengers_per_destination": report.VALUE_PASSENGERS_PER_DESTINATION_SQL,
    "unbooked_destinations": report.UNBOOKED_DESTINATIONS_SQL,
    "destination_report_store": report.STORE_DESTINATION_REPORT_SQL,
    "total_value_mismatch": report.TOTAL_VALUE_MISMATCH_SQL,
    "duplicate_destination_names": report.DUPLICATE_DESTINATION_NAMES_SQL,
    "booking_fanout": report.BOOKING_FANOUT_SQL,
    "batch_counts": numbering.EXPORT_BATCH_COUNTS_SQL,
    "assign_batches": numbering.BOOKING_BATCHES_SQL,
    "check_enum_season": constraints.ENUM_SEASON_VIOLATIONS_SQL,
    "check_length": constraints.LENGTH_VIOLATIONS_SQL,
    "customer_booking_history": report.CUSTOMER_BOOKING_HISTORY_SQL,
    "monthly_bookings_per_destination": report.MONTHLY_BOOKINGS_PER_DESTINATION_SQL,
}


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, datetime):
        return ("t", v.isoformat())
    if isinstance(v, date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return repr(row)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(data_root):
    return {name: _duck(f"{data_root}/{name}") for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_root, duck, name, folder):
    ours = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, f"{data_root}/{folder}").collect()]
    theirs = [tuple(_norm(v) for v in r) for r in duck[folder].execute(PAIRS[name]).fetchall()]
    assert len(ours) == len(theirs)
    assert sorted(ours, key=_key) == sorted(theirs, key=_key)


def test_ordered_jobs_keep_their_order(spark, data_root, duck):
    ours = [r.booking_id for r in jobs.denormalize_bookings(spark, f"{data_root}/sf0.01").collect()]
    assert ours == sorted(ours)
    names = [r.destination for r in jobs.destination_report_store(spark, f"{data_root}/sf0.01").collect()]
    assert names == sorted(names, key=lambda s: [ord(ch) for ch in s])
