"""Laws the jobs must keep, checked over the small tables with nulls and repeats."""

import pytest
from pyspark.sql import functions as F

from wayfare import jobs
from wayfare.plans.export import export_snapshot
from wayfare.sources.object_store import ObjectStore


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_every_booking_row_is_resolved_at_least_once(spark, odd):
    raw = jobs.scan_booking_file(spark, odd).select("line_no").distinct().count()
    resolved = jobs.resolve_destination_ids(spark, odd).select("line_no").distinct().count()
    assert raw == resolved


def test_truncated_exact_value_is_the_report_value(spark, odd):
    exact = {r.destination: int(r.total_value) for r in jobs.value_passengers_per_destination(spark, odd).collect()}
    report = jobs.destination_report_store(spark, odd).collect()
    for r in report:
        assert r.total_booking_value_per_destination == exact.get(r.destination, 0)


def test_cleansed_counts_add_up(spark, odd):
    resolved = jobs.resolve_destination_ids(spark, odd).count()
    kept = jobs.drop_incomplete_bookings(spark, odd).count()
    audit = jobs.imputation_audit(spark, odd).first()
    assert audit.resolved_rows == resolved
    assert jobs.cleanse_bookings(spark, odd).count() == kept
    dropped = {(r.table_name, r.reason): r.rows for r in jobs.dropped_rows_by_reason(spark, odd).collect()}
    raw_customers = jobs.scan_customer_file(spark, odd).count()
    assert dropped.get(("customer", "incomplete"), 0) == raw_customers - jobs.cleanse_customers(spark, odd).count()


def test_quarantine_matches_the_load_summary(spark, odd):
    quarantined = {
        r.table_name: r["count"] for r in jobs.quarantine_rows(spark, odd).groupBy("table_name").count().collect()
    }
    summary = {r.table_name: r for r in jobs.load_star_schema(spark, odd).collect()}
    for table, row in summary.items():
        assert row.rows_quarantined == quarantined.get(table, 0)
        assert row.rows_appended == row.rows_cleansed - row.rows_quarantined


def test_validation_is_empty_only_without_quarantine(spark, odd):
    assert jobs.validate_load_batch(spark, odd).count() > 0
    assert jobs.quarantine_rows(spark, odd).count() > 0


def test_second_export_writes_nothing(spark, small_tables, scratch):
    inputs = jobs.Inputs(spark, small_tables)
    store = ObjectStore.create(spark, f"{scratch}/bucket", inputs.folder.location("bucket_object"))
    tables = [inputs.stored(t) for t in ("customer", "destination", "booking")]
    first = export_snapshot(store, *tables, "2026-12-30")
    assert first.filter(F.col("status") == "written").count() > 0
    second = export_snapshot(store, *tables, "2026-12-30")
    assert second.filter(F.col("status") == "written").count() == 0
    stale_first = {(r.table_name, r.batch) for r in first.filter("status = 'stale'").collect()}
    stale_second = {(r.table_name, r.batch) for r in second.filter("status = 'stale'").collect()}
    assert stale_first == stale_second


def test_stale_batches_are_the_stale_rows_of_a_resumed_export(spark, small_tables):
    stale = {(r.table_name, r.batch, r.current_rows) for r in jobs.stale_batches(spark, small_tables).collect()}
    resumed = jobs.resume_export(spark, small_tables).filter(F.col("status") == "stale")
    assert stale == {(r.table_name, r.batch, r.row_count) for r in resumed.collect()}
    assert stale
