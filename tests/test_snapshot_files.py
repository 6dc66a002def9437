import os

from pyspark.sql import functions as F

from test_export import _tables
from wayfare.plans.export import as_text, export_rows, numbered_batches
from wayfare.schema import EXPORT_COLUMNS
from wayfare.sinks.snapshot_files import write_snapshot_files
from wayfare.sources.snapshot_files import read_snapshot_files


def _texts(numbered, table):
    cols = EXPORT_COLUMNS[table]
    return numbered[table].select("batch", "position", *[as_text(table, c).alias(c) for c in cols])


def test_file_layout_round_trip_and_rerun(spark, scratch):
    customers, destinations, bookings = _tables(spark, 120)
    numbered = numbered_batches(export_rows(customers, destinations, bookings), "2026-02-01", rows_per_bucket=31)
    root = f"{scratch}/snap"
    cols = EXPORT_COLUMNS["booking"]
    write_snapshot_files(_texts(numbered, "booking"), root, "booking", "2026-02-01", cols)
    folder = f"{root}/booking/snapshot_date=2026-02-01"
    assert sorted(os.listdir(folder)) == ["batch=1", "batch=2", "batch=3"]
    files = [f for f in os.listdir(f"{folder}/batch=3") if f.endswith(".csv.gz")]
    assert len(files) == 1

    back = read_snapshot_files(spark, root, "booking", "2026-02-01", cols)
    expected = _texts(numbered, "booking").select(*cols, "batch")
    assert sorted(back.collect()) == sorted(expected.collect())
    assert back.filter(F.col("batch") == 3).count() == 20

    # a rerun adds no file
    write_snapshot_files(_texts(numbered, "booking"), root, "booking", "2026-02-01", cols)
    assert [f for f in os.listdir(f"{folder}/batch=3") if f.endswith(".csv.gz")] == files


def test_export_plan_writes_every_table(spark, scratch):
    from wayfare.plans.export import export_snapshot_files

    customers, destinations, bookings = _tables(spark, 75)
    export_snapshot_files(f"{scratch}/snap", customers, destinations, bookings, "2026-02-02")
    for table, df in (("customer", customers), ("destination", destinations)):
        back = read_snapshot_files(spark, f"{scratch}/snap", table, "2026-02-02", EXPORT_COLUMNS[table])
        assert back.count() == df.count()
    assert read_snapshot_files(spark, f"{scratch}/snap", "booking", "2026-02-02", EXPORT_COLUMNS["booking"]).count() == 75
