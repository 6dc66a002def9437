"""The first run: three CSV files into an empty warehouse, a snapshot as files, and its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.plans.daily import daily_run
from wayfare.schema import TABLES
from wayfare.sources.object_folder import ObjectFolder
from wayfare.sources.raw_files import read_raw_inputs
from wayfare.sources.warehouse import Warehouse


def first_run(spark: SparkSession, csv_folder: str, root: str, snapshot_date: str) -> DataFrame:
    """Load ``customer.csv``, ``destination.csv`` and ``booking.csv`` and report per destination.

    The first column of each file is its row label, whatever its header; the
    others are bound by header, and quoted fields may hold line breaks.  Below
    ``root``, the run creates the stored tables (``warehouse/``), the rows set
    aside with their reasons (``quarantine/``) and the snapshot of
    ``snapshot_date`` as gzip CSV files (``bucket/``), from which the report is
    read.  It fails before any write if a file is missing.
    """
    paths = {t: f"{csv_folder.rstrip('/')}/{t}.csv" for t in TABLES}
    raw = read_raw_inputs(spark, paths, fmt="csv", multiline=True, first_is_label=True)
    warehouse, bucket = Warehouse.create(spark, f"{root}/warehouse"), ObjectFolder(spark, f"{root}/bucket")
    return daily_run(raw, warehouse, bucket, f"{root}/quarantine", snapshot_date)
