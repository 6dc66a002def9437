"""The daily sequence: load, export, report, all for one snapshot date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfare.plans.export import export_snapshot
from wayfare.plans.load import load_star_schema
from wayfare.plans.report import report_from_snapshot
from wayfare.sources.object_store import ObjectStore
from wayfare.sources.warehouse import Warehouse


def daily_run(
    raw: dict[str, DataFrame],
    warehouse: Warehouse,
    store: ObjectStore,
    quarantine_path: str,
    snapshot_date: str,
    strict: bool = False,
) -> DataFrame:
    """Load the raw files, export the snapshot of ``snapshot_date`` from the
    tables as they stand after the load, and report from the written snapshot.

    The date is resolved once by the caller and used by every step.  If the
    load fails, nothing is exported and no report is returned.
    """
    load_star_schema(raw, warehouse, quarantine_path, strict=strict, summarize=False)
    export_snapshot(store, warehouse.read("customer"), warehouse.read("destination"), warehouse.read("booking"), snapshot_date)
    return report_from_snapshot(store.objects(), snapshot_date)
