"""Load raw files, then win back what the load rejects for mere form."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfare.operators.cleanse import destination_mapping
from wayfare.operators.repair import with_known_names
from wayfare.plans.load import cleanse_inputs, execute_load, passing_rows, plan_load
from wayfare.session import materialize
from wayfare.sources.warehouse import Warehouse, conform


def load_and_recover(raw: dict[str, DataFrame], warehouse: Warehouse, quarantine_path: str) -> DataFrame:
    """Load ``raw``, repair it and load it again; returns the bookings that the second load appends.

    The repair makes one row of those that are equal in every column, and gives
    bookings the known destination name that theirs matches but for case, white
    space or Unicode form.  Rows that are stored by then stay as they are.
    Missing costs take the median of the files as they came, in both loads.  What
    each load rejects lies in ``<quarantine_path>/first`` and ``.../second``, with
    the reasons.  Columns: ``line_no`` and those of a stored booking.
    """
    inputs = cleanse_inputs(raw, warehouse)
    names = materialize(destination_mapping(inputs.stored["destination"], inputs.cleansed["destination"]).select("destination").distinct(), "known-names")
    execute_load(plan_load(inputs), warehouse, f"{quarantine_path}/first", summarize=False)

    # The load reads customers and destinations several times, but bookings once.
    repaired = {table: materialize(raw[table].distinct(), f"repaired-{table}") for table in ("customer", "destination")}
    repaired["booking"] = with_known_names(raw["booking"].distinct(), names)
    plan = plan_load(cleanse_inputs(repaired, warehouse, resume=True, median=inputs.median), resume=True)
    execute_load(plan, warehouse, f"{quarantine_path}/second", summarize=False)
    return conform(passing_rows(plan.annotated["booking"]), "booking", "line_no")
