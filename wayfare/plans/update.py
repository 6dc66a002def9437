"""Bring stored customers up to date from a newer customer file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.cleanse import cleanse_customers
from wayfare.operators.updates import FIELDS, judge_customer_updates, with_updates
from wayfare.session import materialize
from wayfare.sources.warehouse import Warehouse


def update_customers(raw: DataFrame, warehouse: Warehouse, rejected_path: str) -> DataFrame:
    """Update the warehouse's customers from ``raw`` rows; returns the updated ones.

    Ids that are not stored are left to the load.  Updates that do not hold are
    written to ``rejected_path`` with the reasons.  The new customer table
    takes the old one's place in one step, after all its rows are written.
    """
    stored = warehouse.read("customer")
    judged = materialize(judge_customer_updates(cleanse_customers(raw), stored), "customer-updates")
    updates = judged.filter(F.size("reasons") == 0).select("customer_id", *FIELDS)
    judged.filter(F.size("reasons") > 0).write.mode("append").parquet(rejected_path)
    if not updates.isEmpty():
        warehouse.replace(with_updates(stored, updates), "customer")
    return updates
