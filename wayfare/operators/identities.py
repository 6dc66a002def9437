"""Which customer ids belong to the same customer."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.components import connected_components


def folded_email(email: Column) -> Column:
    """An email with the letters A-Z as a-z; all other characters stay."""
    return F.translate(email, string.ascii_uppercase, string.ascii_lowercase)


def customer_identities(rows: DataFrame) -> DataFrame:
    """``customer_id``, ``identity_id`` and ``group_ids`` for every id in ``rows(customer_id, email)``.

    Two ids belong together if they share an email, directly or over other ids.
    The smallest id of a group stands for it.  Each email links its ids to the
    smallest of them, so an email that many ids share adds a link per id, not
    one per pair.  Rows without an id are left out; a null email links nothing.
    """
    held = rows.filter("customer_id is not null").select("customer_id", folded_email(F.col("email")).alias("email")).distinct()
    shared = held.filter("email is not null").groupBy("email").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("_last"))
    shared = shared.filter("a <> _last").drop("_last")
    groups = connected_components(held.join(shared, "email").select("a", F.col("customer_id").alias("b")))
    sizes = groups.groupBy("component_id").agg(F.count("*").alias("group_ids"))
    named = groups.join(sizes, "component_id").withColumnRenamed("node", "customer_id")
    return held.select("customer_id").distinct().join(named, "customer_id", "left").select(
        "customer_id",
        F.coalesce("component_id", "customer_id").alias("identity_id"),
        F.coalesce("group_ids", F.lit(1)).cast("bigint").alias("group_ids"),
    )
