"""Newer rows for customers that are already stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.constraints import chars
from wayfare.schema import MAX_CHARS, STORED_SCHEMAS

FIELDS = tuple(f.name for f in STORED_SCHEMAS["customer"].fields if f.name != "customer_id")


def judge_customer_updates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """What ``incoming`` (cleansed) says about ``stored`` customers: ``customer_id``, its new values and ``reasons``.

    A customer whose row would change is listed once, with the reasons that
    speak against it; without any, the update holds.  ``conflict``: incoming
    rows for the id differ, and none can be preferred.  ``length``: a text is
    too long.  ``email``: another id, or a row without one, holds the email
    among the stored or the incoming rows.  Repeated rows count once.
    """
    values = F.struct(*FIELDS)
    per_id = incoming.filter("customer_id is not null").groupBy("customer_id").agg(F.min(values).alias("new"), F.max(values).alias("other"))
    known = per_id.join(stored.select("customer_id", values.alias("old")), "customer_id")
    news = known.filter("new <> other or new <> old").select("customer_id", "new.*", (F.col("new") != F.col("other")).alias("_conflict"))
    # Only emails that an update would bring in are looked up.
    everyone = stored.select("customer_id", "email").unionByName(incoming.select("customer_id", "email"))
    holders = (
        everyone.join(news.select("email").distinct(), "email", "left_semi")
        .groupBy("email")
        .agg(F.min("customer_id").alias("_first"), F.max("customer_id").alias("_last"), F.max(F.col("customer_id").isNull()).alias("_unnamed"))
    )
    too_long = reduce(lambda a, b: a | b, [chars(F.col(c)) > n for c, n in MAX_CHARS["customer"].items()])
    taken = (F.col("_first") != F.col("customer_id")) | (F.col("_last") != F.col("customer_id")) | F.col("_unnamed")
    reasons = F.array(F.when(F.col("_conflict"), "conflict"), F.when(taken, "email"), F.when(too_long, "length"))
    return news.join(holders, "email").select("customer_id", *FIELDS, F.array_compact(reasons).alias("reasons"))


def with_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """``stored`` customers with the values of ``updates``, one row at most per ``customer_id``."""
    new = updates.select("customer_id", F.struct(*FIELDS).alias("_new"))
    fields = [F.coalesce(F.col("_new")[c], F.col(c)).alias(c) for c in FIELDS]
    return stored.join(new, "customer_id", "left").select("customer_id", *fields)
