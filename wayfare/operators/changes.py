"""Differences between a stored table and a snapshot of it, by id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(now: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Rows of ``now`` whose id is new or whose values differ from ``before``, and ids that are gone.

    Returns ``change`` (``added``, ``changed`` or ``removed``) and the columns of
    ``now``, which are null but for ``key`` where the row is gone.  A row is
    unchanged if any row of ``before`` with its id equals it in every column, by
    value.  ``now`` holds an id once; ``before`` may repeat it.
    """
    fields = [c for c in now.columns if c != key]
    new = now.select(key, F.struct(*fields).alias("_now"))
    old = before.filter(F.col(key).isNotNull()).select(key, F.struct(*fields).alias("_before"))
    same = reduce(lambda a, b: a & b, [F.col("_now")[c].eqNullSafe(F.col("_before")[c]) for c in fields])
    # The join has dealt both sides out by id, so grouping by it moves no row again.
    per_id = (
        new.join(old, key, "full_outer")
        .groupBy(key)
        .agg(
            F.first("_now", ignorenulls=True).alias("_now"),
            F.max(F.col("_before").isNotNull()).alias("_had"),
            F.max(F.col("_now").isNotNull() & same).alias("_same"),
        )
    )
    change = F.when(F.col("_now").isNull(), "removed").when(~F.col("_had"), "added").when(~F.col("_same"), "changed")
    return per_id.withColumn("change", change).filter("change is not null").select("change", key, "_now.*")


def with_changes(before: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``before`` brought up to date by ``changes``, as :func:`changed_rows` gives them; each row once."""
    left = before.distinct().join(changes.select(key), key, "left_anti")
    return left.unionByName(changes.filter("change <> 'removed'").select(*before.columns))
