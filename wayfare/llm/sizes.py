"""Joins whose small side is broadcast only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import materialize

#: Rows, and bytes written as text, that are broadcast at most.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def is_small(df: DataFrame) -> bool:
    """Whether ``df``, a written table, is within both limits; wide rows are measured, not only counted."""
    if df.count() > BROADCAST_ROWS:
        return False
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= BROADCAST_BYTES


def join_small(large: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` if it proves small.

    ``small`` is written and measured first.  Within ``BROADCAST_ROWS`` and
    ``BROADCAST_BYTES``, ``large`` is not shuffled; beyond that, the
    planner joins both by shuffling and adaptive execution splits hot keys.
    The result is the same either way.
    """
    small = materialize(small, "small-side")
    return large.join(F.broadcast(small) if is_small(small) else small, on, how)
