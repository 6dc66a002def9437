"""Append rows to a relational table over JDBC, matching columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfare.sources.warehouse import conform


def append_table(df: DataFrame, url: str, table: str, stored_shape: str, properties: dict[str, str]) -> None:
    """Append ``df``, cast to the stored shape ``stored_shape`` ('customer',
    'destination' or 'booking'), to ``table``.  Each partition commits on its
    own, so validate the whole load first (as the load plans do)."""
    conform(df, stored_shape).write.jdbc(url, table, mode="append", properties=properties)
