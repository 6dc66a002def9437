"""Stored tables and lookups read from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    key: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read a whole table; with ``key`` and ``bounds`` it is read by
    ``partitions`` parallel range queries on that integer column."""
    if key and bounds:
        lower, upper = bounds
        return spark.read.jdbc(url, table, key, lower, upper, partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """Rows of a query run in the database, e.g. the destination id-by-name mapping."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


DESTINATION_MAPPING_QUERY = 'SELECT "destination_id", "destination" FROM destination'
