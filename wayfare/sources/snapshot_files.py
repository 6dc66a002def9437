"""Read snapshot batches written by :mod:`wayfare.sinks.snapshot_files`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.sinks.snapshot_files import CSV_OPTIONS


def read_snapshot_files(spark: SparkSession, root: str, table: str, snapshot_date: str, columns) -> DataFrame:
    """Text rows of one table's snapshot of ``snapshot_date``, with ``batch``.

    Only the date's folder is read (partition pruning) and only ``.csv.gz``
    files, so stray files beside the batches are ignored.  Fails when the
    date holds no batch of the table.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("pathGlobFilter", "*.csv.gz")
        .schema(schema.add("snapshot_date", T.StringType()).add("batch", T.IntegerType()))
        .csv(f"{root.rstrip('/')}/{table}")
        .filter(F.col("snapshot_date") == snapshot_date)
    )
    if df.select("batch").isEmpty():
        raise FileNotFoundError(f"no {table} batches for {snapshot_date} under {root}")
    return df.drop("snapshot_date")
