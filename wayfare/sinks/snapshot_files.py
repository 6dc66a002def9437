"""Write snapshot batches as gzip CSV files in a partitioned folder layout.

``<root>/<table>/snapshot_date=<date>/batch=<n>/part-*.csv.gz``: Spark's own
CSV writer, one file per batch (all rows of a batch go to one task, in
position order), a header in every file, doubled quotes, no trimming.  The
``snapshot_date`` and ``batch`` folders let readers prune by date and batch.
Batches whose folder already exists are skipped, so a rerun after a stop
writes only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import read_if_written

CSV_OPTIONS = {
    "header": "true",
    "compression": "gzip",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def existing_batches(df_reader, folder: str) -> DataFrame | None:
    """``snapshot_date, batch`` of the batches already written below ``folder``."""
    found = read_if_written(lambda: df_reader.options(**CSV_OPTIONS).csv(folder))
    if found is None:
        return None
    return found.select(F.col("snapshot_date").cast("string").alias("snapshot_date"), "batch").distinct()


def write_snapshot_files(texts: DataFrame, root: str, table: str, snapshot_date: str, columns) -> None:
    """Append the batches of one table that are not yet written.

    ``texts`` holds ``batch``, ``position`` and the text ``columns`` in file order.
    """
    folder = f"{root.rstrip('/')}/{table}"
    rows = texts.withColumn("snapshot_date", F.lit(snapshot_date))
    done = existing_batches(texts.sparkSession.read, folder)
    if done is not None:
        rows = rows.join(done, ["snapshot_date", "batch"], "left_anti")
    (
        rows.repartition("snapshot_date", "batch")
        .sortWithinPartitions("snapshot_date", "batch", "position")
        .select(*columns, "snapshot_date", "batch")
        .write.mode("append")
        .partitionBy("snapshot_date", "batch")
        .options(**CSV_OPTIONS)
        .csv(folder)
    )
