"""Store the history of all snapshots in place of their full copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.history import dated_records, record_versions
from wayfare.operators.snapshot import typed_rows
from wayfare.schema import EXPORT_COLUMNS, TABLES
from wayfare.session import materialize


def snapshot_history(objects: DataFrame, path: str) -> DataFrame:
    """Store every version of every customer, destination and booking once, below ``path``.

    ``<path>/<table>`` gets the exported columns, typed, with ``row_id``,
    ``version``, ``first_date``, ``last_date`` and ``changed_columns``;
    ``<path>/set_aside`` gets what is left out, with the reason.  The folders must
    not exist yet.  Returns the versions of all tables without their values.  A
    later snapshot only adds versions or moves a ``last_date``.
    """
    history = record_versions(dated_records(objects))
    versions = materialize(history.versions, "record-versions")
    about = ("row_id", "version", "first_date", "last_date", "changed_columns")
    for table in TABLES:
        texts = [F.get("record", F.lit(i)).alias(c) for i, c in enumerate(EXPORT_COLUMNS[table])]
        own = versions.filter(F.col("table_name") == table).select(*about, *texts)
        typed_rows(own, table, kept=about).write.parquet(f"{path}/{table}")
    history.set_aside.write.parquet(f"{path}/set_aside")
    return versions.drop("record")
