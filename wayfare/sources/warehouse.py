"""The warehouse: the three stored tables as Parquet.

A warehouse may start from tables stored elsewhere (``seed``), for example a
read-only folder of earlier loads.  Rows it appends go below ``root``.  A read
of a table returns the seed rows plus every appended row.

A table can also be replaced as a whole.  Its new rows go into a folder of
their own, and then one line in the ``versions`` table makes that folder the
table.  Until the line is written, readers see the old rows, and a run that
stops before leaves nothing but an unused folder.  Folders are never reused or
removed.  One job at a time may replace a table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.schema import STORED_SCHEMAS, TABLES
from wayfare.session import read_if_written, spread


def conform(df: DataFrame, table: str, *kept: str) -> DataFrame:
    """Select and cast ``df`` to the stored shape of ``table``, after the columns ``kept`` as they are."""
    return df.select(*kept, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_SCHEMAS[table].fields])


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str | None = None
    seed: dict[str, str] = field(default_factory=dict)

    @classmethod
    def create(cls, spark: SparkSession, root: str, seed: dict[str, str] | None = None) -> "Warehouse":
        """Open a writable warehouse at ``root``; tables appear with their first append."""
        return cls(spark, root.rstrip("/"), dict(seed or {}))

    def _latest(self, table: str) -> tuple[int, str]:
        """How often ``table`` has been replaced, and the folder that holds it since."""
        if self.root is None:
            raise ValueError("this warehouse is read-only")
        versions = read_if_written(lambda: self.spark.read.parquet(f"{self.root}/versions"))
        if versions is not None:
            last = versions.filter(F.col("table_name") == table).agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
            if last is not None:
                return last["version"], f"{self.root}/{last['folder']}"
        return 0, f"{self.root}/{table}"

    def location(self, table: str) -> str:
        """The folder that rows of ``table`` are appended to."""
        return self._latest(table)[1]

    def read(self, table: str) -> DataFrame:
        frames = []
        version, folder = (0, None) if self.root is None else self._latest(table)
        if table in self.seed and not version:
            frames.append(self.spark.read.parquet(self.seed[table]))
        if folder is not None:
            appended = read_if_written(lambda: self.spark.read.parquet(folder))
            frames += [] if appended is None else [appended]
        if not frames and self.root is None:
            raise FileNotFoundError(f"no stored table {table!r}")
        if not frames:
            return self.spark.createDataFrame([], STORED_SCHEMAS[table])
        out = conform(spread(frames[0]), table)
        for f in frames[1:]:
            out = out.unionByName(conform(spread(f), table))
        return out

    def create_tables(self, database: str) -> None:
        """Declare the three stored tables in the session catalog, unless they
        exist, as Parquet tables over this warehouse's locations.

        Parquet tables do not enforce keys, lengths or the season labels; the
        load enforces them (see ``wayfare.operators.constraints``).
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for t in TABLES:
            cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_SCHEMAS[t].fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{t} ({cols}) USING parquet LOCATION '{self.location(t)}'"
            )

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to ``table``; nothing already stored is touched."""
        conform(df, table).write.mode("append").parquet(self.location(table))

    def replace(self, df: DataFrame, table: str) -> None:
        """Make ``df`` the rows of ``table``; it may be made from the table's present rows."""
        version = self._latest(table)[0] + 1
        folder = f"{table}-{version}-{uuid.uuid4().hex[:12]}"
        conform(df, table).write.parquet(f"{self.root}/{folder}")
        line = self.spark.createDataFrame([(table, version, folder)], "table_name string, version int, folder string")
        # A single file, which appears as a whole.
        line.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
