"""A folder holding one Parquet table per name (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableFolder:
    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read table ``name``; raises if it does not exist."""
        return self.spark.read.parquet(self.location(name))
