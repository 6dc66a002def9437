"""Keep the destination report of one snapshot date current over a stream of objects.

Objects arrive as rows ``object_key, size_bytes, last_modified, body`` (for
example new files landing in a folder).  The stream keeps the objects the
report reads (same selection and routing as the batch report), drops
repeated deliveries of a key with Spark's state store (no watermark: an
object that arrives late, even after its snapshot date, still counts), and
in every micro-batch writes

* booking totals per destination name of the new booking objects, and
* the destination rows of the new destination objects

to folders keyed by the micro-batch id.  A replayed micro-batch overwrites
its own folder, so a restart never counts an object twice.  The report is a
small batch query over those folders: the totals summed per name, joined to
every destination row, zero-filled and ordered by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfare.operators.report import totals_per_name
from wayfare.operators.snapshot import decode_bookings, decode_destinations
from wayfare.operators.snapshot import routed_table


def route(objects: DataFrame, snapshot_date: str) -> DataFrame:
    """Objects of the date the report reads, with ``routed_table``."""
    key = F.col("object_key")
    dated = objects.filter(key.startswith(f"{snapshot_date}/"))
    return dated.withColumn("routed_table", routed_table(key)).filter(F.col("routed_table").isNotNull())


@dataclass(frozen=True)
class StreamingReport:
    """Folders of a running report: partial totals, destination rows, checkpoint."""

    root: str

    @property
    def totals(self) -> str:
        return f"{self.root}/booking_totals"

    @property
    def destinations(self) -> str:
        return f"{self.root}/destination_rows"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Two writes read the batch; its input and state are gone through once.
        batch = batch.persist()
        bookings = decode_bookings(batch.filter(F.col("routed_table") == "booking"))
        totals = totals_per_name(bookings)
        totals.write.mode("overwrite").parquet(f"{self.totals}/batch_id={batch_id}")
        rows = decode_destinations(batch.filter(F.col("routed_table") == "destination"))
        rows.select("object_key", "destination").write.mode("overwrite").parquet(
            f"{self.destinations}/batch_id={batch_id}"
        )
        batch.unpersist()

    def start(self, objects: DataFrame, snapshot_date: str, trigger: dict | None = None) -> StreamingQuery:
        """Start (or resume from its checkpoint) the stream over ``objects``."""
        fresh = route(objects, snapshot_date).dropDuplicates(["object_key"])
        writer = fresh.writeStream.foreachBatch(self._write_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    def report(self, spark: SparkSession) -> DataFrame:
        """The report as of the micro-batches written so far."""
        totals = (
            spark.read.parquet(self.totals)
            .groupBy("destination")
            .agg(
                F.sum("bookings").alias("bookings"),
                F.sum("value").alias("value"),
                F.sum("passengers").alias("passengers"),
            )
        )
        rows = spark.read.parquet(self.destinations).select("destination")
        joined = rows.join(totals, "destination", "left")
        return joined.select(
            "destination",
            F.coalesce("bookings", F.lit(0)).cast("bigint").alias("total_bookings_per_destination"),
            F.coalesce("value", F.lit(0)).cast("bigint").alias("total_booking_value_per_destination"),
            F.coalesce("passengers", F.lit(0)).cast("bigint").alias("total_passengers_booked_per_destination"),
        ).orderBy(F.asc_nulls_last("destination"))


def watch_folder(
    spark: SparkSession,
    landing: str,
    root: str,
    snapshot_date: str,
    files_per_trigger: int = 100,
    trigger: dict | None = None,
) -> tuple[StreamingReport, StreamingQuery]:
    """Keep the report of ``snapshot_date`` current over object files landing in ``landing``.

    Files hold object rows (``object_key, size_bytes, last_modified, body``)
    and are taken oldest first, ``files_per_trigger`` per micro-batch.  The
    state and partial results live below ``root``; starting again with the
    same ``root`` resumes where the last run stopped.
    """
    from wayfare.sources.object_store import OBJECT_SCHEMA

    source = spark.readStream.schema(OBJECT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    report = StreamingReport(root)
    return report, report.start(source, snapshot_date, trigger)
