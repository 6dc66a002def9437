"""Session-level helpers: shared work folders, lineage cuts and join policy."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and run outputs below it, so every executor
    can read what another wrote.  The setting is required; the library never
    falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/wayfare-runs/{name}-{uuid.uuid4().hex[:12]}"


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a large frame to a dimension table.

    No broadcast is forced.  The planner broadcasts the dimension only when its
    size estimate is under ``spark.sql.autoBroadcastJoinThreshold``, and
    adaptive execution re-plans from the sizes it measures at run time; a
    dimension beyond the threshold is joined by a shuffle join, in which
    adaptive execution splits the partitions of hot fact keys (one destination
    or customer may hold a large share of all bookings).
    """
    return fact.join(dim, on, how)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table below the checkpoint root and read it back.

    This cuts the lineage: later actions read the written rows instead of
    recomputing them, so several passes over the same rows see the same
    rows even if a task is rerun, and an executor lost later costs nothing.
    Unlike ``DataFrame.checkpoint`` it computes the plan only once.
    """
    path = f"{checkpoint_root(df.sparkSession)}/wayfare-tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


#: Rows that one task groups or sorts by a key.
KEYED_ROWS_PER_TASK = 250_000


def dealt_by(df: DataFrame, column: str, rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``column`` to as many tasks as those need.

    Adaptive execution joins shuffled partitions by their compressed bytes.  Ids
    in a row compress to almost nothing, so one task would get many millions of
    them, and hold them all in memory to group or sort.
    """
    return df.repartition(max(1, math.ceil(rows / KEYED_ROWS_PER_TASK)), column)


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows over as many partitions as ``wayfare.scan.partitions`` says.

    A small file held in one row group is read by one task, and so is everything
    up to the next shuffle.  Sessions that work on such files can set this
    option; without it scans stay as they are, and no shuffle is added.
    """
    partitions = df.sparkSession.conf.get("wayfare.scan.partitions", None)
    # Round-robin depends on no column, so column pruning still reaches the scan.
    return df.repartition(int(partitions)) if partitions else df


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read()`` returns, or None where nothing has been written yet.  Other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
