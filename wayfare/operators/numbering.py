"""Distributed positions: exact global row numbers without a single-task window.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Here rows are range-partitioned on the order key into buckets of
bounded size, numbered inside each bucket, and shifted by the total weight
of all earlier buckets.  Only the per-bucket totals (one row per bucket)
travel to a single place.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.schema import BATCH_SIZE
from wayfare.session import materialize

# Rows numbered by one task; beyond MOST_BUCKETS buckets, each holds more rows,
# which its task sorts on disk.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
MOST_BUCKETS = 20_000


def _cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_positions(
    df: DataFrame,
    order,
    weight: str | None = None,
    out: str = "position",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: the running total of ``weight`` (1 per row when None) in
    ``order``, so with no weight it is the 1-based rank of the row.

    Rows with equal keys get consecutive positions in an arbitrary order.  The
    result does not depend on how ``df`` is partitioned.
    """
    order = _cols(order)
    w_col = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    buckets = min(max(1, math.ceil(df.count() / rows_per_bucket)), MOST_BUCKETS)

    # Range buckets: equal keys never straddle two buckets and bucket ids
    # follow key order.  Writing the assignment once pins it, so the totals
    # and the numbering below see the same buckets even if a task is rerun.
    ranged = df.repartitionByRange(buckets, *order).withColumn("_bucket", F.spark_partition_id())
    if weight is None:
        # Rows are numbered inside their range partition in the same stage:
        # sorted, then counted by monotonically_increasing_id, whose lower 33
        # bits are the record's index within the partition.  No second shuffle.
        ranged = ranged.sortWithinPartitions(*order).withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_bucket").cast("bigint"), 33) + 1
        )
    ranged = materialize(ranged, "ranges")
    sizes = ranged.groupBy("_bucket").agg(F.sum(w_col).alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    if weight is None:
        local = F.col("_local")
    else:
        inside = Window.partitionBy("_bucket").orderBy(*order)
        local = F.sum(w_col).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # offsets has one row per bucket, a bound fixed above: safe to broadcast.
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_offset", "_local")
    )


def batch_of(position: Column, size: int = BATCH_SIZE) -> Column:
    """Batch number of a 1-based position: ``(position - 1) div size + 1``."""
    return (F.floor((position - 1) / F.lit(size)) + 1).cast("int")


@dataclass(frozen=True)
class KeyRanges:
    """Ranges of a whole-number key: the last key of each but the last range, and the rows before each range."""

    limits: tuple[int, ...]
    before: tuple[int, ...]

    def range_of(self, key: Column) -> Column:
        """The number of the range that holds ``key``, by binary search; nulls are in the first one."""
        if not self.limits:
            return F.lit(0)
        limits = F.array(*map(F.lit, self.limits))
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(self.limits).bit_length()))])
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(limits, at + step - 1) < key, at + step).otherwise(at))


def key_ranges(keys: DataFrame, key: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> KeyRanges:
    """Cut ``key`` into ranges of about ``rows_per_bucket`` rows each.

    Reads the key column only: once for its quantiles, which mergeable sketches
    give, and once more to count each range exactly.  A key that repeats more
    often than that makes a longer range.
    """
    rows = keys.select(F.col(key).cast("bigint").alias("key"))
    count = rows.count()
    buckets = min(math.ceil(count / rows_per_bucket), MOST_BUCKETS)
    if buckets < 2:
        return KeyRanges((), (0,))
    shares = [i / buckets for i in range(1, buckets)]
    limits = rows.agg(F.percentile_approx("key", shares, max(10_000, 10 * buckets))).first()[0] or []
    ranges = KeyRanges(tuple(sorted(set(limits))), ())
    held = dict(rows.groupBy(ranges.range_of(F.col("key"))).count().collect())  # at most MOST_BUCKETS rows
    before = [0]
    for i in range(len(ranges.limits)):
        before.append(before[-1] + held.get(i, 0))
    return KeyRanges(ranges.limits, tuple(before))


def assign_batches(
    df: DataFrame,
    key: str,
    size: int = BATCH_SIZE,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Add ``position`` (rank by the whole number ``key``) and ``batch`` (consecutive slices of ``size``).

    The limits of the ranges that tasks number are part of the plan, so a task
    that runs again gives the same numbers, and no copy of the rows is written.
    Rows with equal keys are ordered by their other columns.  ``ranges`` are
    those of the same rows, where they are known already.
    """
    ranges = ranges or key_ranges(df, key, rows_per_bucket)
    ties = [F.xxhash64(*[c for c in df.columns if c != key])] if len(df.columns) > 1 else []
    inside = Window.partitionBy("_range").orderBy(key, *ties)
    before = F.get(F.array(*[F.lit(n).cast("bigint") for n in ranges.before]), F.col("_range"))
    ranked = df.withColumn("_range", ranges.range_of(F.col(key))).withColumn("position", before + F.row_number().over(inside))
    return ranked.drop("_range").withColumn("batch", batch_of(F.col("position"), size))


def batch_count(rows: Column, size: int = BATCH_SIZE) -> Column:
    """Number of ``size``-row batches ``rows`` rows fill: rounded up, 0 for 0."""
    return F.ceil(rows / F.lit(size)).cast("bigint")


def assign_serial_ids(
    rows: DataFrame,
    id_col: str,
    order,
    used_ids: DataFrame,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Give ``rows`` the ids M+1, M+2, ... in ``order``, where M is the largest
    id in ``used_ids`` (0 when there is none), so no id collides."""
    top = used_ids.agg(F.max(id_col)).first()[0] or 0
    ranked = global_positions(rows, order, out="_serial", rows_per_bucket=rows_per_bucket)
    return ranked.withColumn(id_col, (F.lit(top) + F.col("_serial")).cast("bigint")).drop("_serial")


# ---------------------------------------------------------------- the same, as SQL (DuckDB dialect)

EXPORT_BATCH_COUNTS_SQL = """
WITH n AS (
  SELECT 'customer' AS table_name, count(*) AS row_count FROM customer_db
  UNION ALL SELECT 'destination', count(*) FROM destination_db
  UNION ALL SELECT 'booking', count(*) FROM booking_db b
            WHERE EXISTS (SELECT 1 FROM destination_db d WHERE d.destination_id = b.destination_id)
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(ceil(row_count / 50) AS BIGINT) AS batches FROM n
"""

BOOKING_BATCHES_SQL = """
WITH r AS (
  SELECT b.booking_id, row_number() OVER (ORDER BY b.booking_id) AS position
  FROM booking_db b JOIN destination_db d ON b.destination_id = d.destination_id
)
SELECT booking_id, CAST(position AS BIGINT) AS position, CAST((position - 1) // 50 + 1 AS INTEGER) AS batch FROM r
"""
