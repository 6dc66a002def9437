"""Exact and approximate medians over distributed data."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SIX_PLACES = Decimal("0.000001")
#: The sketches' rank error is at most one in so many rows.
ACCURACY = 10_000
#: Parts into which each pass cuts the range that still holds the median.
PARTS = 4096


@dataclass(frozen=True)
class Median:
    count: int
    value: Decimal | None


def exact_median(values: DataFrame, col: str, parts: int = PARTS) -> Median:
    """Exact median of a decimal column; nulls are skipped.

    The middle value, or the mean of the two middle values when the count is
    even; None when there are no values.  A first pass brackets the middle by
    mergeable quantile sketches.  A second one counts the rows below the bracket
    and, in ``parts`` equal parts of it, those inside.  Prices in cents then
    have a part each; only where several values share the middle part is that
    part cut again.  Nothing is sorted or written, and at most ``parts`` rows
    reach the driver.
    """
    value = F.col("_v")
    present = values.select(F.col(col).alias("_v")).filter(value.isNotNull())
    kind = present.schema["_v"].dataType
    near = F.percentile_approx(value, [0.5 - 2 / ACCURACY, 0.5 + 2 / ACCURACY], ACCURACY)
    whole = present.agg(F.count("*").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high"), near.alias("near")).first()
    total = whole["n"]
    if not total:
        return Median(0, None)
    first, second = (total + 1) // 2, total // 2 + 1
    # The sketch errs by less than the bracket is wide; the whole range is a second try all the same.
    brackets = [tuple(whole["near"]), (whole["low"], whole["high"])]
    low, high = brackets.pop(0)
    while True:
        share = F.try_subtract(value, F.lit(low).cast(kind)).cast("double") / float(high - low or 1)
        part = F.when(value < F.lit(low).cast(kind), -1).otherwise(F.least(F.floor(share * parts), F.lit(parts - 1)))
        counted = present.filter(value <= F.lit(high).cast(kind)).groupBy(part.alias("part"))
        ends, before = [], 0
        for row in sorted(counted.agg(F.count("*").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high")).collect()):
            ends.append((before, before := before + row["n"], row["low"], row["high"], row["part"]))
        lower, upper = (next((e for e in ends if e[0] < rank <= e[1]), None) for rank in (first, second))
        if lower is None or upper is None or lower[4] < 0:
            low, high = brackets.pop(0)
        elif lower != upper:
            # The middle pair lies on both sides of a cut.
            low, high = lower[3], upper[2]
            break
        else:
            _, _, low, high, _ = lower
            if low == high:
                break
    return Median(int(total), ((low + high) / 2).quantize(_SIX_PLACES))


def approx_median(values: DataFrame, col: str, accuracy: int = ACCURACY) -> DataFrame:
    """One row: ``cost_count`` and ``approx_median_cost`` (DOUBLE).

    Uses mergeable quantile sketches (one pass, partial aggregation on every
    task); the rank error is at most ``1 / accuracy`` of the count.
    """
    v = F.col(col)
    return values.agg(
        F.count(v).cast("bigint").alias("cost_count"),
        F.percentile_approx(v.cast("double"), 0.5, accuracy).cast("double").alias("approx_median_cost"),
    )
