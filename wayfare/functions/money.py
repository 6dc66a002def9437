"""Money: rounding to cents and its text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(c: Column, precision: int = 18) -> Column:
    """Round a decimal to cents, half away from zero, typed DECIMAL(precision, 2)."""
    return F.round(c, 2).cast(f"decimal({precision},2)")


def money_text(c: Column) -> Column:
    """Money as text with exactly two decimals, e.g. ``'200.50'``."""
    return F.round(c, 2).cast("decimal(38,2)").cast("string")
