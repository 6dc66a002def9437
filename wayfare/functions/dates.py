"""Free-form date text to dates.

Raw booking dates come without a declared format.  A value is tried against
an ordered list of layouts; the first layout that matches the whole text and
names a real calendar day wins, so ambiguous numeric dates read month first.

Each layout is recognised by one anchored pattern and rewritten as
year-month-day, which is then read as a date.  The expression is kept short:
the JVM only compiles methods of limited length, and Spark puts all columns
that one step computes into a single method.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter forms, January first.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_TIME = r"(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?)?"

# The layouts in the order they are tried.  Month-first and day-first forms
# share a pattern; the month-first reading is tried first.
ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME + r"\z"  # yyyy-MM-dd, optional time of day
YEAR_FIRST = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"  # yyyy/M/d
NUMERIC = r"^([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4})\z"  # M/d/yyyy or M-d-yyyy, then d/M/yyyy or d-M-yyyy
LONG_NAME = r"^(" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]{4}\z"  # MMMM d, yyyy
SHORT_NAME = r"^[0-9]{1,2} (" + "|".join(MONTH_ABBREVIATIONS) + r") [0-9]{4}\z"  # d MMM yyyy


def _named_month(c: Column, day: Column, name: Column) -> Column:
    month = F.array_position(F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS]), name)
    return F.concat_ws("-", F.substring(c, -4, 4), month.cast("string"), day)


def parse_free_date(c: Column) -> Column:
    """The date named by free-form date text, or null when it names none."""
    day = F.regexp_extract(c, r"\b([0-9]{1,2})\b", 1)
    text = (
        F.when(c.rlike(ISO), F.substring(c, 1, 10))
        .when(c.rlike(YEAR_FIRST), F.translate(c, "/", "-"))
        .when(c.rlike(NUMERIC), F.regexp_replace(c, NUMERIC, "$4-$1-$3"))
        .when(c.rlike(LONG_NAME), _named_month(c, day, F.substring(c, 1, 3)))
        .when(c.rlike(SHORT_NAME), _named_month(c, day, F.substring(c, -8, 3)))
    )
    day_first = F.when(c.rlike(NUMERIC), F.regexp_replace(c, NUMERIC, "$4-$3-$1"))
    return F.coalesce(text.try_cast("date"), day_first.try_cast("date"))


def date_status(text: Column, date: Column) -> Column:
    """``'ok'`` with a date, ``'missing'`` for null text, ``'bad'`` for text that
    is no date (``'TBD'``, ``'02/30/2025'``).  ``date`` is the parsed column."""
    return F.when(text.isNull(), F.lit("missing")).when(date.isNotNull(), F.lit("ok")).otherwise(F.lit("bad"))
