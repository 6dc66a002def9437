"""Shapes and rules of the travel star schema.

The warehouse holds three tables.  ``customer`` and ``destination`` are
dimensions, ``booking`` is the fact and points to one row of each.  The rules
below are the ones the warehouse declares: required columns, unique keys,
text lengths, the season labels and the numeric ranges of the stored types.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLES = ("customer", "destination", "booking")

# Raw input files: every column is text, bound by name.
RAW_COLUMNS = {
    "customer": ("customer_id", "first_name", "last_name", "email", "phone"),
    "destination": ("destination_id", "destination", "country", "popular_season"),
    "booking": (
        "booking_id",
        "customer_id",
        "booking_date",
        "destination",
        "number_of_passengers",
        "cost_per_passenger",
    ),
}

# The row label the exporting tool writes in front of every raw booking.
BOOKING_LABEL = "line_no"

STORED_SCHEMAS = {
    "customer": T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("phone", T.StringType()),
        ]
    ),
    "destination": T.StructType(
        [
            T.StructField("destination_id", T.LongType()),
            T.StructField("destination", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("popular_season", T.StringType()),
        ]
    ),
    "booking": T.StructType(
        [
            T.StructField("booking_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("destination_id", T.LongType()),
            T.StructField("booking_date", T.DateType()),
            T.StructField("cost_per_passenger", T.DecimalType(10, 2)),
            T.StructField("number_of_passengers", T.IntegerType()),
            T.StructField("total_booking_value", T.DecimalType(10, 2)),
        ]
    ),
}

PRIMARY_KEYS = {
    "customer": "customer_id",
    "destination": "destination_id",
    "booking": "booking_id",
}

# Columns whose values must be unique across stored and incoming rows.
UNIQUE_COLUMNS = {
    "customer": ("customer_id", "email"),
    "destination": ("destination_id",),
    "booking": ("booking_id",),
}

# Longest text, in characters, each text column may hold.
MAX_CHARS = {
    "customer": {"first_name": 30, "last_name": 30, "email": 40, "phone": 30},
    "destination": {"destination": 50, "country": 30},
}

# The four labels of the season type, case-sensitive.
SEASONS = ("Spring", "Summer", "Autumn", "Winter")

# Money is NUMERIC(10,2): ten digits, two after the point.
MONEY_MAX = "99999999.99"
MONEY_COLUMNS = {"booking": ("cost_per_passenger", "total_booking_value")}

# Integers are 32-bit.
INT_MIN = -2147483648
INT_MAX = 2147483647
INTEGER_COLUMNS = {
    "customer": ("customer_id",),
    "destination": ("destination_id",),
    "booking": ("booking_id", "customer_id", "destination_id", "number_of_passengers"),
}

# Foreign keys of the fact table: column -> parent table.
FOREIGN_KEYS = {"customer_id": "customer", "destination_id": "destination"}

# Snapshot exports: rows per object and column order of each table's file.
BATCH_SIZE = 50
EXPORT_COLUMNS = {
    "customer": ("customer_id", "first_name", "last_name", "email", "phone"),
    "destination": ("destination_id", "destination", "country", "popular_season"),
    "booking": (
        "booking_id",
        "customer_id",
        "booking_date",
        "cost_per_passenger",
        "number_of_passengers",
        "total_booking_value",
        "destination",
    ),
}

# Rule names used by validation and quarantine, in their sort order.
RULES = ("enum", "foreign_key", "length", "not_null", "numeric_range", "unique")
