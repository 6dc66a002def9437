"""Cleansing of raw customer, destination and booking rows.

Customers and destinations lose rows that lack any non-id field; seasons are
capitalized first.  Bookings go through, in this order: date parsing, lookup
of the destination name against every destination row (stored plus incoming),
the median cost over the looked-up rows, filling of missing counts and costs,
dropping of incomplete rows, and valuation with rounding to cents.  The order
matters: the median counts rows that are dropped later, and the total is
computed from the unrounded cost.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.dates import date_status, parse_free_date
from wayfare.functions.money import round_cents
from wayfare.functions.text import capitalize_first, exact_decimal, exact_product, integer_text, whole_number_text
from wayfare.operators.stats import Median, exact_median
from wayfare.session import join_dimension, materialize
from wayfare.sources.raw_files import RAW_BOOKING_SCAN_SQL, RAW_CUSTOMER_SCAN_SQL, RAW_DESTINATION_SCAN_SQL

CUSTOMER_FIELDS = ("first_name", "last_name", "email", "phone")
DESTINATION_FIELDS = ("destination", "country", "popular_season")


def incomplete(cols) -> F.Column:
    """True when any of ``cols`` is null."""
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Drop customers lacking a non-id field; type the id (non-integer text -> null)."""
    return raw.filter(~incomplete(CUSTOMER_FIELDS)).select(
        integer_text(F.col("customer_id")).alias("customer_id"), *CUSTOMER_FIELDS
    )


def normalize_season(raw: DataFrame) -> DataFrame:
    """``destination_id``, ``raw_season`` as read and the capitalized ``season``."""
    return raw.select(
        "destination_id",
        F.col("popular_season").alias("raw_season"),
        capitalize_first(F.col("popular_season")).alias("season"),
    )


def cleanse_destinations(raw: DataFrame) -> DataFrame:
    """Capitalize seasons, then drop destinations lacking a name, country or season."""
    seasoned = raw.withColumn("popular_season", capitalize_first(F.col("popular_season")))
    return seasoned.filter(~incomplete(DESTINATION_FIELDS)).select(
        integer_text(F.col("destination_id")).alias("destination_id"), *DESTINATION_FIELDS
    )


def destination_mapping(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The id-by-name lookup: every stored and every incoming destination row.

    Nothing is deduplicated; a name held by several rows matches all of them.
    """
    cols = [F.col("destination_id").cast("bigint").alias("destination_id"), "destination"]
    return stored.select(*cols).unionByName(incoming.select(*cols))


def parse_booking_dates(raw: DataFrame) -> DataFrame:
    """``line_no``, ``booking_date_text``, ``booking_date`` and ``status`` per raw booking."""
    parsed = raw.select(
        "line_no",
        F.col("booking_date").alias("booking_date_text"),
        parse_free_date(F.col("booking_date")).alias("booking_date"),
    )
    return parsed.withColumn("status", date_status(F.col("booking_date_text"), F.col("booking_date")))


def resolve_destination_ids(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Raw bookings with ``destination_id`` looked up by exact name.

    No match, or a null name, gives one row with a null id; several matches
    give several rows.  The mapping is a dimension: it is broadcast when its
    size is proven small, so the hot destination names of the fact never
    meet in one task.
    """
    lookup = mapping.select("destination", "destination_id")
    return join_dimension(raw, lookup, "destination", "left")


def median_cost(resolved: DataFrame) -> Median:
    """Exact median of the costs of resolved bookings (nulls skipped)."""
    return exact_median(resolved.select(exact_decimal(F.col("cost_per_passenger")).alias("c")), "c")


@dataclass(frozen=True)
class PreparedBookings:
    """Raw bookings after lookup and date parsing; gaps are filled on demand.

    ``looked_up`` keeps every looked-up row, complete or not, with the columns
    ``line_no, booking_id, customer_id, destination, destination_id,
    booking_date, date_status, passengers, passengers_filled, known_cost,
    cost_filled``.  With ``given_median``, gaps take that one instead of their own.
    """

    looked_up: DataFrame
    given_median: Median | None = None

    @cached_property
    def median(self) -> Median:
        """The median of the known costs; computed when first needed."""
        return self.given_median or exact_median(self.looked_up, "known_cost")

    @cached_property
    def rows(self) -> DataFrame:
        """``looked_up`` with ``number_of_passengers`` and ``cost``, gaps filled."""
        median = F.lit(self.median.value).cast("decimal(38,6)")
        return self.looked_up.select(
            "*",
            # Only a missing value is filled; an unreadable one stays null for the rules to find.
            F.when(F.col("passengers_filled"), F.lit(1).cast("decimal(38,0)")).otherwise(F.col("passengers")).alias("number_of_passengers"),
            F.when(F.col("cost_filled"), median).otherwise(F.col("known_cost")).alias("cost"),
        ).drop("passengers", "known_cost")


def prepare_bookings(raw: DataFrame, mapping: DataFrame, write_once: bool = False) -> PreparedBookings:
    """Look bookings up, parse and type them.

    With ``write_once`` the rows are written as an intermediate table, which
    pays where many passes need them, as in a load.
    """
    passengers = F.round(exact_decimal(F.col("number_of_passengers")), 0).cast("decimal(38,0)")
    parsed = resolve_destination_ids(raw, mapping).select(
        "line_no",
        integer_text(F.col("booking_id")).alias("booking_id"),
        whole_number_text(F.col("customer_id")).alias("customer_id"),
        "destination",
        "destination_id",
        F.col("booking_date").alias("_date_text"),
        parse_free_date(F.col("booking_date")).alias("booking_date"),
        passengers.alias("passengers"),
        F.col("number_of_passengers").isNull().alias("passengers_filled"),
        exact_decimal(F.col("cost_per_passenger")).alias("known_cost"),
        F.col("cost_per_passenger").isNull().alias("cost_filled"),
    )
    looked_up = parsed.withColumn("date_status", date_status(F.col("_date_text"), F.col("booking_date"))).drop("_date_text")
    return PreparedBookings(materialize(looked_up, "looked-up-bookings") if write_once else looked_up)


def fill_booking_defaults(prepared: PreparedBookings) -> DataFrame:
    """Per looked-up booking: filled passenger count and cost, with flags."""
    return prepared.rows.select(
        "line_no",
        "destination_id",
        F.col("number_of_passengers").try_cast("int").alias("number_of_passengers"),
        F.col("cost").try_cast("decimal(18,6)").alias("cost_per_passenger"),
        "passengers_filled",
        "cost_filled",
    )


def is_complete_booking() -> F.Column:
    return (
        F.col("destination_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("booking_id").isNotNull()
        & (F.col("date_status") == "ok")
    )


def drop_incomplete_bookings(prepared: PreparedBookings) -> DataFrame:
    """Looked-up bookings that have a destination, customer, booking id and a date."""
    return prepared.looked_up.filter(is_complete_booking()).select(
        "line_no", "booking_id", "customer_id", "destination_id"
    )


def late_booking_rows(raw: DataFrame, stored_bookings: DataFrame) -> DataFrame:
    """Raw bookings dated before the first stored booking, with the date parsed; none if nothing is stored."""
    first = stored_bookings.agg(F.min("booking_date")).first()[0]
    dated = raw.withColumn("booking_date", parse_free_date(F.col("booking_date")))
    return dated.filter(F.col("booking_date") < F.lit(first).cast("date")).select(
        "line_no", "booking_id", "customer_id", "booking_date", "destination", "number_of_passengers", "cost_per_passenger"
    )


def cleanse_bookings_wide(prepared: PreparedBookings) -> DataFrame:
    """Complete bookings in the stored shape plus ``line_no``.

    Numbers are kept wider than the stored types, so that the rules can report
    and set aside those that do not fit.
    """
    total = exact_product(F.col("number_of_passengers"), F.col("cost"))
    return prepared.rows.filter(is_complete_booking()).select(
        "line_no",
        "booking_id",
        "customer_id",
        "destination_id",
        "booking_date",
        round_cents(F.col("cost"), 38).alias("cost_per_passenger"),
        "number_of_passengers",
        round_cents(total, 38).alias("total_booking_value"),
    )


def cleanse_bookings(prepared: PreparedBookings) -> DataFrame:
    """Complete bookings: resolved, filled, valued, and rounded to cents.

    The total is passengers times the unrounded cost, rounded on its own, so it
    can differ by a cent from the rounded cost times passengers.  Repeated
    rows and name fan-out are kept.  Numbers beyond the
    stored types stay as they are.  Only one too large even for the column here is
    null; :func:`cleanse_bookings_wide` keeps it.
    """
    types = {"cost_per_passenger": "decimal(20,2)", "number_of_passengers": "bigint"}
    return cleanse_bookings_wide(prepared).withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def dropped_rows_by_reason(raw_customers: DataFrame, raw_destinations: DataFrame, prepared: PreparedBookings) -> DataFrame:
    """Rows the cleanse drops, per table and reason (every applying reason counts)."""
    customers = raw_customers.filter(incomplete(CUSTOMER_FIELDS)).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("customer").alias("table_name"), F.lit("incomplete").alias("reason"), "rows"
    )
    seasoned = raw_destinations.withColumn("popular_season", capitalize_first(F.col("popular_season")))
    destinations = seasoned.filter(incomplete(DESTINATION_FIELDS)).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("destination").alias("table_name"), F.lit("incomplete").alias("reason"), "rows"
    )
    reasons = {
        "no_destination": F.col("destination_id").isNull(),
        "no_customer_id": F.col("customer_id").isNull(),
        "no_booking_id": F.col("booking_id").isNull(),
        "missing_date": F.col("date_status") == "missing",
        "bad_date": F.col("date_status") == "bad",
    }
    counted = prepared.looked_up.filter(~is_complete_booking()).agg(
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in reasons.items()]
    )
    stacked = counted.select(
        F.lit("booking").alias("table_name"),
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("reason"), F.col(n).alias("rows")) for n in reasons])
        ).alias("r"),
    ).select("table_name", "r.reason", "r.rows")
    return (
        customers.unionByName(destinations)
        .unionByName(stacked)
        .filter(F.col("rows") > 0)
        .select("table_name", "reason", F.col("rows").cast("bigint"))
    )


def imputation_audit(prepared: PreparedBookings) -> DataFrame:
    """One row: looked-up rows, rows with cost or passengers filled, the median used."""
    return prepared.looked_up.agg(
        F.count(F.lit(1)).cast("bigint").alias("resolved_rows"),
        F.count(F.when(F.col("cost_filled"), 1)).cast("bigint").alias("cost_filled_rows"),
        F.count(F.when(F.col("passengers_filled"), 1)).cast("bigint").alias("passengers_filled_rows"),
    ).withColumn("median_cost", F.lit(prepared.median.value).cast("decimal(18,6)"))


# ---------------------------------------------------------------- the same, as SQL (DuckDB dialect)

_CAPITALIZED = "upper(substr(popular_season, 1, 1)) || lower(substr(popular_season, 2))"

CLEANSED_CUSTOMERS_SQL = f"""
WITH raw AS ({RAW_CUSTOMER_SCAN_SQL})
SELECT CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
       first_name, last_name, email, phone
FROM raw
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL
"""

NORMALIZED_SEASONS_SQL = f"""
WITH raw AS ({RAW_DESTINATION_SCAN_SQL})
SELECT destination_id, popular_season AS raw_season, {_CAPITALIZED} AS season FROM raw
"""

CLEANSED_DESTINATIONS_SQL = f"""
WITH raw AS ({RAW_DESTINATION_SCAN_SQL})
SELECT CASE WHEN regexp_full_match(destination_id, '[+-]?[0-9]+') THEN TRY_CAST(destination_id AS BIGINT) END AS destination_id,
       destination, country, {_CAPITALIZED} AS popular_season
FROM raw
WHERE destination IS NOT NULL AND country IS NOT NULL AND popular_season IS NOT NULL
"""

DESTINATION_MAPPING_SQL = f"""
SELECT CAST(destination_id AS BIGINT) AS destination_id, destination FROM destination_db
UNION ALL
SELECT destination_id, destination FROM ({CLEANSED_DESTINATIONS_SQL})
"""

RESOLVED_DESTINATION_IDS_SQL = f"""
WITH b AS ({RAW_BOOKING_SCAN_SQL}), m AS ({DESTINATION_MAPPING_SQL})
SELECT b.line_no, b.destination, m.destination_id FROM b LEFT JOIN m ON b.destination = m.destination
"""

MEDIAN_COST_SQL = f"""
WITH r AS (
  SELECT TRY_CAST(b.cost_per_passenger AS DECIMAL(18,6)) AS cost
  FROM ({RAW_BOOKING_SCAN_SQL}) b LEFT JOIN ({DESTINATION_MAPPING_SQL}) m ON b.destination = m.destination
)
SELECT CAST(count(cost) AS BIGINT) AS cost_count, CAST(median(cost) AS DECIMAL(18,6)) AS median_cost FROM r
"""
