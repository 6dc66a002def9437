"""Per-destination metrics: bookings, booking value and passengers.

Bookings are aggregated per exact destination name before they meet the
destination rows, so a hot destination is reduced by partial aggregation on
every task and the join only sees one row per name.  Every destination row
gets the totals of its name (a name held twice gives both rows the full
totals); destinations nobody booked get zeros.  Value is summed exactly as a
decimal and truncated toward zero only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import join_dimension

REPORT_COLUMNS = (
    "destination",
    "total_bookings_per_destination",
    "total_booking_value_per_destination",
    "total_passengers_booked_per_destination",
)


def denormalize_bookings(bookings: DataFrame, destinations: DataFrame) -> DataFrame:
    """Bookings with the destination id swapped for its name, in export column order.

    Bookings whose destination is absent are left out.  Ordered by booking id.
    """
    names = destinations.select("destination_id", "destination")
    joined = join_dimension(bookings, names, "destination_id", "inner")
    return joined.select(
        "booking_id",
        "customer_id",
        "booking_date",
        "cost_per_passenger",
        "number_of_passengers",
        "total_booking_value",
        "destination",
    )


def totals_per_name(bookings: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """``destination, bookings, value, passengers`` per exact name (null names skipped), for each value of the columns ``within``."""
    return (
        bookings.filter(F.col("destination").isNotNull())
        .groupBy(*within, "destination")
        .agg(
            F.count("booking_id").cast("bigint").alias("bookings"),
            # Unchecked bookings may hold numbers of any size; a sum beyond its column is null.
            F.try_sum(F.col("total_booking_value").cast("decimal(38,2)")).alias("value"),
            F.sum(F.col("number_of_passengers").cast("decimal(20,0)")).try_cast("bigint").alias("passengers"),
        )
    )


def bookings_per_destination(denormalized: DataFrame) -> DataFrame:
    return totals_per_name(denormalized).select("destination", "bookings")


def value_passengers_per_destination(denormalized: DataFrame) -> DataFrame:
    return totals_per_name(denormalized).select(
        "destination", F.col("value").try_cast("decimal(20,2)").alias("total_value"), "passengers"
    )


def _or_zero(total: str) -> F.Column:
    """A total as a whole number; 0 for a destination without bookings."""
    return F.when(F.col("bookings").isNull(), F.lit(0)).otherwise(F.col(total).try_cast("bigint"))


def destination_report(destinations: DataFrame, bookings: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The report: one row per destination row, zero-filled, ordered by name.

    ``destinations`` needs a ``destination`` column; ``bookings`` needs
    ``destination``, ``booking_id``, ``total_booking_value`` and
    ``number_of_passengers``.  Names order by code point.  Columns ``within``, which
    both sides hold, keep reports apart, such as those of several dates.
    """
    by = [*within, "destination"]
    joined = destinations.select(*by).join(totals_per_name(bookings, within), by, "left")
    return joined.select(
        *within,
        "destination",
        _or_zero("bookings").alias("total_bookings_per_destination"),
        _or_zero("value").alias("total_booking_value_per_destination"),
        _or_zero("passengers").alias("total_passengers_booked_per_destination"),
    ).orderBy(*within, F.asc_nulls_last("destination"))


def unbooked_destinations(destinations: DataFrame, denormalized: DataFrame) -> DataFrame:
    """Destination rows whose name no booking carries."""
    booked = denormalized.select("destination").filter(F.col("destination").isNotNull()).distinct()
    return destinations.join(booked, "destination", "left_anti").select("destination_id", "destination", "country")


def duplicate_destination_names(mapping: DataFrame) -> DataFrame:
    """Names held by more than one destination row, with their distinct ids."""
    return (
        mapping.groupBy("destination")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.array_sort(F.collect_set("destination_id")).alias("destination_ids"),
        )
        .filter(F.col("rows") > 1)
    )


def booking_fanout(raw_bookings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Raw bookings whose name matches several destination rows, with the match count."""
    matches = (
        mapping.filter(F.col("destination").isNotNull())
        .groupBy("destination")
        .agg(F.count(F.lit(1)).cast("bigint").alias("matches"))
        .filter(F.col("matches") > 1)
    )
    return join_dimension(raw_bookings, matches, "destination", "inner").select(
        "line_no", "booking_id", "destination", "matches"
    )


def total_value_mismatch(bookings: DataFrame) -> DataFrame:
    """Stored bookings whose total differs from cost times passengers, exactly."""
    product = (F.col("cost_per_passenger") * F.col("number_of_passengers").cast("decimal(10,0)")).cast("decimal(20,2)")
    return (
        bookings.select(
            "booking_id", "cost_per_passenger", "number_of_passengers", "total_booking_value", product.alias("product")
        )
        .filter(F.col("total_booking_value") != F.col("product"))
        .withColumn("difference", (F.col("total_booking_value") - F.col("product")).cast("decimal(20,2)"))
    )


def report_reconciliation(destinations: DataFrame, snapshot_report: DataFrame, store_report: DataFrame) -> DataFrame:
    """Per stored destination: bookings in a snapshot report against the stored tables."""
    snap = snapshot_report.select(
        "destination", F.col("total_bookings_per_destination").alias("snapshot_bookings")
    ).dropDuplicates(["destination"])
    store = store_report.select(
        "destination", F.col("total_bookings_per_destination").alias("store_bookings")
    ).dropDuplicates(["destination"])
    out = (
        destinations.select("destination_id", "destination")
        .join(snap, "destination", "left")
        .join(store, "destination", "left")
    )
    return out.select(
        "destination_id",
        "destination",
        F.coalesce("snapshot_bookings", F.lit(0)).cast("bigint").alias("snapshot_bookings"),
        F.coalesce("store_bookings", F.lit(0)).cast("bigint").alias("store_bookings"),
    ).withColumn("difference", F.col("store_bookings") - F.col("snapshot_bookings"))


# ---------------------------------------------------------------- the same, as SQL (DuckDB dialect)

DENORMALIZED_BOOKINGS_SQL = """
SELECT b.booking_id, b.customer_id, b.booking_date, b.cost_per_passenger, b.number_of_passengers,
       b.total_booking_value, d.destination
FROM booking_db b JOIN destination_db d ON b.destination_id = d.destination_id
ORDER BY b.booking_id
"""

BOOKINGS_PER_DESTINATION_SQL = f"""
SELECT destination, CAST(count(booking_id) AS BIGINT) AS bookings
FROM ({DENORMALIZED_BOOKINGS_SQL}) GROUP BY destination
"""

VALUE_PASSENGERS_PER_DESTINATION_SQL = f"""
SELECT destination, CAST(sum(total_booking_value) AS DECIMAL(20,2)) AS total_value,
       CAST(sum(number_of_passengers) AS BIGINT) AS passengers
FROM ({DENORMALIZED_BOOKINGS_SQL}) GROUP BY destination
"""

UNBOOKED_DESTINATIONS_SQL = f"""
SELECT destination_id, destination, country FROM destination_db d
WHERE NOT EXISTS (SELECT 1 FROM ({DENORMALIZED_BOOKINGS_SQL}) b WHERE b.destination = d.destination)
"""

STORE_DESTINATION_REPORT_SQL = f"""
WITH t AS (
  SELECT destination, count(booking_id) AS n, sum(total_booking_value) AS v, sum(number_of_passengers) AS p
  FROM ({DENORMALIZED_BOOKINGS_SQL}) GROUP BY destination
)
SELECT d.destination,
       CAST(coalesce(t.n, 0) AS BIGINT) AS total_bookings_per_destination,
       CAST(trunc(coalesce(t.v, 0)) AS BIGINT) AS total_booking_value_per_destination,
       CAST(coalesce(t.p, 0) AS BIGINT) AS total_passengers_booked_per_destination
FROM destination_db d LEFT JOIN t ON d.destination = t.destination
ORDER BY d.destination
"""

TOTAL_VALUE_MISMATCH_SQL = """
SELECT booking_id, cost_per_passenger, number_of_passengers, total_booking_value,
       CAST(cost_per_passenger * number_of_passengers AS DECIMAL(20,2)) AS product,
       CAST(total_booking_value - cost_per_passenger * number_of_passengers AS DECIMAL(20,2)) AS difference
FROM booking_db
WHERE total_booking_value <> cost_per_passenger * number_of_passengers
"""


def _mapping_sql() -> str:
    from wayfare.operators.cleanse import DESTINATION_MAPPING_SQL

    return DESTINATION_MAPPING_SQL


DUPLICATE_DESTINATION_NAMES_SQL = f"""
SELECT destination, CAST(count(*) AS BIGINT) AS rows,
       list_sort(list_distinct(list(destination_id))) AS destination_ids
FROM ({_mapping_sql()}) GROUP BY destination HAVING count(*) > 1
"""


def _booking_scan_sql() -> str:
    from wayfare.sources.raw_files import RAW_BOOKING_SCAN_SQL

    return RAW_BOOKING_SCAN_SQL


BOOKING_FANOUT_SQL = f"""
WITH m AS (SELECT destination, count(*) AS matches FROM ({_mapping_sql()}) WHERE destination IS NOT NULL
           GROUP BY destination HAVING count(*) > 1)
SELECT b.line_no, b.booking_id, b.destination, CAST(m.matches AS BIGINT) AS matches
FROM ({_booking_scan_sql()}) b JOIN m ON b.destination = m.destination
"""


def customer_booking_history(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per stored customer: bookings, exact value, passengers, first and last
    booking date; customers without bookings get zeros and null dates.

    Bookings are aggregated per customer before the join, so a customer
    holding a large share of all bookings is reduced on every task first.
    """
    per_customer = bookings.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        F.sum(F.col("total_booking_value").cast("decimal(18,2)")).cast("decimal(20,2)").alias("total_value"),
        F.sum(F.col("number_of_passengers").cast("bigint")).cast("bigint").alias("passengers"),
        F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"),
    )
    joined = customers.select("customer_id").join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("total_value", F.lit(0)).cast("decimal(20,2)").alias("total_value"),
        F.coalesce("passengers", F.lit(0)).cast("bigint").alias("passengers"),
        "first_booking_date",
        "last_booking_date",
    )


def monthly_bookings_per_destination(denormalized: DataFrame) -> DataFrame:
    """Bookings, exact value and passengers per destination name and booking month."""
    return (
        denormalized.filter(F.col("destination").isNotNull())
        .withColumn("booking_month", F.trunc("booking_date", "month"))
        .groupBy("destination", "booking_month")
        .agg(
            F.count("booking_id").cast("bigint").alias("bookings"),
            F.sum(F.col("total_booking_value").cast("decimal(18,2)")).cast("decimal(20,2)").alias("total_value"),
            F.sum(F.col("number_of_passengers").cast("bigint")).cast("bigint").alias("passengers"),
        )
    )


CUSTOMER_BOOKING_HISTORY_SQL = """
WITH b AS (
  SELECT customer_id, count(*) AS bookings, sum(total_booking_value) AS total_value,
         sum(number_of_passengers) AS passengers, min(booking_date) AS first_booking_date,
         max(booking_date) AS last_booking_date
  FROM booking_db GROUP BY customer_id
)
SELECT c.customer_id, CAST(coalesce(b.bookings, 0) AS BIGINT) AS bookings,
       CAST(coalesce(b.total_value, 0) AS DECIMAL(20,2)) AS total_value,
       CAST(coalesce(b.passengers, 0) AS BIGINT) AS passengers, b.first_booking_date, b.last_booking_date
FROM customer_db c LEFT JOIN b ON c.customer_id = b.customer_id
"""

MONTHLY_BOOKINGS_PER_DESTINATION_SQL = f"""
SELECT destination, CAST(date_trunc('month', booking_date) AS DATE) AS booking_month,
       CAST(count(booking_id) AS BIGINT) AS bookings, CAST(sum(total_booking_value) AS DECIMAL(20,2)) AS total_value,
       CAST(sum(number_of_passengers) AS BIGINT) AS passengers
FROM ({DENORMALIZED_BOOKINGS_SQL}) GROUP BY destination, date_trunc('month', booking_date)
"""
