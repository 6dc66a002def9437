"""Bookings won back after a load, in hand-worked cases.  All rows are made up."""

from decimal import Decimal

from wayfare.plans.recover import load_and_recover
from wayfare.sources.warehouse import Warehouse


def test_repeated_lines_and_other_spellings_are_won_back(spark, scratch):
    customers = [("1", "Ana", "Reis", "a@example.com", "1")] * 2 + [("2", "Bo", "Lund", "b@example.com", "2")]
    destinations = [("1", "São Paulo", "Brazil", "Summer"), ("2", "New  York", "USA", "Autumn"), ("3", "Oslo", "Norway", "Winter"), ("4", "OSLO", "Norway", "Winter")]
    day = "2025-01-02"
    bookings = [
        ("1", "11", "1", "Oslo", day, "10", "1"),  # their customer is on a repeated line
        ("2", "12", "2", "são PAULO ", day, None, "2"),
        ("3", "13", "2", "new york", day, "30", None),
        ("4", "14", "2", "oslo", day, "40", "1"),  # two names match
        ("5", "15", "2", "Oslo", day, "20", "1"),  # stored by the first load
        *[("6", "16", "2", "OSLO", day, "20", "1")] * 2,
        ("7", "17", "9", "Oslo", day, "20", "1"),
        ("8", "18", "2", None, day, "20", "1"),
    ]
    raw = {
        "customer": spark.createDataFrame(customers, "customer_id string, first_name string, last_name string, email string, phone string"),
        "destination": spark.createDataFrame(destinations, "destination_id string, destination string, country string, popular_season string"),
        "booking": spark.createDataFrame(bookings, "line_no string, booking_id string, customer_id string, destination string, booking_date string, cost_per_passenger string, number_of_passengers string"),
    }
    warehouse = Warehouse.create(spark, f"{scratch}/warehouse")
    found = sorted((int(r.line_no), r.booking_id, r.destination_id, r.cost_per_passenger, r.total_booking_value) for r in load_and_recover(raw, warehouse, f"{scratch}/quarantine").collect())
    assert found == [
        (1, 11, 3, Decimal(10), Decimal(10)),
        (2, 12, 1, Decimal(20), Decimal(40)),
        (3, 13, 2, Decimal(30), Decimal(30)),
        (6, 16, 4, Decimal(20), Decimal(20)),
    ]
    assert sorted(r.booking_id for r in warehouse.read("booking").collect()) == [11, 12, 13, 15, 16]
    assert sorted(r.customer_id for r in warehouse.read("customer").collect()) == [1, 2]
    aside = spark.read.parquet(f"{scratch}/quarantine/second").collect()
    assert [(r.table_name, r.row_id) for r in aside] == [("booking", 17)]
