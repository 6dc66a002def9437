"""Customer identities and updates, on made-up customers."""

import pytest

from wayfare.operators.identities import customer_identities
from wayfare.plans.update import update_customers
from wayfare.sources.warehouse import Warehouse

CUSTOMER = "customer_id bigint, first_name string, last_name string, email string, phone string"
RAW = CUSTOMER.replace("bigint", "string")


def identities(spark, rows):
    found = customer_identities(spark.createDataFrame(rows, "customer_id bigint, email string")).collect()
    return {r.customer_id: (r.identity_id, r.group_ids) for r in found}


def test_a_long_chain_is_one_customer(spark):
    rows = [(i, f"{k}@example.com") for i in range(1, 1001) for k in (i, i + 1)]
    assert identities(spark, rows) == {i: (1, 1000) for i in range(1, 1001)}


def test_shared_emails_case_and_missing_values(spark):
    hot = [(i, "Info@Example.com" if i % 2 else "info@example.COM") for i in range(100, 400)]
    rows = [*hot, *hot[:9], (7, "É@example.com"), (8, "é@example.com"), (9, None), (10, None), (None, "é@example.com"), (11, "")]
    assert identities(spark, rows) == {i: (100, 300) for i in range(100, 400)} | {i: (i, 1) for i in (7, 8, 9, 10, 11)}
    assert identities(spark, []) == {}


@pytest.fixture()
def warehouse(spark, scratch):
    stored = [(i, "Ana", "Reis", f"c{i}@example.com", "555-0100") for i in range(1, 9)]
    spark.createDataFrame(stored, CUSTOMER).write.parquet(f"{scratch}/seed")
    return Warehouse.create(spark, f"{scratch}/warehouse", {"customer": f"{scratch}/seed"})


INCOMING = [
    ("1", "Ana", "Lund", "c1@example.com", "555-0100"),
    ("1", "Ana", "Lund", "c1@example.com", "555-0100"),
    ("2", "Ana", "Reis", "c2@example.com", "555-0100"),  # as stored
    ("3", "Ana", "Reis", "c3@example.com", "555-0100"),  # as stored, but another row differs
    ("3", "Ana", "Sato", "c3@example.com", "555-0100"),
    ("4", "Ana", "Reis", "c5@example.com", "555-0100"),  # the email of customer 5
    ("6", "A" * 31, "Reis", "new@example.com", "555-0100"),
    (None, "Bo", "Lund", "new@example.com", "555-0100"),
    ("7", "Ana", "Reis", "c7@example.com", None),  # incomplete
    ("8", "Ana ", "Reis", "C8@example.com", "555-0100"),
    ("99", "Cy", "Okafor", "c99@example.com", "555-0100"),  # not stored
]


def test_updates_and_rejected_ones(spark, scratch, warehouse):
    before = {r.customer_id: r for r in warehouse.read("customer").collect()}
    updated = update_customers(spark.createDataFrame(INCOMING, RAW), warehouse, f"{scratch}/rejected").collect()
    assert {r.customer_id: tuple(r)[1:] for r in updated} == {1: INCOMING[0][1:], 8: INCOMING[9][1:]}
    reasons = {r.customer_id: r.reasons for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    assert reasons == {3: ["conflict"], 4: ["email"], 6: ["email", "length"]}
    after = {r.customer_id: r for r in warehouse.read("customer").collect()}
    assert after == before | {r.customer_id: r for r in updated}
    # A later load goes on from the new table.
    warehouse.append(spark.createDataFrame([(50, "Di", "Roy", "d@example.com", "1")], CUSTOMER), "customer")
    assert warehouse.read("customer").count() == 9


def test_a_stop_before_the_switch_leaves_the_old_table(spark, scratch, warehouse, monkeypatch):
    before = sorted(warehouse.read("customer").collect())

    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    new = warehouse.read("customer").limit(1)
    monkeypatch.setattr(type(spark), "createDataFrame", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.replace(new, "customer")
    monkeypatch.undo()
    assert sorted(warehouse.read("customer").collect()) == before
    warehouse.replace(new, "customer")
    assert warehouse.read("customer").count() == 1
