"""The load reads its rows no more often than it needs to, and checks them all the same."""

from pyspark.sql import functions as F

from wayfare import jobs
from wayfare.operators.constraints import annotate, check_foreign_key
from wayfare.plans import load


def _counted(spark, df):
    """``df``, and how many of its rows have been read so far."""
    reads = spark.sparkContext.accumulator(0)

    def read(_):
        reads.add(1)
        return True

    return df.filter(F.udf(read, "boolean").asNondeterministic()(F.lit(0))), reads


def _ids(spark, column, ids):
    return spark.createDataFrame([(i,) for i in ids], f"{column} bigint")


def test_bookings_are_read_once_for_all_parents(spark):
    rows = [(1, 7), (1, 8), (2, 7), (2, None), (None, 9), (None, None), (3, 9), (3, 9)]
    bookings, reads = _counted(spark, spark.createDataFrame(rows, "customer_id bigint, destination_id bigint"))
    parents = {"customer_id": _ids(spark, "customer_id", [1, 1, 4]), "destination_id": _ids(spark, "destination_id", [7])}
    found = sorted(map(tuple, check_foreign_key(bookings, parents).collect()))
    assert found == [("customer_id", 2, 2), ("customer_id", 3, 2), ("destination_id", 8, 1), ("destination_id", 9, 3)]
    assert reads.value == len(rows)
    assert check_foreign_key(bookings.limit(0), parents).count() == 0


def test_incoming_rows_are_counted_once_for_all_unique_columns(spark):
    people = [(1, "a@example.com"), (1, "b@example.com"), (2, "b@example.com"), (None, "c@example.com"), (3, "d@example.com")]
    shape = "customer_id bigint, first_name string, last_name string, email string, phone string"
    incoming, reads = _counted(spark, spark.createDataFrame([(i, "A", "B", mail, "1") for i, mail in people], shape))
    stored = spark.createDataFrame([(3, "A", "B", "e@example.com", "1")], shape)
    found = {r.email[0] + str(r.customer_id): r.reasons for r in annotate("customer", incoming, stored).collect()}
    assert found == {"a1": ["unique"], "b1": ["unique"], "b2": ["unique"], "cNone": ["not_null"], "d3": ["unique"]}
    assert reads.value == 4 * len(people)  # their number, two unique columns, and the result


def test_no_summary_is_computed_where_none_is_returned(spark, monkeypatch, small_tables):
    def unused(plan):
        raise AssertionError("nobody reads this summary")

    monkeypatch.setattr(load, "load_summary", unused)
    assert jobs.daily_run(spark, small_tables).count() > 0
    assert jobs.recover_rejected_bookings(spark, small_tables).columns[0] == "line_no"
