"""Work by key is dealt out by rows, however well their keys compress."""

from pyspark.sql import functions as F

from wayfare import session
from wayfare.operators.constraints import _key_counts


def _largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_consecutive_ids_do_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(session, "KEYED_ROWS_PER_TASK", 10_000)
    ids = spark.range(200_000).select(F.col("id").alias("booking_id"))
    counts = _key_counts(ids, ids.limit(0), "booking_id")
    assert counts.count() == 200_000
    assert _largest_task(counts) < 20_000


def test_repeats_are_counted_among_incoming_and_stored_rows(spark):
    incoming = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,), (None,)], "k int")
    stored = spark.createDataFrame([(3,), (3,), (4,), (4,), (2,), (None,)], "k int")
    found = _key_counts(incoming, stored, "k", incoming_only=True)
    assert sorted(map(tuple, found.collect())) == [(2, 2, 1), (3, 1, 2)]
