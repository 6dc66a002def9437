import random

import pytest
from pyspark.sql import functions as F

from wayfare.operators.numbering import assign_batches, batch_count, global_positions, key_ranges


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 37])
def test_positions_match_a_plain_rank(spark, rows_per_bucket):
    rng = random.Random(7)
    keys = rng.sample(range(1, 10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    out = global_positions(df, ["k"], rows_per_bucket=rows_per_bucket).collect()
    expected = {k: i for i, k in enumerate(sorted(keys), 1)}
    assert {r["k"]: r["position"] for r in out} == expected


def test_positions_do_not_depend_on_partitioning(spark):
    keys = list(range(1, 301))
    a = spark.createDataFrame([(k,) for k in keys], "k long").repartition(1)
    b = spark.createDataFrame([(k,) for k in reversed(keys)], "k long").repartition(7)
    ra = {r["k"]: r["position"] for r in global_positions(a, ["k"], rows_per_bucket=40).collect()}
    rb = {r["k"]: r["position"] for r in global_positions(b, ["k"], rows_per_bucket=40).collect()}
    assert ra == rb


def test_weighted_positions_are_running_totals(spark):
    rows = [(v, w) for v, w in zip(range(100), [1, 3, 2, 5] * 25)]
    df = spark.createDataFrame(rows, "v long, w long")
    out = {r["v"]: r["p"] for r in global_positions(df, ["v"], weight="w", out="p", rows_per_bucket=9).collect()}
    running, expected = 0, {}
    for v, w in rows:
        running += w
        expected[v] = running
    assert out == expected


def test_positions_with_ties_are_a_permutation(spark):
    df = spark.createDataFrame([(k % 3,) for k in range(90)], "k long")
    out = global_positions(df, ["k"], rows_per_bucket=10).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 91))
    # equal keys stay together: every key occupies a contiguous block
    for key in range(3):
        ps = sorted(r["position"] for r in out if r["k"] == key)
        assert ps == list(range(key * 30 + 1, key * 30 + 31))


@pytest.mark.parametrize("n,batches", [(0, 0), (1, 1), (50, 1), (51, 2), (120, 3)])
def test_batch_counts_and_sizes(spark, n, batches):
    df = spark.createDataFrame([(i,) for i in range(1, n + 1)], "id long")
    numbered = assign_batches(df, "id", rows_per_bucket=23)
    sizes = {r["batch"]: r["n"] for r in numbered.groupBy("batch").agg(F.count("*").alias("n")).collect()}
    assert len(sizes) == batches
    assert all(sizes[b] == 50 for b in sizes if b < batches)
    counted = spark.range(1).select(batch_count(F.lit(n)).alias("b")).first()["b"]
    assert counted == batches


@pytest.mark.parametrize("rows_per_bucket", [7, 64, 10**6])
def test_batches_follow_the_key_in_every_range(spark, rows_per_bucket):
    rng = random.Random(rows_per_bucket)
    keys = [rng.randrange(-(2**62), 2**62) for _ in range(300)] + [5] * 60 + [None] * 3
    rng.shuffle(keys)
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "id long, other int")
    found = assign_batches(rows, "id", 10, rows_per_bucket).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, len(keys) + 1))
    assert [r.id for r in found] == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert [r.batch for r in found] == [i // 10 + 1 for i in range(len(keys))]
    again = assign_batches(rows.repartition(5), "id", 10, rows_per_bucket, key_ranges(rows, "id", rows_per_bucket))
    assert sorted(again.collect(), key=lambda r: r.position) == found
