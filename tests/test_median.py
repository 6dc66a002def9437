import random
import statistics
from decimal import Decimal

import pytest

from wayfare.operators.stats import approx_median, exact_median


def _frame(spark, values):
    return spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "c decimal(18,6)")


@pytest.mark.parametrize("parts", [4096, 5])
def test_exact_median_matches_brute_force(spark, parts):
    rng = random.Random(3)
    values = [f"{rng.randint(1, 5000) / 100:.2f}" for _ in range(401)]
    values += ["12.34"] * 150 + [None] * 20  # one value held by a large share of rows
    m = exact_median(_frame(spark, values), "c", parts=parts)
    present = [Decimal(v) for v in values if v is not None]
    assert m.count == len(present)
    assert m.value == statistics.median(present).quantize(Decimal("0.000001"))


def test_exact_median_even_count_averages_middle_pair(spark):
    m = exact_median(_frame(spark, ["1", "2", "3", "10"]), "c")
    assert (m.count, m.value) == (4, Decimal("2.500000"))


def test_exact_median_next_to_a_far_outlier(spark):
    m = exact_median(_frame(spark, ["-999999999999", "0.000001", "0.000002", "0.000004", "0.000004", "999999999999"]), "c")
    assert (m.count, m.value) == (6, Decimal("0.000003"))


def test_exact_median_of_nothing_is_null(spark):
    m = exact_median(_frame(spark, [None, None]), "c")
    assert (m.count, m.value) == (0, None)


def test_approx_median_rank_error_within_one_percent(spark):
    rng = random.Random(11)
    values = [f"{rng.randint(1, 100000) / 100:.2f}" for _ in range(3000)]
    row = approx_median(_frame(spark, values), "c").first()
    ordered = sorted(Decimal(v) for v in values)
    n = len(ordered)
    low, high = ordered[-(-49 * n // 100) - 1], ordered[-(-51 * n // 100) - 1]
    assert row["cost_count"] == n
    assert float(low) <= row["approx_median_cost"] <= float(high)
