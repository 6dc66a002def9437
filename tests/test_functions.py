import datetime as dt

from pyspark.sql import functions as F

from wayfare.functions import (
    NULL_TOKENS,
    capitalize_first,
    date_status,
    integer_text,
    money_text,
    null_tokens_to_null,
    parse_free_date,
    whole_number_text,
)


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_tokens_are_exact(spark):
    values = list(NULL_TOKENS) + [" NA", "na", "Na N", "x", None]
    out = _one(spark, values, null_tokens_to_null)
    assert out[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert out[len(NULL_TOKENS):] == [" NA", "na", "Na N", "x", None]


def test_capitalize_first_only_first_character(spark):
    values = ["spring", "SUMMER", "aUTUMN", " winter", "fall", "", None, "new york", "éTÉ"]
    out = _one(spark, values, capitalize_first)
    assert out == ["Spring", "Summer", "Autumn", " winter", "Fall", "", None, "New york", "Été"]
    # applying it twice changes nothing
    twice = _one(spark, out, capitalize_first)
    assert twice == out


def test_integer_and_whole_number_text(spark):
    values = ["12", "+7", "-3", "12.0", "12.5", " 12", "abc", None, "99999999999999999999"]
    assert _one(spark, values, integer_text) == [12, 7, -3, None, None, None, None, None, None]
    assert _one(spark, values, whole_number_text) == [12, 7, -3, 12, None, None, None, None, None]


def test_money_text_two_decimals(spark):
    df = spark.createDataFrame([("200.5",), ("99",), ("1.005",)], "v string")
    out = [r[0] for r in df.select(money_text(F.col("v").cast("decimal(18,6)"))).collect()]
    assert out == ["200.50", "99.00", "1.01"]


def test_parse_free_date_layouts(spark):
    cases = {
        "2025-03-04": dt.date(2025, 3, 4),
        "2025-03-04 17:05:00": dt.date(2025, 3, 4),
        "2025-03-04T17:05": dt.date(2025, 3, 4),
        "2025/3/4": dt.date(2025, 3, 4),
        "3/4/2025": dt.date(2025, 3, 4),
        "24/11/2025": dt.date(2025, 11, 24),
        "3-4-2025": dt.date(2025, 3, 4),
        "24-11-2025": dt.date(2025, 11, 24),
        "March 4, 2025": dt.date(2025, 3, 4),
        "4 Mar 2025": dt.date(2025, 3, 4),
        "2/29/2024": dt.date(2024, 2, 29),
    }
    bad = ["TBD", "02/30/2025", "2025-03-04 junk", "13/13/2025", "2/29/2025", " 2025-03-04", "2025-3-4"]
    values = list(cases) + bad + [None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    parsed = df.select("v", parse_free_date(F.col("v")).alias("d"))
    rows = parsed.select("v", "d", date_status(F.col("v"), F.col("d")).alias("s")).collect()
    got = {r["v"]: (r["d"], r["s"]) for r in rows}
    for text, expected in cases.items():
        assert got[text] == (expected, "ok"), text
    for text in bad:
        assert got[text] == (None, "bad"), text
    assert got[None] == (None, "missing")
