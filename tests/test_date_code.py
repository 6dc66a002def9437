"""Date parsing stays fast on many rows."""

from pyspark.sql import functions as F

from wayfare.functions.dates import date_status, parse_free_date


def test_date_parsing_stays_short_enough_to_be_compiled(spark):
    """The JVM does not compile methods of more than 8,000 bytes."""
    text = spark.range(10).select(F.col("id").cast("string").alias("text"))
    plan = text.select("text", parse_free_date(F.col("text")).alias("date")).withColumn("status", date_status(F.col("text"), F.col("date")))
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan._jdf.queryExecution().executedPlan())
    assert max(int(part.split(";")[0]) for part in code.split("maxMethodCodeSize:")[1:]) < 4_000
