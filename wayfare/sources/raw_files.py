"""Raw input files: every field read as text and bound by column name.

A raw file is either a headed CSV (comma separated, double-quote quoting with
doubled quotes inside) or a table that already holds the text fields.  Values
that equal a null token of the source tool become null; every other value is
kept byte for byte, with no trimming and no type inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.text import null_tokens_to_null
from wayfare.schema import BOOKING_LABEL, RAW_COLUMNS
from wayfare.session import spread


def _load(spark: SparkSession, path: str, fmt: str | None, multiline: bool) -> DataFrame:
    fmt = fmt or ("csv" if path.endswith((".csv", ".csv.gz")) else "parquet")
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", multiline)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def read_raw_file(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str | None = None,
    multiline: bool = False,
    label: str | None = None,
    first_is_label: bool = False,
) -> DataFrame:
    """Read one raw file of ``table`` ('customer', 'destination' or 'booking').

    Columns are selected by name, so extra columns and any column order are
    accepted.  A missing path raises at once.  Bookings keep their row label,
    read from column ``label`` (the file's first column by default) and
    returned as ``line_no``.  With ``first_is_label``, the first column of
    customers and destinations is their id too, whatever its header.
    ``multiline`` allows line breaks in quoted fields.
    """
    df = spread(_load(spark, path, fmt, multiline))
    if first_is_label and table != "booking":
        df = df.toDF(RAW_COLUMNS[table][0], *df.columns[1:])
    cols = [null_tokens_to_null(F.col(c).cast("string")).alias(c) for c in RAW_COLUMNS[table]]
    if table == "booking":
        cols = [df[label or df.columns[0]].cast("bigint").alias(BOOKING_LABEL)] + cols
    return df.select(*cols)


def read_raw_inputs(
    spark: SparkSession,
    paths: dict[str, str],
    fmt: str | None = None,
    multiline: bool = False,
    label: str | None = None,
    first_is_label: bool = False,
) -> dict[str, DataFrame]:
    """Read the three raw files; fails before anything else if any is missing.

    The options are those of :func:`read_raw_file`.
    """
    missing = [t for t in ("customer", "destination", "booking") if t not in paths]
    if missing:
        raise FileNotFoundError(f"raw input missing for: {', '.join(missing)}")
    return {t: read_raw_file(spark, paths[t], t, fmt, multiline, label, first_is_label) for t in ("customer", "destination", "booking")}


def _scan_sql(table: str, source: str) -> str:
    from wayfare.functions.text import null_token_sql

    cols = [f"{null_token_sql(c)} AS {c}" for c in RAW_COLUMNS[table]]
    if table == "booking":
        cols = [f"CAST({BOOKING_LABEL} AS BIGINT) AS {BOOKING_LABEL}"] + cols
    return f"SELECT {', '.join(cols)} FROM {source}"


# The raw files read by name with null tokens as nulls (DuckDB dialect).
RAW_CUSTOMER_SCAN_SQL = _scan_sql("customer", "customer_file")
RAW_DESTINATION_SCAN_SQL = _scan_sql("destination", "destination_file")
RAW_BOOKING_SCAN_SQL = _scan_sql("booking", "booking_file")
