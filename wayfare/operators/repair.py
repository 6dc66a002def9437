"""Repairs of raw bookings that name their destination in another form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wayfare.session import join_dimension


@F.pandas_udf(StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFC and lower case, trimmed, with single spaces; null stays null."""
    return names.map(lambda n: " ".join(unicodedata.normalize("NFC", n).lower().split()), na_action="ignore")


def with_known_names(bookings: DataFrame, names: DataFrame) -> DataFrame:
    """``bookings`` whose ``destination`` is none of ``names(destination)`` take the one name that it matches.

    Names match if their plain forms are equal.  Where none or several match, the
    text stays.  Only distinct names are compared, never bookings.
    """
    forms = names.select("destination").distinct().filter("destination is not null").withColumn("_form", plain_form("destination"))
    single = forms.groupBy("_form").agg(F.min("destination").alias("_known"), F.count("*").alias("_n")).filter("_n = 1")
    unknown = bookings.select("destination").distinct().join(names, "destination", "left_anti").filter("destination is not null")
    renamed = unknown.withColumn("_form", plain_form("destination")).join(single, "_form").select("destination", "_known")
    return join_dimension(bookings, renamed, "destination", "left").withColumn("destination", F.coalesce("_known", "destination")).select(*bookings.columns)
