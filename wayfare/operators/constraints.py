"""The warehouse's integrity rules as set-based checks.

Parquet tables do not enforce keys, lengths or enumerations, so every rule of
the star schema is a query here.  :func:`_row_rules` defines the rules a
row breaks on its own (nulls, season labels, lengths, numeric ranges); the
``check_*`` functions summarise violations of the incoming cleansed rows;
:func:`validation_report` lists them all for the strict load; and
:func:`annotate` attaches to every incoming row the sorted rules it breaks,
including repeated keys and missing parents, which drives the quarantine.
Checks aggregate before they join, so a hot key is one row there, and stored
tables are cut down to the keys incoming rows hold before they meet them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.money import money_text
from wayfare.schema import (
    INT_MAX,
    INT_MIN,
    INTEGER_COLUMNS,
    MAX_CHARS,
    MONEY_COLUMNS,
    MONEY_MAX,
    PRIMARY_KEYS,
    SEASONS,
    STORED_SCHEMAS,
    UNIQUE_COLUMNS,
)
from wayfare.session import dealt_by, materialize

VALIDATION_COLUMNS = ("table_name", "rule", "column_name", "value", "violations")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _required(table: str) -> list[str]:
    return [f.name for f in STORED_SCHEMAS[table].fields]


def chars(c: Column) -> Column:
    """Length in Unicode code points once trailing spaces are removed."""
    return F.length(F.rtrim(c))


def _value_text(table: str, column: str) -> Column:
    if column in MONEY_COLUMNS.get(table, ()):
        return money_text(F.col(column))
    return F.col(column).cast("string")


def _out_of_range(table: str, column: str) -> Column:
    c = F.col(column)
    if column in MONEY_COLUMNS.get(table, ()):
        return F.abs(c) > F.lit(MONEY_MAX).cast("decimal(10,2)")
    return (c < F.lit(INT_MIN)) | (c > F.lit(INT_MAX))


def _range_columns(table: str) -> list[str]:
    return list(INTEGER_COLUMNS.get(table, ())) + list(MONEY_COLUMNS.get(table, ()))


def _violation(rule: str, column: str, value: Column, length: Column | None = None) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        value.cast("string").alias("value"),
        (length if length is not None else F.lit(None)).cast("int").alias("chars"),
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _row_rules(table: str) -> list[tuple[Column, str, str, Column, Column | None]]:
    """The row-local rules of ``table``: when a row breaks it, its name, the column,
    the value and, for text, its length.  A null in a required column, a season
    outside the four labels, text over its length, a number outside its stored
    type.  The one definition behind the checks, the validation and the quarantine."""
    rules = [(F.col(c).isNull(), "not_null", c, F.lit(None), None) for c in _required(table)]
    if table == "destination":
        season = F.col("popular_season")
        rules.append((season.isNotNull() & ~season.isin(*SEASONS), "enum", "popular_season", season, None))
    for column, limit in MAX_CHARS.get(table, {}).items():
        c = F.col(column)
        rules.append((chars(c) > limit, "length", column, c, chars(c)))
    for column in _range_columns(table):
        rules.append((_out_of_range(table, column), "numeric_range", column, _value_text(table, column), None))
    return rules


def row_violations(table: str) -> Column:
    """The row-local rules a row of ``table`` breaks, as an array of
    ``struct<rule, column_name, value, chars>``."""
    return F.array_compact(F.array(*[F.when(broken, _violation(*what)) for broken, *what in _row_rules(table)]))


def _exploded(table: str, df: DataFrame) -> DataFrame:
    # Most rows break no rule; only for the others are violations put together.
    breaking = df.filter(_any(broken for broken, *_ in _row_rules(table)))
    return breaking.select(F.explode(row_violations(table)).alias("v")).select(
        F.lit(table).alias("table_name"), "v.rule", "v.column_name", "v.value", "v.chars"
    )


def row_rule_counts(incoming: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rule, column_name, value, chars, rows`` over all row-local rules,
    one aggregation per table."""
    parts = [
        _exploded(table, df)
        .groupBy("table_name", "rule", "column_name", "value")
        .agg(F.max("chars").alias("chars"), F.count(F.lit(1)).cast("bigint").alias("rows"))
        for table, df in incoming.items()
    ]
    return _union_all(parts)


# ---------------------------------------------------------------- summaries


def check_not_null(incoming: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, null_rows`` for required columns holding nulls."""
    counts = row_rule_counts(incoming).filter(F.col("rule") == "not_null")
    return counts.select("table_name", "column_name", F.col("rows").alias("null_rows"))


def _key_counts(incoming: DataFrame, stored: DataFrame, column: str, incoming_only: bool = False, rows: int | None = None) -> DataFrame:
    """Per non-null value of ``column``: occurrences among incoming and stored rows.

    With ``incoming_only`` only values that an incoming row holds and that occur
    more than once are returned.  Stored rows are joined to the incoming values
    first, so a large stored table is not shuffled whole for a small load (the
    planner may broadcast the incoming values and filter the stored scan in place).
    ``rows`` is about how many rows come in, where that is known already.
    """
    present = F.col("_key").isNotNull()
    new, old = (df.select(F.col(column).alias("_key")).filter(present) for df in (incoming, stored))
    if incoming_only:
        own = dealt_by(new, "_key", incoming.count() if rows is None else rows).groupBy("_key").agg(F.count("*").alias("_in"))
        met = old.join(own, "_key").groupBy("_key").agg(F.max("_in").alias("_in"), F.count("*").alias("_st"))
        both = own.filter("_in > 1").withColumn("_st", F.lit(0).cast("bigint")).unionByName(met)
        return both.groupBy("_key").agg(F.max("_in").alias("_in"), F.sum("_st").alias("_st"))
    tagged = new.select("_key", F.lit(1).alias("_in"), F.lit(0).alias("_st")).unionByName(
        old.select("_key", F.lit(0).alias("_in"), F.lit(1).alias("_st"))
    )
    return dealt_by(tagged, "_key", tagged.count()).groupBy("_key").agg(F.sum("_in").alias("_in"), F.sum("_st").alias("_st"))


def check_unique(
    incoming: dict[str, DataFrame], stored: dict[str, DataFrame], incoming_only: bool = False
) -> DataFrame:
    """Values of unique columns occurring more than once over stored plus incoming rows.

    ``incoming_only`` skips values held by stored rows alone.
    """
    parts = []
    for table, df in incoming.items():
        rows = df.count() if incoming_only else None
        for column in UNIQUE_COLUMNS[table]:
            counts = _key_counts(df, stored[table], column, incoming_only, rows)
            parts.append(
                counts.filter(F.col("_in") + F.col("_st") > 1).select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col("_key").cast("string").alias("value"),
                    (F.col("_in") + F.col("_st")).alias("occurrences"),
                    F.col("_st").alias("stored_occurrences"),
                )
            )
    return _union_all(parts)


def parent_keys(stored: DataFrame, incoming: DataFrame, column: str) -> DataFrame:
    """Non-null keys of a parent table: stored plus incoming rows (repeats kept;
    the checks reduce them to the referenced keys)."""
    return stored.select(column).unionByName(incoming.select(column)).filter(F.col(column).isNotNull())


def check_foreign_key(bookings: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``column_name, missing_id, bookings``: references to keys no parent row holds.

    ``parents`` maps the referencing column to the keys of its parent.
    Bookings are read once and counted per key of each parent first, so a hot
    customer is one row before any join.  Parent keys are then cut down to the referenced ones, which a
    daily load holds few of (the planner may broadcast them), so the parent table
    is filtered where it is read instead of being shuffled whole.
    """
    counts = bookings.groupingSets([[column] for column in parents], *parents).agg(F.count(F.lit(1)).alias("bookings"))
    counts = materialize(counts, "referenced-keys")
    # Every booking is counted once for each parent.
    rows = (counts.agg(F.sum("bookings")).first()[0] or 0) // len(parents)
    parts = []
    for column, keys in parents.items():
        # The counts for other parents have a null here.
        per_key = dealt_by(counts.filter(F.col(column).isNotNull()).select(column, "bookings"), column, rows)
        known = keys.select(column).join(per_key, column, "left_semi")
        missing = per_key.join(known, column, "left_anti")
        parts.append(
            missing.select(
                F.lit(column).alias("column_name"),
                F.col(column).cast("bigint").alias("missing_id"),
                F.col("bookings").cast("bigint"),
            )
        )
    return _union_all(parts)


def check_enum_season(destinations: DataFrame) -> DataFrame:
    """Seasons outside the four labels, with their row counts."""
    counts = row_rule_counts({"destination": destinations}).filter(F.col("rule") == "enum")
    return counts.select(F.col("value").alias("popular_season"), "rows")


def check_length(incoming: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their column allows."""
    limits = F.create_map(
        *[x for t, cols in MAX_CHARS.items() for c, n in cols.items() for x in (F.lit(f"{t}.{c}"), F.lit(n))]
    )
    counts = row_rule_counts(incoming).filter(F.col("rule") == "length")
    return counts.select(
        "table_name",
        "column_name",
        "value",
        F.col("chars").cast("int").alias("chars"),
        limits[F.concat_ws(".", "table_name", "column_name")].cast("int").alias("max_chars"),
        "rows",
    )


def check_numeric_range(incoming: dict[str, DataFrame]) -> DataFrame:
    """Numbers that do not fit the stored types, as text, with their row counts."""
    counts = row_rule_counts(incoming).filter(F.col("rule") == "numeric_range")
    return counts.select("table_name", "column_name", "value", "rows")


def validation_report(
    incoming: dict[str, DataFrame],
    stored: dict[str, DataFrame],
    parents: dict[str, DataFrame],
) -> DataFrame:
    """Every violation of the incoming rows: ``table_name, rule, column_name, value, violations``.

    Empty exactly when the load may proceed.
    """
    s = F.col
    local = row_rule_counts(incoming).select("table_name", "rule", "column_name", "value", s("rows").alias("violations"))
    unique = check_unique(incoming, stored, incoming_only=True).select(
        "table_name", F.lit("unique").alias("rule"), "column_name", "value",
        (s("occurrences") - s("stored_occurrences")).alias("violations"),
    ).filter(s("violations") > 0)
    foreign = check_foreign_key(incoming["booking"], parents).select(
        F.lit("booking").alias("table_name"), F.lit("foreign_key").alias("rule"), "column_name",
        s("missing_id").cast("string").alias("value"), s("bookings").alias("violations"),
    )
    out = _union_all([local, unique, foreign])
    return out.select(*[s(c) for c in VALIDATION_COLUMNS]).withColumn("violations", s("violations").cast("bigint"))


# ---------------------------------------------------------------- per-row rules


def already_loaded(incoming: DataFrame, stored: DataFrame, table: str, rows: int) -> DataFrame:
    """Add ``_loaded``: the row equals, in every stored column, a stored row.  About ``rows`` rows come in."""
    cols = _required(table)
    key = PRIMARY_KEYS[table]
    # Only stored rows whose id an incoming row carries can be equal to one.
    ids = dealt_by(incoming.select(key).filter(F.col(key).isNotNull()), key, rows)
    # Each once, so that the join never multiplies incoming rows.
    same = stored.select(*cols).join(ids, key, "left_semi").distinct().withColumn("_same", F.lit(True))
    return incoming.join(same, cols, "left").withColumn("_loaded", F.col("_same").isNotNull()).drop("_same")


def _repeated_keys(incoming: DataFrame, stored: DataFrame, column: str, rows: int) -> DataFrame:
    """Keys held by more than one incoming row, or by an incoming and a stored row."""
    counts = _key_counts(incoming, stored, column, incoming_only=True, rows=rows)
    return counts.filter((F.col("_in") > 1) | ((F.col("_in") > 0) & (F.col("_st") > 0))).select(
        F.col("_key").alias(column), F.lit(True).alias(f"_dup_{column}")
    )


def annotate(
    table: str,
    incoming: DataFrame,
    stored: DataFrame,
    parents: dict[str, DataFrame] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Incoming rows of ``table`` with ``reasons`` (sorted rule names) and ``_loaded``.

    ``_loaded`` marks rows already stored verbatim (only when ``resume``);
    they neither count as repeats nor get reasons.  ``parents`` maps each
    foreign-key column to the distinct keys it may reference.
    """
    rows = incoming.count()
    # Written once: the checks below and the result all read these rows.
    df = materialize(already_loaded(incoming, stored, table, rows), f"{table}-loaded") if resume else incoming.withColumn("_loaded", F.lit(False))
    checked = df.filter(~F.col("_loaded"))
    rules = []
    # Breaking keys are written down first.  They are usually few enough to be
    # broadcast, and if not, a plain scan lets Spark split the rows of a hot key.
    for column in UNIQUE_COLUMNS[table]:
        df = df.join(materialize(_repeated_keys(checked, stored, column, rows), f"repeated-{column}"), column, "left")
        rules.append(("unique", F.col(f"_dup_{column}").isNotNull()))
    missing = check_foreign_key(checked, parents) if parents else None
    for column in parents or ():
        flag = f"_fk_{column}"
        own = missing.filter(F.col("column_name") == column).select(F.col("missing_id").alias(column), F.lit(True).alias(flag))
        df = df.join(materialize(own, f"missing-{column}"), column, "left")
        rules.append(("foreign_key", F.col(flag).isNotNull()))
    rules += [(name, broken) for broken, name, *_ in _row_rules(table)]
    breaks = {name: _any(broken for n, broken in rules if n == name) for name, _ in rules}
    # Most rows break no rule; only for the others is a list put together.
    listed = F.array_compact(F.array(*[F.when(breaks[name], F.lit(name)) for name in sorted(breaks)]))
    reasons = F.when(~F.col("_loaded") & _any(breaks.values()), listed).otherwise(F.array().cast("array<string>"))
    out = df.withColumn("reasons", reasons)
    return out.drop(*[c for c in out.columns if c.startswith(("_dup_", "_fk_"))])


# ---------------------------------------------------------------- the same, as SQL (DuckDB dialect)


def _cleansed_destinations_sql() -> str:
    from wayfare.operators.cleanse import CLEANSED_DESTINATIONS_SQL

    return CLEANSED_DESTINATIONS_SQL


def _cleansed_customers_sql() -> str:
    from wayfare.operators.cleanse import CLEANSED_CUSTOMERS_SQL

    return CLEANSED_CUSTOMERS_SQL


ENUM_SEASON_VIOLATIONS_SQL = f"""
SELECT popular_season, CAST(count(*) AS BIGINT) AS rows
FROM ({_cleansed_destinations_sql()})
WHERE popular_season NOT IN ({", ".join("'" + s + "'" for s in SEASONS)})
GROUP BY popular_season
"""


def _length_sql() -> str:
    parts = []
    sources = {"customer": _cleansed_customers_sql(), "destination": _cleansed_destinations_sql()}
    for table, limits in MAX_CHARS.items():
        for column, limit in limits.items():
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, "
                f"CAST(length(rtrim({column})) AS INTEGER) AS chars, {limit} AS max_chars, CAST(count(*) AS BIGINT) AS rows "
                f"FROM ({sources[table]}) WHERE length(rtrim({column})) > {limit} GROUP BY {column}"
            )
    return "\nUNION ALL\n".join(parts)


LENGTH_VIOLATIONS_SQL = _length_sql()
