"""Text cleaning and typing of raw values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values the source tool reads as missing: the empty field and the
# usual spellings of "not available" and "not a number".  Matching is exact,
# case-sensitive and untrimmed.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER = r"^[+-]?[0-9]+\z"
_WHOLE_NUMBER = r"^([+-]?[0-9]+)(\.0*)?\z"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?\z"
_LONGEST = "decimal(38,6)"


def _largest(sign: str = "") -> Column:
    return F.lit(f"{sign}{'9' * 32}.999999").cast(_LONGEST)


def null_tokens_to_null(c: Column) -> Column:
    """Null where the text equals one of ``NULL_TOKENS``, else the text unchanged."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def capitalize_first(c: Column) -> Column:
    """First character upper case, every other character lower case.

    Only the first character of the whole value is raised (not of each word)
    and nothing is trimmed.  Where one character has two as its upper case, the
    second is lower case too (``ß`` gives ``Ss``), so applying this twice changes
    nothing.  Null stays null.
    """
    first = F.upper(c.substr(F.lit(1), F.lit(1)))
    rest = F.concat(first.substr(F.lit(2), F.length(first)), c.substr(F.lit(2), F.length(c)))
    return F.concat(first.substr(F.lit(1), F.lit(1)), F.lower(rest))


def integer_text(c: Column) -> Column:
    """BIGINT from integer text such as ``'42'``; any other text gives null."""
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def whole_number_text(c: Column) -> Column:
    """BIGINT from integer text or numeric text with a zero fraction (``'123.0'``)."""
    return F.when(c.rlike(_WHOLE_NUMBER), F.regexp_extract(c, _WHOLE_NUMBER, 1).try_cast("bigint"))


def exact_decimal(c: Column) -> Column:
    """DECIMAL(38,6) from numeric text; text that is no number gives null.

    A number with more digits than that holds becomes the largest one of its
    sign, so that it still counts as present and as too large.
    """
    beyond = F.when(c.rlike(_NUMBER), F.when(c.startswith("-"), _largest("-")).otherwise(_largest()))
    return F.coalesce(c.try_cast(_LONGEST), beyond)


def exact_product(a: Column, b: Column) -> Column:
    """The product of two decimals as DECIMAL(38,6), or the largest number of its sign if it has more digits."""
    beyond = F.when((a < 0) == (b < 0), _largest()).when(a.isNotNull() & b.isNotNull(), _largest("-"))
    return F.coalesce(F.try_multiply(a, b).cast(_LONGEST), beyond)


def null_token_sql(column: str) -> str:
    """SQL text of :func:`null_tokens_to_null` for ``column``."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {column} IN ({tokens}) THEN NULL ELSE {column} END"
