"""Column expressions: pure ``Column -> Column`` functions, all JVM-side."""

from wayfare.functions.dates import date_status, parse_free_date
from wayfare.functions.text import (
    NULL_TOKENS,
    capitalize_first,
    exact_decimal,
    integer_text,
    null_tokens_to_null,
    whole_number_text,
)
from wayfare.functions.money import money_text, round_cents
from wayfare.functions.keys import batch_object_key, utc_date

__all__ = [
    "NULL_TOKENS",
    "batch_object_key",
    "capitalize_first",
    "date_status",
    "exact_decimal",
    "integer_text",
    "money_text",
    "null_tokens_to_null",
    "parse_free_date",
    "round_cents",
    "utc_date",
    "whole_number_text",
]
