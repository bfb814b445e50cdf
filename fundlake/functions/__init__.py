"""Column-level building blocks shared by all operators."""

from fundlake.functions.keys import UNKNOWN_KEY, UNKNOWN_NAME, surrogate_key
from fundlake.functions.money import ratio, to_cents
from fundlake.functions.parse import parse_day_first_date, parse_plain_decimal
from fundlake.functions.text import entity_name, is_blank, trim_spaces

__all__ = [
    "UNKNOWN_KEY",
    "UNKNOWN_NAME",
    "entity_name",
    "is_blank",
    "parse_day_first_date",
    "parse_plain_decimal",
    "ratio",
    "surrogate_key",
    "to_cents",
    "trim_spaces",
]
