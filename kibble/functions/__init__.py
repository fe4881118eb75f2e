"""Column expressions: parsing, stable keys, money arithmetic and text helpers.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it runs inside whole-stage code generation with no Python in the loop.
"""

from kibble.functions.keys import natural_key_id
from kibble.functions.money import growth_pct, money_mean, money_sum
from kibble.functions.parse import parse_decimal, parse_integer, parse_us_date
from kibble.functions.text import blank_to_null, fill_unknown, full_name

__all__ = [
    "blank_to_null",
    "fill_unknown",
    "full_name",
    "growth_pct",
    "money_mean",
    "money_sum",
    "natural_key_id",
    "parse_decimal",
    "parse_integer",
    "parse_us_date",
]
