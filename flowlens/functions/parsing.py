"""Strict parsers for string columns. Invalid values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_HEX_QUANTITY_PATTERN = r"^0x0*([0-9a-fA-F]{1,16})\z"
_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, since Spark would count and sort them as ordinary values."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation. A plain cast would also accept ``1d`` or ``0x1p3``."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_hex(text: Column) -> Column:
    """Parse a ``0x`` quantity below 2^63, validating it first because ``conv`` silently stops at an invalid digit."""
    return F.conv(F.regexp_extract(text, _HEX_QUANTITY_PATTERN, 1), 16, 10).try_cast(
        "bigint"
    )


def parse_day(text: Column) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date, ignoring any trailing text."""
    return F.regexp_extract(text, _DATE_PREFIX_PATTERN, 0).try_cast("date")


def to_sql_literal(value: str) -> str:
    """Escape and quote a Python string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, so a payload would be
    reparsed for each predicate. Generators are not inlined, and this one yields exactly one row.
    """
    return F.explode(F.array(expr))
