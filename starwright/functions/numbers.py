"""Numeric parsing and safe narrowing casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions import ColumnOrName, as_column
from starwright.functions.text import is_full_match

DECIMAL_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"

_INFINITY = float("inf")


def parse_digits(text: ColumnOrName) -> Column:
    """Parse 1 to 18 digits as a bigint; other input, including signs or whitespace, gives null."""
    return F.when(is_full_match(text, r"\d{1,18}"), as_column(text).try_cast("bigint"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a finite double.

    A plain cast would also accept `NaN`, `Infinity`, `12f` and hexadecimal floats.
    """
    number = as_column(text).try_cast("double")
    is_well_formed = is_full_match(text, rf"\s*{DECIMAL_NUMBER}(?:[eE][+-]?\d+)?\s*")
    return F.when(is_well_formed & is_finite(number), number)


def is_finite(number: ColumnOrName) -> Column:
    """Return whether a number is neither NaN nor infinite."""
    return F.abs(number) < _INFINITY


def is_whole(number: ColumnOrName) -> Column:
    """Return whether a double is finite and has no fractional part."""
    return is_finite(number) & (F.rint(number) == as_column(number))


def truncate_to_integer(number: ColumnOrName, data_type: str = "int") -> Column:
    """Truncate a double to an integer; return null if it is NaN or overflows `data_type`."""
    value = as_column(number)
    # The cast alone would clamp exactly 2**63 to the maximum bigint.
    return F.when(value < 2.0**63, value.try_cast(data_type))


def round_half_up(number: ColumnOrName) -> Column:
    """Round a double to the nearest whole number, with ties rounded away from zero.

    Equivalent to Spark's `round`, but avoids allocating a BigDecimal per row.
    """
    value = as_column(number)
    rounded_half_even = F.rint(value)
    is_tie = F.abs(value - rounded_half_even) == 0.5
    return F.when(is_tie, value + F.signum(value) * 0.5).otherwise(rounded_half_even)
