"""Column expressions for parsing numbers from strings."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept 'NaN', '1d', hexadecimal floats and tabs as padding.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"


def _to_finite_double(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(F.abs(value) <= sys.float_info.max, value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number in ASCII digits as a double, or return null if invalid."""
    return F.when(text.rlike(NUMBER_PATTERN), _to_finite_double(text))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, or return null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def extract_price_digits(text: Column) -> Column:
    """Strip everything except ASCII digits and dots from a price string."""
    return F.regexp_replace(text, "[^0-9.]", "")


def parse_price(text: Column) -> Column:
    """Parse the amount from a price such as 'EGP 1,250.50', or return null if it has no digits or multiple dots."""
    return _to_finite_double(extract_price_digits(text))
