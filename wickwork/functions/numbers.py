"""Numeric parsing, validation and arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts '1d', 'nan', hex and tabs. A string limited to these characters casts only if it is an
# ASCII decimal with an optional sign, exponent and surrounding spaces.
DECIMAL_CHARS_PATTERN = r"\A[0123456789.eE +-]*\z"


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN gives false, as Spark sorts it above infinity; null gives null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    number = F.when(text.rlike(DECIMAL_CHARS_PATTERN), text).try_cast("double")
    # x % inf is x if finite and NaN otherwise. Unlike a conditional check, this parses the string only once.
    return F.nanvl(number % float("inf"), F.lit(None))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Unlike ``/``, this stays exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_to_multiple(value: Column, multiple: Column | int) -> Column:
    """Round a value down to the nearest multiple, towards negative infinity."""
    return value - F.pmod(value, F.lit(multiple))
