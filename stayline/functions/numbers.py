"""Strict number parsing, rounding and integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, rint, when

# A plain cast also accepts "95d", "inf" and tab-padded text, so validate the format first.
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def finite(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), value)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a 32-bit integer, or null if invalid. Allows a sign and outer spaces."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal as a finite double, or null if invalid. Also allows an exponent."""
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def round_to_cents(value: Column) -> Column:
    """Round half to even at two decimals in double arithmetic: 0.545 gives 0.55, as in NumPy."""
    return rint(value * 100) / 100


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded to two decimals, with halves rounded away from zero."""
    return F.round(numerator * 100.0 / denominator, 2)


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
