"""Parse numbers, dates and flags from strings. Invalid input yields null instead of raising."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from chargelens.functions.binding import bind_once

_DIGITS = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"^ *+{_DIGITS} *+\z"
_NUMBER = rf"^ *+{_DIGITS}(?:[eE][+-]?[0-9]++)? *+\z"

# Anything smaller rounds to zero in every decimal type.
_ZERO_THRESHOLD = 1e-39


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite number as a double, allowing a sign, an exponent and surrounding spaces."""
    value = _as_double(text)
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a string directly as a decimal, rounding ties away from zero; null on overflow.

    Casting via double would turn ``1.00499999999999999999`` into a tie and round it up. The
    double only filters out extreme exponents, whose expansion into digits could exhaust memory.
    """
    abs_val = F.abs(_as_double(text))
    limit = 10.0 ** (data_type.precision - data_type.scale)
    return (
        F.when(abs_val < _ZERO_THRESHOLD, "0")
        .when(abs_val <= limit, text)
        .try_cast(data_type)
    )


def parse_integer(
    text: Column, data_type: DataType, allow_exponent: bool = True
) -> Column:
    """Parse an integer that fits ``data_type``, accepting ``12`` and ``12.0`` but not ``12.5``."""

    def cast_if_exact(rounded: Column) -> Column:
        # Rounding is lossless if and only if the significant digits are unchanged.
        is_exact = _significant_digits(text) == _significant_digits(
            rounded.cast("string")
        )
        return F.when(is_exact, rounded.try_cast(data_type))

    is_digits_only = text.rlike(r"^[0-9]++\z")
    is_number = text.rlike(_NUMBER if allow_exponent else _PLAIN_NUMBER)
    return F.when(is_digits_only, text.try_cast(data_type)).when(
        is_number, bind_once(parse_decimal(text, DecimalType(19, 0)), cast_if_exact)
    )


def _as_double(text: Column) -> Column:
    # A failed cast throws inside the JVM, which is much more expensive than validating first.
    return F.when(text.rlike(_NUMBER), text).try_cast("double")


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"[eE].*|[^0-9]", ""), F.lit("0"))


def whole_count(value: Column) -> Column:
    """Cast a floating-point count to int; return null for fractions, NaN and 32-bit overflow."""
    in_range = value.between(-(2**31), 2**31 - 1)
    return F.when(in_range & (value == F.rint(value)), value.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a leading ``YYYY-MM-DD`` if it is a valid date, ignoring any time or time zone."""
    return F.regexp_substr(
        text, F.lit(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    ).try_cast("date")


def parse_flag(text: Column) -> Column:
    """Return true for ``true`` (case-insensitive) and false for anything else, including null."""
    return F.coalesce(text.rlike(r"(?i)^true\z"), F.lit(False))
