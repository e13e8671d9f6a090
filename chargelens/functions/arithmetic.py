"""Ratios, exact rounding and aggregates shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null on division by zero."""
    return ratio(part * 100, total)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers in decimal arithmetic, rounding ties away from zero."""
    quotient = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(quotient, scale).cast("double")


def round_half_even(value: Column, scale: int) -> Column:
    """Apply banker's rounding, pre-rounding so floating-point error cannot affect exact ties."""
    return F.bround(F.round(value, 9), scale)


def to_hundredths(price: Column) -> Column:
    """Convert a price to integer hundredths so that sums and comparisons are exact."""
    return F.rint(price.cast("double") * 100).try_cast("long")


def mean_price(price: Column) -> Column:
    """Aggregate prices to an unrounded mean. Spark's decimal mean keeps only six decimal places."""
    return F.avg(price.cast("double"))


def rounded_mean_price(price: Column, scale: int) -> Column:
    """Aggregate two-decimal prices to their exact mean, rounding ties away from zero."""
    return rounded_ratio(F.sum(to_hundredths(price)), F.count(price) * 100, scale)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def histogram_quantile(
    value: Column, num_below: Column, total: Column, quantile: float
) -> Column:
    """Aggregate a frequency table to its exact, linearly interpolated quantile.

    The table has one row per distinct ``value``. ``num_below`` is the number of smaller
    observations and ``total`` is the overall observation count.
    """
    rank = (total - 1) * quantile
    low = F.max(F.when(num_below <= F.floor(rank), value))
    high = F.max(F.when(num_below <= F.ceil(rank), value))
    return F.when(low == high, low).otherwise(low + (high - low) * F.max(rank % 1))
