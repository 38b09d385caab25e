"""Ratios of counts for the reports, returning either null or 0 on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide an integer by a count, rounding half away from zero to ``decimals`` places.

    Returns null if the denominator is 0. Integer arithmetic avoids floating-point errors on ties.
    """
    scale = 10**decimals
    doubled_denominator = when(denominator != 0, 2 * denominator)
    scaled_ratio = call_function(
        "div", 2 * scale * F.abs(numerator) + denominator, doubled_denominator
    )
    return when(numerator < 0, -scaled_ratio).otherwise(scaled_ratio) / scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 if either input is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
