"""Ratio, rounding and scaling expressions that are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trend ratio reported for a location with cases this year but none the previous year.
ZERO_BASELINE_TREND = 2.0


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient as a 64-bit integer."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the ratio of two counts, rounded half to even, or null if ``denominator`` is 0.

    Rounding uses integer arithmetic because a double cannot distinguish a tie from a near tie.
    """
    scale = 10**digits
    denominator = F.when(denominator != 0, denominator)
    scaled = numerator.cast("long") * scale
    quotient = integer_divide(scaled, denominator)
    should_round_up = (scaled % denominator) * 2 + quotient % 2 > denominator
    return (quotient + should_round_up.cast("long")) / scale


def percentage(part: Column, total: Column, digits: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even."""
    return rounded_ratio(part.cast("long") * 100, total, digits)


def trend_ratio(current: Column, previous: Column, digits: int | None = None) -> Column:
    """Return the year-over-year case ratio.

    If the previous year had no cases, return 2.0 when the current year has any and 0.0 otherwise.
    """
    skip_rounding = digits is None
    ratio = (
        F.try_divide(current, previous)
        if skip_rounding
        else rounded_ratio(current, previous, digits)
    )
    zero_baseline_ratio = F.when(current > 0, ZERO_BASELINE_TREND).otherwise(0.0)
    return F.when(previous == 0, zero_baseline_ratio).otherwise(ratio)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale ``value`` so that ``low`` maps to 0 and ``high`` to 1. Return 0 if they are equal."""
    return F.when(high > low, (value - low) / (high - low)).otherwise(0.0)


def round_float_noise(value: Column) -> Column:
    """Round to nine decimal places to remove floating-point noise, and normalize negative zero."""
    return F.rint(value * 1e9) / 1e9 + 0.0


def deterministic_sum(value: Column) -> Column:
    """Sum a small group of doubles in ascending order, so that reruns are bitwise identical."""
    return F.aggregate(
        F.sort_array(F.collect_list(value)), F.lit(0.0), lambda acc, x: acc + x
    )
