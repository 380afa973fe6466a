"""Column expressions for epidemiological weeks and calendar months.

Year and week are labels assigned by the reporting office. They are not ISO weeks, so any year
may have a week 53. A month is keyed as ``100 * year + month``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitide.functions.numeric import round_float_noise, integer_divide

WEEKS_PER_YEAR = 52
MAX_WEEK_NUMBER = 53
MONTHS_PER_YEAR = 12


def period_key(year: Column, week: Column) -> Column:
    """Build the time dimension key, such as ``2024-W07``."""
    return F.concat(
        year.cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0")
    )


def week_ordinal(year: Column, week: Column) -> Column:
    """Return an integer sort key for a week.

    Years without a week 53 leave a gap, so the key cannot measure the distance between weeks.
    """
    return year * MAX_WEEK_NUMBER + week


def period_key_from_ordinal(ordinal: Column) -> Column:
    """Convert a :func:`week_ordinal` to a period key."""
    return period_key(
        integer_divide(ordinal - 1, MAX_WEEK_NUMBER),
        (ordinal - 1) % MAX_WEEK_NUMBER + 1,
    )


def week_start(year: Column, week: Column) -> Column:
    """Return the start date of a week: 1 January plus seven days for each preceding week."""
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), (week - 1) * 7)


def week_to_month(year: Column, week: Column) -> Column:
    """Return the key of the month in which a week starts. The whole week is assigned to it."""
    return month_key(year, F.month(week_start(year, week)))


def month_key(year: Column, month: Column) -> Column:
    """Build a month key, such as 202407."""
    return year * 100 + month


def year_from_month_key(year_month: Column) -> Column:
    """Extract the year from a month key."""
    return integer_divide(year_month, 100).cast("int")


def month_from_month_key(year_month: Column) -> Column:
    """Extract the calendar month from a month key."""
    return year_month % 100


def month_ordinal(year_month: Column) -> Column:
    """Return the months since the start of year 0, so that consecutive months differ by one."""
    return (
        year_from_month_key(year_month) * MONTHS_PER_YEAR
        + month_from_month_key(year_month)
        - 1
    )


def month_key_from_ordinal(ordinal: Column) -> Column:
    """Convert a :func:`month_ordinal` to a month key."""
    year = integer_divide(ordinal, MONTHS_PER_YEAR)
    return month_key(year, ordinal % MONTHS_PER_YEAR + 1).cast("int")


def cyclical_features(position: Column, period: int, unit: str) -> dict[str, Column]:
    """Encode a position as ``sin_<unit>`` and ``cos_<unit>``, so that the cycle wraps around."""
    angle = position * (2 * math.pi / period)
    return {
        f"sin_{unit}": round_float_noise(F.sin(angle)),
        f"cos_{unit}": round_float_noise(F.cos(angle)),
    }
