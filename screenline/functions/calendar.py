"""Date arithmetic on timezone-naive values, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return F.lit(moment and moment.isoformat(sep=" ")).cast("timestamp_ntz")


def whole_months_between(start: Column | str, end: Column | str) -> Column:
    """Count months between two dates, truncated toward zero and negative if ``end`` is earlier.

    A month is complete once the earlier date's day of month is reached. Unlike ``months_between``,
    this returns 11 rather than 12 from 29 February to the next 28 February.
    """

    def to_ordinal(day: Column | str) -> Column:
        return (F.year(day) * 12 + F.month(day)) * 32 + F.dayofmonth(day)

    return ((to_ordinal(end) - to_ordinal(start)) / 32).cast("int")


def age_on(day: Column | str, birthdate: str = "birthdate") -> Column:
    """Return the age in completed years on ``day``; null if the birthdate is missing or later."""
    return F.when(
        F.datediff(day, birthdate) >= 0,
        (whole_months_between(birthdate, day) / 12).cast("int"),
    )


def report_age(as_of: date, birthdate: str = "birthdate") -> Column:
    """Return the report table's age: completed years on ``as_of``, or rounded years if under one.

    A six-month-old is therefore 1, and a mistyped future birthdate can give a negative age.
    """
    years = whole_months_between(birthdate, F.lit(as_of)) / 12
    return F.when(years >= 1, years).otherwise(F.round(years)).cast("int")
