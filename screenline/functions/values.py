"""Type casts for observation values. Invalid input becomes null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
TIMESTAMP_PATTERN = (
    r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
LEADING_DIGITS = r"\A[0-9]+"


def as_number(text: Column | str, sql_type: str) -> Column:
    """Parse a decimal number, rounding half away from zero; null if malformed or out of range."""
    return (
        _extract_match(text, NUMBER_PATTERN)
        .try_cast("decimal(38,0)")
        .try_cast(sql_type)
    )


def as_unsigned(text: Column | str, sql_type: str = "bigint") -> Column:
    """Parse the leading digits as a number, so ``40 copies`` is 40 and ``1,200`` is 1."""
    return _extract_match(text, LEADING_DIGITS).try_cast("bigint").try_cast(sql_type)


def as_time(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd[ HH:mm:ss]`` from year 1000 onward as ``timestamp_ntz``."""
    return _extract_match(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def as_date(text: Column | str) -> Column:
    """Parse the text with :func:`as_time` and return the date part."""
    return as_time(text).cast("date")


def as_type(text: Column, sql_type: str) -> Column:
    """Cast a value to the declared type of its target column."""
    if sql_type == "string":
        return text
    if sql_type == "timestamp_ntz":
        return as_time(text)
    return as_number(text, sql_type)


def _extract_match(text: Column | str, pattern: str) -> Column:
    # Spark's casts are lenient: they trim whitespace and accept "2021-03" or "1e3". A failed match
    # returns an empty string, which casts to null, and ``text`` is evaluated only once.
    return F.regexp_extract(text, pattern, 0)
