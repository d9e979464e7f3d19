"""Exact order statistics from histograms, without sorting the rows or collecting a group."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEDIAN_AND_P90_DAYS = {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
_BUCKET_BITS = 12


def nth_smallest(df: DataFrame, column: str, n: int) -> int | None:
    """Return an integer column's ``n``-th smallest value (1-based), or ``None`` if it has fewer.

    Each pass counts the rows in at most 4,097 equal-width buckets and keeps the bucket containing
    the target rank, so any 64-bit value is found within six passes.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    agg_exprs = (F.min(column), F.max(column), F.count(column))
    low, high, count = df.agg(*agg_exprs).first()
    if count < n:
        return None
    while low < high:
        shift = max((high - low).bit_length() - _BUCKET_BITS, 0)
        in_range = df.filter(F.col(column).between(low, high))
        buckets = (
            in_range.groupBy(F.shiftright(column, shift)).agg(*agg_exprs).collect()
        )
        for _, low, high, count in sorted(buckets):
            if n <= count:
                break
            n -= count
    return low


def summarise_days(
    df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, Fraction],
    *agg_exprs: Column,
) -> DataFrame:
    """Compute exact quantiles of the ``days`` column per group, plus any ``agg_exprs``.

    Quantile q is the value at rank ceiling(q * n) among the n non-null, non-negative durations.
    Rows are first reduced to a histogram, whose size is bounded by the date range. ``agg_exprs``
    are evaluated on that histogram, where column ``n`` holds the row count for each ``days`` value.
    """
    histogram = df.groupBy(*group_cols, "days").agg(F.count("*").alias("n"))
    window = Window.partitionBy(*group_cols).orderBy("days")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    valid_count = F.sum(F.when(F.col("days") >= 0, F.col("n")))
    cumulative = histogram.withColumns(
        {
            "_reached": valid_count.over(window),
            "_measured": valid_count.over(full_window),
        }
    )
    quantile_exprs = (
        F.expr(
            f"min(days) FILTER (WHERE _reached * {q.denominator} >= _measured * {q.numerator})"
        )
        for q in quantiles.values()
    )
    return cumulative.groupBy(*group_cols).agg(
        *agg_exprs, *map(Column.alias, quantile_exprs, quantiles)
    )
