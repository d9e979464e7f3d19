"""As-of join: match each row to the nearest earlier or later row of another table."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.operators.sequences import Sequences


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    on: str,
    direction: Literal["backward", "forward"],
    ties: Sequence[str],
    within: timedelta | None = None,
    strict: bool = False,
    left_id: str = "encounter_id",
) -> DataFrame:
    """Add a ``match`` struct to each left row, holding the nearest right row or null.

    Rows match when their ``by`` columns are equal and the right ``on`` value lies in the given
    direction, at most ``within`` away. ``strict`` excludes exact matches. Ties are ordered by the
    ``ties`` columns: a backward join takes the last, a forward join the first. Nulls never match.

    Both sides are unioned and sorted per key rather than joined pairwise, so the cost is a sort
    even for a key with millions of rows on each side. Splitting a skewed key reads the inputs up
    to three times, so materialize them first if they are expensive to compute.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(f"unknown direction {direction!r}")
    backward = direction == "backward"
    key, *subkeys = by
    left_sort_order = int(backward != strict)
    tagged_right = right.dropna(subset=[*by, on]).select(
        *by,
        on,
        F.lit(1 - left_sort_order).alias("_turn"),
        F.struct(*ties).alias("_tie"),
        F.struct(*right.columns).alias("match"),
    )
    tagged_left = left.withColumn("_turn", F.lit(left_sort_order))
    combined = tagged_left.unionByName(tagged_right, allowMissingColumns=True)

    sequences = Sequences.of(combined, key, [*subkeys, on, "_turn", "_tie", left_id])
    nearest = {"match": F.col("match")}
    matched = (
        sequences.annotate(before=nearest)
        if backward
        else sequences.annotate(after=nearest)
    )

    is_valid_match = F.col(on).isNotNull()
    for subkey in subkeys:
        is_valid_match &= F.col(f"match.{subkey}") == F.col(subkey)
    if within is not None:
        is_valid_match &= F.abs(F.col(f"match.{on}") - F.col(on)) <= F.lit(within)
    return matched.rows.filter(F.col("_turn") == left_sort_order).select(
        *left.columns, F.when(is_valid_match, F.col("match")).alias("match")
    )
