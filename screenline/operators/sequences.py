"""Ordered window functions that tolerate skewed keys.

``Window.partitionBy(key)`` sorts each key in a single task. Here a skewed key is range-partitioned
into slices, the window runs per slice, and one summary row per slice carries in values from the
others. Non-skewed keys have a single slice, so for them this is a regular window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from screenline.operators.skew import SLICE_COLUMN, Slicing, fits_broadcast


@dataclass(frozen=True)
class Sequences:
    """A DataFrame viewed as one ordered sequence per key. Chained steps share a single shuffle."""

    sliced: DataFrame
    slicing: Slicing

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> "Sequences":
        """Build sequences sorted ascending by ``order``, which must be unique within each key."""
        slicing = Slicing.sample(df, key, order)
        return cls(df.withColumn(SLICE_COLUMN, slicing.slice_number()), slicing)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal slice column."""
        return self.sliced.drop(SLICE_COLUMN)

    def join(self, lookup: DataFrame, how: str = "inner") -> "Sequences":
        """Join a lookup table with one row per key, without reshuffling the sequences."""
        key = self.slicing.key
        if fits_broadcast(lookup):
            joined = self.sliced.join(F.broadcast(lookup), key, how)
        else:
            joined = self.sliced.join(
                self.slicing.replicate(lookup), [key, SLICE_COLUMN], how
            )
        return Sequences(joined, self.slicing)

    def annotate(
        self,
        *,
        before: Mapping[str, Column] | None = None,
        after: Mapping[str, Column] | None = None,
        running: Mapping[str, Column] | None = None,
    ) -> "Sequences":
        """Add lag, lead and cumulative sum columns over each sequence.

        ``before`` and ``after`` take the nearest non-null value strictly before or after the
        current row. Wrap a value in a struct to avoid skipping nulls. ``running`` sums an
        expression, which must not be null, up to and including the current row.
        """
        before, after, running = before or {}, after or {}, running or {}
        key, order = self.slicing.key, self.slicing.order
        df = self.sliced.withColumns({**before, **after, **running})
        if self.slicing.heavy_keys:
            df = _force_exchange_reuse(df.repartition(key, SLICE_COLUMN))
        slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order)
        annotated = df.withColumns(
            _build_window_columns(
                slice_window, before, after, running, Window.currentRow
            )
        )
        if not self.slicing.heavy_keys:
            return Sequences(annotated, self.slicing)

        def sort_key_if_not_null(name: str) -> Column:
            return F.when(F.col(name).isNotNull(), F.struct(*order))

        summaries = (
            df.filter(self.slicing.is_heavy())
            .groupBy(key, SLICE_COLUMN)
            .agg(
                *(
                    F.max_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in before
                ),
                *(
                    F.min_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in after
                ),
                *(F.sum(name).alias(name) for name in running),
            )
        )
        key_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
        carryover = summaries.withColumns(
            _build_window_columns(key_window, before, after, running, -1)
        ).select(
            key, SLICE_COLUMN, F.struct(*before, *after, *running).alias("_carried")
        )
        # Safe to broadcast: one row per slice of a skewed key, always fewer than 2 * MAX_CUTS.
        merged = annotated.join(
            F.broadcast(carryover), [key, SLICE_COLUMN], "left"
        ).withColumns(
            {name: F.coalesce(name, f"_carried.{name}") for name in (*before, *after)}
            | {
                name: F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0))
                for name in running
            }
        )
        return Sequences(merged.drop("_carried"), self.slicing)


def _force_exchange_reuse(shuffled: DataFrame) -> DataFrame:
    """Make all consumers reuse one shuffle exchange, so its upstream plan is computed once.

    Spark reuses only identical exchanges, and predicate pushdown and column pruning would make this
    one differ per consumer. An observed metric over all rows and columns blocks both.
    """
    barrier_metric = F.expr(f"count({', '.join(shuffled.columns)})")
    return shuffled.observe(f"complete_rows_{uuid4().hex}", barrier_metric)


def _build_window_columns(
    window: WindowSpec,
    before: Mapping,
    after: Mapping,
    running: Mapping,
    frame_end: int,
) -> dict[str, Column]:
    # LEAD with IGNORE NULLS runs in linear time, whereas an UNBOUNDED FOLLOWING frame is
    # re-evaluated for every row.
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return (
        {name: F.expr(f"lag({name}) IGNORE NULLS").over(window) for name in before}
        | {name: F.expr(f"lead({name}) IGNORE NULLS").over(window) for name in after}
        | {name: F.sum(name).over(cumulative_window) for name in running}
    )
