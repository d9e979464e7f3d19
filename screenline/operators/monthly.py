"""Compute monthly totals from month spans without exploding to one row per person and month."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenline.functions.aggregates import sum_or_zero
from screenline.functions.calendar import whole_months_between


@dataclass(frozen=True)
class Span:
    """An amount that applies to the months ``[start, end)``; open-ended if there is no ``end``."""

    amount: Column
    start: Column
    end: Column | None = None


def sum_spans_by_month(
    df: DataFrame, key: str, spans: Mapping[str, Span], last_month: date
) -> DataFrame:
    """Sum each span per key and ``month_start``, from the key's first span through ``last_month``.

    Each span becomes a positive delta at its start and a negative one at its end. The deltas are
    pre-aggregated before the shuffle, and a cumulative sum per key gives the monthly totals.
    """
    deltas = []
    for name, span in spans.items():
        boundaries = [(span.start, span.amount)]
        if span.end is not None:
            boundaries.append((span.end, -span.amount))
        deltas += [
            F.struct(
                F.lit(name).alias("level"),
                month.alias("month"),
                delta.cast("long").alias("step"),
            )
            for month, delta in boundaries
        ]
    net_deltas = (
        df.select(key, F.inline(F.array(*deltas)))
        .filter(F.col("month") <= last_month)
        .groupBy(key, "month")
        .agg(
            *(sum_or_zero("step", F.col("level") == name).alias(name) for name in spans)
        )
    )
    window = Window.partitionBy(key).orderBy("month")
    next_delta_month = F.coalesce(
        F.lead("month").over(window), F.add_months(F.lit(last_month), 1)
    )
    totals = net_deltas.withColumns(
        {"next_step": next_delta_month}
        | {name: F.sum(name).over(window) for name in spans}
    )
    offsets = F.explode(
        F.sequence(F.lit(0), whole_months_between("month", "next_step") - 1)
    )
    return totals.withColumn("offset", offsets).select(
        key, F.add_months("month", "offset").alias("month_start"), *spans
    )
