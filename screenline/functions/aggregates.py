"""Aggregates over encounters. They combine map-side, so they are safe for large groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VISIT_ORDER = ("encounter_datetime", "encounter_id")


def earliest_visit(*columns: Column | str, where: Column | None = None) -> Column:
    """Return the earliest encounter matching ``where`` as a struct of time, id and ``columns``."""
    return F.min(_visit_struct(columns, where))


def latest(*columns: Column | str, where: Column | None = None) -> Column:
    """Return the latest encounter matching ``where`` as a struct of time, id and ``columns``."""
    return F.max(_visit_struct(columns, where))


def sum_or_zero(column: Column | str, where: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``where``, returning 0 instead of null."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )


def _visit_struct(columns: tuple[Column | str, ...], where: Column | None) -> Column:
    visit = F.struct(*VISIT_ORDER, *columns)
    return visit if where is None else F.when(where, visit)
