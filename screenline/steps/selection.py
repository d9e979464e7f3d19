"""Steps that select the persons to rebuild in a refresh."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.catalog import CURRENT, Profile
from screenline.functions.calendar import wall_clock
from screenline.operators.cohorts import (
    select_cohort,
    limit_cohort,
    exclude_persons,
    drop_test_patients,
)
from screenline.plans import warehouse
from screenline.plans.build import Build
from screenline.plans.sync import read_feed_since
from screenline.sources import Input, Sources, open_sources


def source_watermark(spark: SparkSession, data: Input) -> DataFrame:
    """Return the watermark that a sync started now would log."""
    encounters = open_sources(spark, data)["flat_obs"]
    return encounters.agg(F.max("max_date_created").alias("source_watermark"))


def last_watermark(
    spark: SparkSession,
    data: Input,
    *,
    output_dir: str | None = None,
    profile: Profile = CURRENT,
) -> DataFrame:
    """Return a report table's last logged watermark and the count of encounters entered by then."""
    sources = open_sources(spark, data)
    watermark = wall_clock(_read_last_watermark(sources, output_dir, profile))
    covered = F.count_if(F.col("max_date_created") <= watermark)
    return sources["flat_obs"].agg(
        watermark.alias("last_watermark"), covered.alias("rows_covered")
    )


def changed_keys(
    spark: SparkSession,
    data: Input,
    *,
    feed: str = "by_obs",
    output_dir: str | None = None,
    profile: Profile = CURRENT,
) -> DataFrame:
    """Return the persons with changes in the given feed since a report table's last watermark."""
    sources = open_sources(spark, data)
    watermark = _read_last_watermark(sources, output_dir, profile)
    return select_cohort(read_feed_since(sources, feed, watermark))


def exclude_test_patients(
    spark: SparkSession, data: Input, *, output_dir: str | None = None
) -> DataFrame:
    """Return the persons in the build queue, excluding test patients."""
    sources = open_sources(spark, data)
    return drop_test_patients(
        _get_queued_persons(sources, output_dir), sources["person_attribute"]
    )


def take_cohort(
    spark: SparkSession, data: Input, *, output_dir: str | None = None, slices: int = 4
) -> DataFrame:
    """Return the first of ``slices`` equal batches of persons from the build queue."""
    return _take_first_slice(
        _get_queued_persons(open_sources(spark, data), output_dir), slices
    )


def remaining_backlog(
    spark: SparkSession, data: Input, *, output_dir: str | None = None, slices: int = 4
) -> DataFrame:
    """Return the persons still queued after the first of ``slices`` equal batches."""
    queued_persons = _get_queued_persons(open_sources(spark, data), output_dir)
    return exclude_persons(queued_persons, _take_first_slice(queued_persons, slices))


def _get_queued_persons(sources: Sources, output_dir: str | None) -> DataFrame:
    return Build(sources, warehouse.Warehouse.at(sources.spark, output_dir)).waiting()


def _read_last_watermark(
    sources: Sources, output_dir: str | None, profile: Profile
) -> datetime | None:
    log = warehouse.Warehouse.at(sources.spark, output_dir).logged_runs(sources)
    return warehouse.last_watermark(log, profile)


def _take_first_slice(queued_persons: DataFrame, slices: int) -> DataFrame:
    batch, _ = limit_cohort(
        queued_persons, math.ceil(queued_persons.count() / slices) or None
    )
    return batch
