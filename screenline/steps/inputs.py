"""Steps that turn the source tables into timeline input rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.operators import timeline
from screenline.operators.cohorts import select_cohort, rows_of
from screenline.operators.encounters import (
    HEADER_COLUMNS,
    read_encounters,
    with_location_uuid,
)
from screenline.operators.skew import lookup_join
from screenline.operators.timeline import PROGRAMME_CLASSES, EncounterClasses
from screenline.sources import Input, open_sources

LOOKUP_TABLES = ("person", "locations", "person_attribute", "flat_orders", "encounter")
EVENT_COLUMNS = (*HEADER_COLUMNS, "visit_id", "is_clinical", "sort_index")


def scan_encounters(spark: SparkSession, data: Input) -> DataFrame:
    """Return all encounters with their header columns and both packed strings."""
    return open_sources(spark, data)["flat_obs"].drop("max_date_created")


def scan_labs(spark: SparkSession, data: Input) -> DataFrame:
    """Return all lab results as timeline events."""
    return timeline.to_lab_events(open_sources(spark, data)["flat_lab_obs"]).select(
        *EVENT_COLUMNS
    )


def scan_lookups(spark: SparkSession, data: Input) -> DataFrame:
    """Count the rows and distinct join keys in each lookup table."""
    sources = open_sources(spark, data)
    table_counts = (
        sources[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("total_rows"),
            F.count_distinct(sources[name].columns[0]).alias("distinct_keys"),
        )
        for name in LOOKUP_TABLES
    )
    return reduce(DataFrame.union, table_counts)


def filter_encounter_types(spark: SparkSession, data: Input) -> DataFrame:
    """Return the header columns of encounters on the programme's three forms."""
    return read_encounters(open_sources(spark, data)).select(*HEADER_COLUMNS)


def flag_clinical(
    spark: SparkSession, data: Input, *, classes: EncounterClasses = PROGRAMME_CLASSES
) -> DataFrame:
    """Flag whether each encounter counts as a clinical visit."""
    encounters = open_sources(spark, data)["flat_obs"]
    return encounters.select("encounter_id", "encounter_type", classes.is_clinical())


def rank_encounter_class(
    spark: SparkSession, data: Input, *, classes: EncounterClasses = PROGRAMME_CLASSES
) -> DataFrame:
    """Return each encounter with the sort index that orders it within its day."""
    encounters = open_sources(spark, data)["flat_obs"]
    return encounters.select("encounter_id", "encounter_type", classes.sort_index())


def union_timeline(spark: SparkSession, data: Input) -> DataFrame:
    """Return the union of clinical encounters and lab results, before cohort filtering."""
    return timeline.build_timeline_events(open_sources(spark, data)).select(
        *EVENT_COLUMNS
    )


def restrict_to_cohort(spark: SparkSession, data: Input) -> DataFrame:
    """Filter the timeline events to persons in the build queue."""
    sources = open_sources(spark, data)
    events = rows_of(
        timeline.build_timeline_events(sources), select_cohort(sources["build_queue"])
    )
    return events.select(*EVENT_COLUMNS)


def attach_person(spark: SparkSession, data: Input) -> DataFrame:
    """Inner join clinical encounters to persons, adding gender and dates of birth and death."""
    sources = open_sources(spark, data)
    return lookup_join(read_encounters(sources), sources["person"], "person_id").select(
        "encounter_id", "person_id", "gender", "birthdate", "death_date"
    )


def attach_location(spark: SparkSession, data: Input) -> DataFrame:
    """Inner join clinical encounters to locations, adding the location UUID."""
    sources = open_sources(spark, data)
    encounters = with_location_uuid(read_encounters(sources), sources)
    return encounters.select("encounter_id", "location_id", "location_uuid")
