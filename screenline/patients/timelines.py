"""Chronological event timelines for each patient."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.catalog import CURRENT
from screenline.functions.calendar import age_on, report_age
from screenline.operators import timeline
from screenline.operators.encounters import patients, get_reportable_encounters
from screenline.programme import RUN_DATE
from screenline.sources import Input, open_sources


def order_timeline(spark: SparkSession, data: Input) -> DataFrame:
    """Return each patient's clinical encounters and lab results, numbered from 1 in ``seq``."""
    sources = open_sources(spark, data)
    numbered = timeline.build_timelines(
        timeline.build_timeline_events(sources)
    ).annotate(running={"seq": F.lit(1)})
    return numbered.join(patients(sources), "left_semi").rows.selectExpr(
        "person_id",
        "seq",
        "encounter_id",
        "encounter_datetime AS event_datetime",
        "encounter_type",
        "visit_id",
        "location_id",
        "is_clinical",
        "sort_index",
    )


def timeline_neighbours(spark: SparkSession, data: Input) -> DataFrame:
    """Return each event, including lab results, with its previous and next event and visit."""
    sources = open_sources(spark, data)
    events = timeline.with_rtc_date(timeline.build_timeline_events(sources), CURRENT)
    with_neighbours = timeline.with_neighbour_columns(timeline.build_timelines(events))
    return with_neighbours.join(patients(sources), "left_semi").rows.select(
        "is_clinical", "encounter_id", "person_id", *timeline.NEIGHBOUR_TYPES
    )


def derive_age(
    spark: SparkSession, data: Input, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the report table's age, which depends on the run date, and the age at encounter."""
    return get_reportable_encounters(
        open_sources(spark, data), person=["birthdate"]
    ).select(
        "encounter_id",
        "person_id",
        report_age(as_of).alias("report_age"),
        age_on("day").alias("encounter_age"),
    )
