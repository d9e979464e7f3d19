"""Steps that expose the timeline's previous and next (lag/lead) columns individually."""

from pyspark.sql import DataFrame, SparkSession

from screenline.patients.timelines import timeline_neighbours
from screenline.sources import Input


def prev_encounter(spark: SparkSession, data: Input) -> DataFrame:
    """Return the timestamp and type of each timeline row's previous event (visit or lab result)."""
    return _select_neighbour_columns(
        spark, data, "prev_encounter_datetime", "prev_encounter_type"
    )


def next_encounter(spark: SparkSession, data: Input) -> DataFrame:
    """Return the timestamp and type of each timeline row's next event (visit or lab result)."""
    return _select_neighbour_columns(
        spark, data, "next_encounter_datetime", "next_encounter_type"
    )


def prev_clinical_datetime(spark: SparkSession, data: Input) -> DataFrame:
    """Return the timestamp of the previous clinical visit."""
    return _select_neighbour_columns(spark, data, "prev_clinical_datetime")


def next_clinical_datetime(spark: SparkSession, data: Input) -> DataFrame:
    """Return the timestamp of the next clinical visit."""
    return _select_neighbour_columns(spark, data, "next_clinical_datetime")


def prev_clinical_location(spark: SparkSession, data: Input) -> DataFrame:
    """Return the location of the previous clinical visit, even if it is null."""
    return _select_neighbour_columns(spark, data, "prev_clinical_location_id")


def next_clinical_location(spark: SparkSession, data: Input) -> DataFrame:
    """Return the location of the next clinical visit, even if it is null."""
    return _select_neighbour_columns(spark, data, "next_clinical_location_id")


def prev_clinical_rtc(spark: SparkSession, data: Input) -> DataFrame:
    """Return the return-to-clinic date set at the previous clinical visit, even if it is null."""
    return _select_neighbour_columns(spark, data, "prev_clinical_rtc_date")


def next_clinical_rtc(spark: SparkSession, data: Input) -> DataFrame:
    """Return the return-to-clinic date set at the next clinical visit, even if it is null."""
    return _select_neighbour_columns(spark, data, "next_clinical_rtc_date")


def _select_neighbour_columns(
    spark: SparkSession, data: Input, *columns: str
) -> DataFrame:
    neighbours = timeline_neighbours(spark, data)
    return neighbours.select("is_clinical", "encounter_id", "person_id", *columns)
