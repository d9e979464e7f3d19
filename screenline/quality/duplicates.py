"""Checks for duplicate events and for person records shared by multiple people."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.operators.encounters import read_encounters, extract_form_facts
from screenline.operators.skew import lookup_join
from screenline.sources import Input, open_sources
from screenline.storage import materialize


def duplicate_encounters(spark: SparkSession, data: Input) -> DataFrame:
    """Find duplicate forms with the same person, type, date, location and answers.

    Duplicates inflate every count, and each appears as the next visit of its original.
    """
    forms = read_encounters(open_sources(spark, data))
    return _find_duplicates(
        forms, "encounter_type", "to_date(encounter_datetime)", "location_id"
    )


def duplicate_lab_results(spark: SparkSession, data: Input) -> DataFrame:
    """Find duplicate lab results with the same person, date and values, resent under new IDs."""
    return _find_duplicates(
        open_sources(spark, data)["flat_lab_obs"], "to_date(test_datetime)"
    )


def _find_duplicates(df: DataFrame, *key_exprs: str) -> DataFrame:
    """Return duplicates by person, ``key_exprs`` and ``obs``, excluding each group's lowest ID.

    Rows are compared by SHA-256 digest, so their text is read once and never shuffled. Rows with
    null or empty ``obs`` are never treated as duplicates.
    """
    key_sql = ", ".join(f"coalesce(CAST({expr} AS string), '')" for expr in key_exprs)
    digest = f"sha2(concat_ws('|', person_id, {key_sql}, obs), 256) AS digest"
    non_empty = df.filter("obs != ''")
    digests = materialize(
        non_empty.selectExpr("encounter_id", "person_id", digest), "digests"
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(
            F.min("encounter_id").alias("kept_encounter_id"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    duplicates = lookup_join(digests, duplicate_groups, "digest")
    return duplicates.filter("encounter_id != kept_encounter_id").drop("digest")


def shared_person_records(
    spark: SparkSession, data: Input, *, min_days: int = 3
) -> DataFrame:
    """Find person records that appear to be shared by many people, such as a walk-in record.

    Their previous and next visits are meaningless, and they distort patient counts. A record is
    flagged if, on at least ``min_days`` days, it has the same encounter type at multiple locations.
    """
    daily_counts = (
        extract_form_facts(open_sources(spark, data))
        .groupBy("person_id", "day", "encounter_type")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(location_id) < max(location_id) AS apart"),
        )
    )
    return (
        daily_counts.groupBy("person_id")
        .agg(
            F.expr("sum(n) AS encounters"),
            F.expr(
                "size(collect_set(day) FILTER (WHERE apart)) AS days_in_several_places"
            ),
            F.expr("min(day) AS first_seen"),
            F.expr("max(day) AS last_seen"),
        )
        .filter(F.col("days_in_several_places") >= min_days)
    )
