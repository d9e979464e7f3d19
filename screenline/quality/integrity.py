"""Referential integrity checks for person, location and encounter foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.functions.aggregates import sum_or_zero
from screenline.operators.cohorts import (
    select_cohort,
    with_membership_flag,
    with_test_flag,
)
from screenline.operators.encounters import read_encounters
from screenline.operators.skew import lookup_join
from screenline.plans.warehouse import Warehouse
from screenline.sources import Input, open_sources
from screenline.sources.schemas import KEYS
from screenline.storage import materialize

# Rules that exclude a clinical encounter from the report table, in priority order.
REJECTION_RULES = {
    "test_patient": "test_patient IS TRUE",
    "unknown_person": "on_file IS FALSE",
    "missing_location": "location_id IS NULL",
    "unknown_location": "location_id IS NOT NULL AND located IS NULL",
}

# Maps each foreign key column to its parent table.
FOREIGN_KEYS = {
    "flat_obs.person_id": "person",
    "flat_lab_obs.person_id": "person",
    "flat_orders.person_id": "person",
    "encounter.patient_id": "person",
    "person_attribute.person_id": "person",
    "build_queue.person_id": "person",
    "flat_obs.location_id": "locations",
    "flat_obs.encounter_id": "encounter",
    "flat_orders.encounter_id": "flat_obs",
}


def validate_encounters(
    spark: SparkSession, data: Input, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine full clinical encounter rows excluded from the report and return the reasons."""
    sources = open_sources(spark, data)
    encounters = read_encounters(sources)
    persons = with_test_flag(select_cohort(encounters), sources["person_attribute"])
    persons = with_membership_flag(persons, sources["person"], "on_file")
    # Few persons are invalid, so joining only those usually avoids shuffling the wide rows.
    invalid_persons = materialize(
        persons.filter("test_patient OR NOT on_file"), "persons-at-fault"
    )
    locations = sources["locations"].selectExpr("location_id", "true AS located")
    joined = lookup_join(encounters, invalid_persons, "person_id", "left")
    joined = lookup_join(joined, locations, "location_id", "left")
    flags = (f"{condition} AS {rule}" for rule, condition in REJECTION_RULES.items())
    reason = F.coalesce(*(F.when(F.col(rule), rule) for rule in REJECTION_RULES))
    rejected = (
        joined.selectExpr(*encounters.columns, *flags)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )
    stored = Warehouse.at(spark, output_dir).publish("rejected_encounters", rejected)
    return stored.select(
        "encounter_id", "person_id", "location_id", *REJECTION_RULES, "reason"
    )


def source_integrity(spark: SparkSession, data: Input) -> DataFrame:
    """Count the null and orphaned values in each foreign key column of the source tables."""
    sources = open_sources(spark, data)

    def check_foreign_key(foreign_key: str, parent: str) -> DataFrame:
        table, column = foreign_key.split(".")
        # Aggregate by id before the join so that even a skewed key contributes only one row.
        id_counts = (
            sources[table]
            .groupBy(F.col(column).alias("id"))
            .agg(F.count("*").alias("n"))
        )
        parent_keys = sources[parent].selectExpr(
            f"{KEYS[parent]} AS id", "true AS found"
        )
        is_orphan = F.expr("id IS NOT NULL AND found IS NULL")
        return id_counts.join(parent_keys, "id", "left").agg(
            F.lit(foreign_key).alias("checked_column"),
            sum_or_zero("n").alias("total_rows"),
            sum_or_zero("n", F.col("id").isNull()).alias("null_rows"),
            sum_or_zero("n", is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )

    checks = (
        check_foreign_key(column, parent) for column, parent in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.unionByName, checks)
