"""Unpack observation strings into long-format tables for analyses the report columns don't cover."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline import concepts
from screenline.functions import packed
from screenline.functions.values import LEADING_DIGITS, as_number, as_time, as_unsigned
from screenline.operators.encounters import read_encounters
from screenline.operators.observations import observations, group_values_by_concept
from screenline.plans.warehouse import Warehouse
from screenline.sources import Input, open_sources

PRIOR_RESULT_CONCEPTS = (
    concepts.PRIOR_VIA_RESULT,
    concepts.PAP_RESULT,
    concepts.PRIOR_BIOPSY_RESULT,
    concepts.OTHER_BIOPSY_RESULT,
    concepts.VIRAL_LOAD,
)
COUNT_CONCEPTS = (concepts.PREGNANCIES, concepts.BIRTHS, concepts.VIRAL_LOAD)


def unpack_observations(
    spark: SparkSession, data: Input, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the long-format observations table, with one row per encounter token."""
    encounters_df = open_sources(spark, data)["flat_obs"]
    observations_df = observations(encounters_df, "encounter_id", "person_id")
    output_df = observations_df.select(
        "encounter_id", "pos", "person_id", "concept", "value"
    )
    return Warehouse.at(spark, output_dir).publish("observations", output_df)


def extract_all(spark: SparkSession, data: Input) -> DataFrame:
    """Extract the first value, all values and value count per clinical encounter and concept."""
    encounters_df = read_encounters(open_sources(spark, data))
    return group_values_by_concept(encounters_df, "encounter_id").select(
        "encounter_id",
        "concept",
        F.get("values", 0).alias("first_text"),
        F.array_join("values", packed.SEPARATOR).alias("all_text"),
        F.size("values").alias("value_count"),
    )


def extract_obs_time(spark: SparkSession, data: Input) -> DataFrame:
    """Extract each prior result's observation timestamp and its age in days at the encounter."""

    def build_obs_time_struct(concept: int) -> Column:
        obs_time = as_time(packed.first_value(concept, "obs_datetimes"))
        result = F.struct(
            F.lit(str(concept)).alias("concept"), obs_time.alias("obs_time")
        )
        return F.when(packed.has_concept(concept), result)

    results = F.inline(F.array(*map(build_obs_time_struct, PRIOR_RESULT_CONCEPTS)))
    return (
        read_encounters(open_sources(spark, data))
        .select("encounter_id", "encounter_datetime", results)
        .filter("concept IS NOT NULL")
        .withColumn("days_old", F.datediff("encounter_datetime", "obs_time"))
        .drop("encounter_datetime")
    )


def extract_unsigned(spark: SparkSession, data: Input) -> DataFrame:
    """Parse counts and viral loads with the lenient and strict rules of different revisions.

    The first revision parses only leading digits, so ``1,200`` becomes 1. Later revisions reject
    such values.
    """
    encounters_df = open_sources(spark, data)["flat_obs"]
    return (
        group_values_by_concept(encounters_df, "encounter_id", concepts=COUNT_CONCEPTS)
        .filter(F.exists("values", lambda value: value.rlike(LEADING_DIGITS)))
        .select("encounter_id", "concept", F.get("values", 0).alias("raw_text"))
        .withColumn("unsigned_value", as_unsigned("raw_text"))
        .withColumn("strict_value", as_number("raw_text", "bigint"))
    )
