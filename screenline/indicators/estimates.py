"""Approximate metrics computed from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.operators.encounters import screenings
from screenline.plans.warehouse import Warehouse
from screenline.sources import Input, Sources, open_sources

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def patient_sketches(sources: Sources) -> DataFrame:
    """Return the screening count and a HyperLogLog sketch of patients per location and year."""
    return (
        screenings(sources)
        .groupBy("location_id", F.year("day").alias("screening_year"))
        .agg(
            F.count("*").alias("screenings"),
            F.hll_sketch_agg("person_id", SKETCH_BITS).alias("patients"),
        )
    )


def approx_patients_screened(
    spark: SparkSession, data: Input, *, output_dir: str | None = None
) -> DataFrame:
    """Write the patient sketches and merge them to estimate distinct patients at each cube level.

    A null location means all locations, and a null year means all years.
    """
    warehouse = Warehouse.at(spark, output_dir)
    sketches_df = warehouse.publish(
        "patient_sketches", patient_sketches(open_sources(spark, data))
    )
    return sketches_df.cube("location_id", "screening_year").agg(
        F.sum("screenings").alias("screenings"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients_estimate"),
    )


def approx_entry_delay(spark: SparkSession, data: Input) -> DataFrame:
    """Return approximate quantiles of the data entry delay in seconds, per location."""
    delay = F.expr("CAST(max_date_created - encounter_datetime AS bigint)")
    quantiles = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        open_sources(spark, data)["flat_obs"]
        .filter("location_id IS NOT NULL AND max_date_created IS NOT NULL")
        .groupBy("location_id")
        .agg(
            F.count("*").alias("encounters"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )
