"""Pathology turnaround times and agreement between VIA and biopsy results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline import concepts
from screenline.functions import clinical, packed
from screenline.functions.aggregates import latest, sum_or_zero
from screenline.functions.values import as_date
from screenline.operators.encounters import get_reportable_encounters
from screenline.operators.ranks import MEDIAN_AND_P90_DAYS, summarise_days
from screenline.programme import PATHOLOGY, SCREENING
from screenline.sources import Input, open_sources

MILESTONE_CONCEPTS = {
    "sampled": concepts.SAMPLED_ON,
    "diagnosed": concepts.DIAGNOSED_ON,
    "notified": concepts.NOTIFIED_ON,
}


def pathology_turnaround(spark: SparkSession, data: Input) -> DataFrame:
    """Summarise biopsy-to-diagnosis and diagnosis-to-notification days per location and year.

    Intervals with missing or out-of-order dates are counted but excluded from duration statistics.
    """
    reports_df = get_reportable_encounters(
        open_sources(spark, data),
        *(
            as_date(packed.first_value(concept)).alias(name)
            for name, concept in MILESTONE_CONCEPTS.items()
        ),
        forms=[PATHOLOGY],
    )
    intervals_df = reports_df.selectExpr(
        "location_id",
        "year(day) AS encounter_year",
        "stack(2, 'sample_to_diagnosis', datediff(diagnosed, sampled),"
        " 'diagnosis_to_notice', datediff(notified, diagnosed)) AS (leg, days)",
    )
    days = F.col("days")
    group_keys = ["location_id", "encounter_year", "leg"]
    count_conditions = {
        "incomplete": days.isNull(),
        "out_of_order": days < 0,
        "measured": days >= 0,
    }
    return summarise_days(
        intervals_df,
        group_keys,
        MEDIAN_AND_P90_DAYS,
        *(
            sum_or_zero("n", condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.max(F.when(days >= 0, days)).alias("max_days"),
    ).select(*group_keys, *count_conditions, *MEDIAN_AND_P90_DAYS, "max_days")


def via_biopsy_agreement(
    spark: SparkSession, data: Input, *, within_days: int = 180
) -> DataFrame:
    """Count biopsy grades by the latest preceding VIA result, or 0 if none in ``within_days``."""
    encounters_df = get_reportable_encounters(
        open_sources(spark, data),
        clinical.via_result(),
        clinical.biopsy_grade(),
        forms=[SCREENING, PATHOLOGY],
    )
    grades = list(clinical.BIOPSY_GRADES)
    # Pre-aggregate to one row per day to bound the window partition size, even for skewed patients.
    patient_days_df = encounters_df.groupBy("person_id", "day").agg(
        latest("via_result", where=F.col("via_result").isNotNull()).alias("screening"),
        *(F.count_if(F.col("biopsy_grade") == grade).alias(grade) for grade in grades),
    )
    patient_window = Window.partitionBy("person_id").orderBy("day")
    is_recent = F.datediff("day", "screening.encounter_datetime") <= within_days
    via_result = (
        F.when(is_recent, F.col("screening.via_result")).otherwise(0).cast("tinyint")
    )
    result_window = Window.partitionBy("via_result")
    return (
        patient_days_df.withColumn(
            "screening", F.last("screening", ignorenulls=True).over(patient_window)
        )
        .unpivot([via_result.alias("via_result")], grades, "biopsy_grade", "n")
        .filter("n > 0")
        .groupBy("via_result", "biopsy_grade")
        .agg(F.sum("n").alias("biopsies"))
        .withColumn("share", F.col("biopsies") / F.sum("biopsies").over(result_window))
    )
