"""The cancer register and survival analysis by stage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline import concepts
from screenline.functions import clinical, packed
from screenline.functions.aggregates import earliest_visit, sum_or_zero
from screenline.functions.calendar import age_on
from screenline.functions.values import as_date
from screenline.operators.encounters import get_reportable_encounters
from screenline.programme import PATHOLOGY, RUN_DATE, SCREENING
from screenline.sources import Input, open_sources


def cancer_register(spark: SparkSession, data: Input) -> DataFrame:
    """Return one row per patient with staged or biopsy-proven cancer, counting prior screenings."""
    recorded_diagnosis_date = as_date(packed.first_value(concepts.DIAGNOSED_ON))
    encounters = get_reportable_encounters(
        open_sources(spark, data),
        clinical.cancer_stage(),
        clinical.biopsy_grade(),
        F.when(clinical.is_form(PATHOLOGY), recorded_diagnosis_date).alias(
            "stated_day"
        ),
        forms=[SCREENING, PATHOLOGY],
        person=["birthdate"],
    ).withColumn("diagnosed_on", F.coalesce("stated_day", "day"))
    has_stage = F.col("stage").isNotNull()
    has_cancer = has_stage | (F.col("biopsy_grade") == "cancer")
    # Pre-aggregate by day to bound the window partition size for patients with many encounters.
    patient_days = encounters.groupBy("person_id", "birthdate", "day").agg(
        earliest_visit("location_id", "diagnosed_on", where=has_cancer).alias("report"),
        earliest_visit("stage", where=has_stage).alias("staging"),
        F.count_if(has_cancer).alias("reports"),
        F.count_if(clinical.is_form(SCREENING)).alias("screenings"),
    )
    before_diagnosis = F.col("day") < F.col("report.diagnosed_on")
    return (
        patient_days.withColumn(
            "report", F.min("report").over(Window.partitionBy("person_id"))
        )
        .filter("report IS NOT NULL")
        .groupBy("person_id", "birthdate", "report")
        .agg(
            F.min("staging").stage.alias("first_stage"),
            F.sum("reports").alias("reports"),
            sum_or_zero("screenings", before_diagnosis).alias("earlier_screenings"),
        )
        .select(
            "person_id",
            "report.encounter_id",
            "report.location_id",
            "report.diagnosed_on",
            age_on("report.diagnosed_on").alias("age_at_diagnosis"),
            "first_stage",
            "reports",
            "earlier_screenings",
        )
    )


def cancer_survival(
    spark: SparkSession, data: Input, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the Kaplan-Meier curve for each stage, censoring living patients at ``as_of``."""
    encounters = get_reportable_encounters(
        open_sources(spark, data),
        clinical.cancer_stage(),
        forms=[PATHOLOGY],
        person=["death_date"],
    )
    cohort = (
        encounters.filter("stage IS NOT NULL")
        .groupBy("person_id", F.to_date("death_date").alias("died_on"))
        .agg(earliest_visit("stage", "day").alias("entry"))
    )
    follow_up_days = F.datediff(F.least("died_on", F.lit(as_of)), "entry.day")
    exit_counts = (
        cohort.filter(follow_up_days >= 0)
        .groupBy(
            F.col("entry.stage").alias("stage"), follow_up_days.alias("follow_up_days")
        )
        .agg(
            F.count("*").alias("left"),
            F.count_if(F.col("died_on") <= as_of).alias("deaths"),
        )
    )
    stage_window = Window.partitionBy("stage")
    at_risk = F.sum("left").over(stage_window.orderBy(F.desc("follow_up_days")))
    survival = F.product(1 - F.col("deaths") / F.col("at_risk"))
    return (
        exit_counts.select(
            "stage", "follow_up_days", at_risk.alias("at_risk"), "deaths"
        )
        .filter("deaths > 0")
        .withColumn("survival", survival.over(stage_window.orderBy("follow_up_days")))
    )
