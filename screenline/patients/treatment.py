"""Treatment and follow-up after an abnormal screening."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline.functions import clinical
from screenline.functions.aggregates import VISIT_ORDER, earliest_visit
from screenline.operators.asof import asof_join
from screenline.operators.encounters import get_reportable_encounters, screenings
from screenline.programme import DYSPLASIA, PATHOLOGY, RUN_DATE
from screenline.sources import Input, open_sources
from screenline.storage import materialize


def care_cascade(
    spark: SparkSession, data: Input, *, within_days: int = 180
) -> DataFrame:
    """Count patients given each type of care after their first abnormal screening, by quarter."""
    encounters = get_reportable_encounters(
        open_sources(spark, data), clinical.via_result(), clinical.treated()
    )
    care_flags = {
        "colposcopy": clinical.is_form(DYSPLASIA),
        "pathology": clinical.is_form(PATHOLOGY),
        "treated": F.col("treated"),
    }
    # Pre-aggregate by day to bound the window partition size for patients with many encounters.
    patient_days = encounters.groupBy("person_id", "day").agg(
        earliest_visit("day", "via_result", where=clinical.is_abnormal()).alias(
            "finding"
        ),
        *(F.max(flag).alias(name) for name, flag in care_flags.items()),
    )
    patients = (
        patient_days.filter(" OR ".join(["finding IS NOT NULL", *care_flags]))
        .withColumn("finding", F.min("finding").over(Window.partitionBy("person_id")))
        .filter(F.datediff("day", "finding.day").between(0, within_days))
        .groupBy(
            "person_id",
            F.trunc("finding.day", "quarter").alias("quarter_start"),
            F.col("finding.via_result").alias("via_result"),
        )
        .agg(*(F.max(name).alias(name) for name in care_flags))
    )
    return patients.groupBy("quarter_start", "via_result").agg(
        F.count("*").alias("patients"),
        *(F.count_if(name).alias(name) for name in care_flags),
        F.count_if(~F.greatest(*care_flags)).alias("no_follow_up"),
    )


def time_to_treatment(spark: SparkSession, data: Input) -> DataFrame:
    """Compute days from each abnormal screening to the first treatment at or after it."""
    encounters = screenings(
        open_sources(spark, data), clinical.via_result(), clinical.treated()
    )
    encounters = materialize(encounters.drop("encounter_type"), "screenings")
    treatment_cols = ("person_id", "day", *VISIT_ORDER, "location_id")
    matched = asof_join(
        encounters.filter(clinical.is_abnormal()),
        encounters.filter("treated").select(*treatment_cols),
        by=["person_id"],
        on="day",
        direction="forward",
        ties=VISIT_ORDER,
    )
    treatment = F.when(F.col("treated"), F.struct(*treatment_cols)).otherwise(
        F.col("match")
    )
    return matched.withColumn("treatment", treatment).selectExpr(
        "encounter_id",
        "person_id",
        "via_result",
        "treatment.encounter_id AS treatment_encounter_id",
        "datediff(treatment.day, day) AS days_to_treatment",
        "treatment.location_id = location_id AS same_location",
    )


def post_treatment_outcomes(
    spark: SparkSession,
    data: Input,
    *,
    as_of: date = RUN_DATE,
    earliest_days: int = 90,
    latest_days: int = 540,
) -> DataFrame:
    """Classify each treated patient by their first VIA result in the follow-up period, if any."""
    encounters = screenings(
        open_sources(spark, data), clinical.via_result(), clinical.treated()
    )
    # Pre-aggregate by day to bound the window partition size for patients with many encounters.
    patient_days = encounters.groupBy("person_id", "day").agg(
        F.max("treated").alias("treated"),
        earliest_visit(
            "day", "via_result", where=F.col("via_result").isNotNull()
        ).alias("test"),
    )
    first_treated_on = F.expr("min(if(treated, day, NULL))").over(
        Window.partitionBy("person_id")
    )
    in_follow_up_period = F.datediff("day", "treated_on").between(
        earliest_days, latest_days
    )
    outcome = (
        F.when(clinical.is_abnormal("test.via_result"), "recurred")
        .when(F.col("test").isNotNull(), "cleared")
        .when(F.datediff(F.lit(as_of), "treated_on") > latest_days, "missed")
        .otherwise("awaited")
    )
    return (
        patient_days.withColumn("treated_on", first_treated_on)
        .filter("treated_on IS NOT NULL")
        .groupBy("person_id", "treated_on")
        .agg(F.min(F.when(in_follow_up_period, F.col("test"))).alias("test"))
        .select(
            "person_id",
            "treated_on",
            F.col("test.encounter_id").alias("check_encounter_id"),
            F.datediff("test.day", "treated_on").alias("days_to_check"),
            outcome.alias("outcome"),
        )
    )
