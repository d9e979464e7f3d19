"""Appointment attendance, outcomes, overdue patients and monthly caseload."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline.functions import clinical
from screenline.functions.aggregates import latest
from screenline.operators.asof import asof_join
from screenline.operators.encounters import get_reportable_encounters
from screenline.operators.monthly import Span, sum_spans_by_month
from screenline.operators.sequences import Sequences
from screenline.programme import RUN_DATE, SCREENING
from screenline.sources import Input, open_sources
from screenline.storage import materialize

ON_TIME_DAYS = 7
LOST_AFTER_DAYS = 90
ROUTINE_RECALL_DAYS = 365
PROGRAMME_START = date(2018, 1, 1)


def appointment_outcomes(
    spark: SparkSession, data: Input, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Classify each appointment by whether and when the patient returned."""
    encounters = get_reportable_encounters(
        open_sources(spark, data), clinical.return_date(), person=["death_date"]
    )
    visits = materialize(
        encounters.filter(F.col("day") <= as_of).selectExpr(
            "encounter_id",
            "person_id",
            "day",
            "return_date",
            "death_date IS NOT NULL AS died",
        ),
        "visits",
    )
    appointments = asof_join(
        visits.filter("return_date > day"),
        visits.select("encounter_id", "person_id", "day"),
        by=["person_id"],
        on="day",
        direction="forward",
        ties=["encounter_id"],
        strict=True,
    )
    days_late = F.datediff("match.day", "return_date")
    outcome = (
        F.when(days_late < -ON_TIME_DAYS, "early")
        .when(days_late <= ON_TIME_DAYS, "on_time")
        .when(days_late <= LOST_AFTER_DAYS, "late")
        .when(days_late > LOST_AFTER_DAYS, "very_late")
        .when(F.col("died"), "died")
        .when(F.datediff(F.lit(as_of), "return_date") > LOST_AFTER_DAYS, "lost")
        .otherwise("pending")
    )
    return appointments.select(
        "encounter_id",
        "person_id",
        "return_date",
        F.col("match.day").alias("returned_on"),
        days_late.alias("days_late"),
        outcome.alias("outcome"),
    )


def daily_appointments(spark: SparkSession, data: Input) -> DataFrame:
    """Count patients booked per location and day, and how many attended there or elsewhere."""
    booked_for = F.when(clinical.is_form(SCREENING), clinical.return_date()).alias(
        "booked_for"
    )
    encounters = get_reportable_encounters(open_sources(spark, data), booked_for)
    # Unpivot each encounter into an attendance event and an optional booking for a later day.
    events = encounters.selectExpr(
        "person_id",
        "location_id",
        "stack(2, day, false, if(booked_for > day, booked_for, NULL), true)"
        " AS (appointment_day, is_booking)",
    ).filter("appointment_day IS NOT NULL")
    patient_days = events.groupBy("person_id", "appointment_day").agg(
        F.expr("collect_set(location_id) FILTER (WHERE is_booking) AS booked_at"),
        F.expr("collect_set(location_id) FILTER (WHERE NOT is_booking) AS seen_at"),
    )
    attended = F.array_contains("seen_at", F.col("location_id"))
    return (
        patient_days.withColumn("location_id", F.explode("booked_at"))
        .groupBy("location_id", "appointment_day")
        .agg(
            F.count("*").alias("booked"),
            F.count_if(attended).alias("attended"),
            F.count_if(~attended & (F.size("seen_at") > 0)).alias("attended_elsewhere"),
        )
    )


def overdue_patients(
    spark: SparkSession, data: Input, *, as_of: date = RUN_DATE, grace_days: int = 30
) -> DataFrame:
    """Return each location's tracing list of living patients who missed their last appointment.

    ``call_order`` ranks patients with untreated abnormal results first, then by most days overdue.
    """
    encounters = get_reportable_encounters(
        open_sources(spark, data),
        clinical.via_result(),
        clinical.treated(),
        clinical.return_date(),
        person=["death_date", "date_voided"],
    ).filter(f"day <= DATE '{as_of}' AND death_date IS NULL AND date_voided IS NULL")
    histories = encounters.groupBy("person_id").agg(
        latest("location_id", "return_date").alias("visit"),
        F.max(F.when(clinical.is_abnormal(), F.col("day"))).alias("abnormal_on"),
        F.max(F.when(F.col("treated"), F.col("day"))).alias("treated_on"),
    )
    overdue = histories.selectExpr(
        "person_id",
        "visit.location_id",
        "visit.encounter_id AS last_encounter_id",
        "visit.return_date",
        f"datediff(DATE '{as_of}', visit.return_date) AS days_overdue",
        "coalesce(treated_on < abnormal_on, abnormal_on IS NOT NULL) AS untreated_abnormal",
    ).filter(F.col("days_overdue") > grace_days)
    prioritised = materialize(overdue, "overdue").withColumn(
        "can_wait", ~F.col("untreated_abnormal")
    )
    call_lists = Sequences.of(
        prioritised, "location_id", ["can_wait", "return_date", "person_id"]
    )
    ranked = call_lists.annotate(running={"call_order": F.lit(1)})
    return ranked.rows.select(*overdue.columns, "call_order")


def month_end_caseload(
    spark: SparkSession,
    data: Input,
    *,
    since: date = PROGRAMME_START,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Count patients by location and status at each month end before the month of ``as_of``.

    Patients are assigned to the location of their latest visit. They are ``lapsed`` once more than
    90 days past their return date, which defaults to a routine recall one year after the visit.
    """
    cutoff = as_of.replace(day=1)
    encounters = get_reportable_encounters(
        open_sources(spark, data), clinical.return_date(), person=["death_date"]
    )
    visit_month = F.greatest(
        F.trunc("day", "month"), F.lit(since.replace(day=1))
    ).alias("month")
    patient_window = Window.partitionBy("person_id").orderBy("month")
    periods = (
        encounters.filter(F.col("day") < cutoff)
        .groupBy("person_id", "death_date", visit_month)
        .agg(latest("location_id", "day", "return_date").alias("visit"))
        .withColumn(
            "until", F.coalesce(F.lead("month").over(patient_window), F.lit(cutoff))
        )
        .withColumn("location_id", F.col("visit.location_id"))
    )
    month, until = F.col("month"), F.col("until")
    due_date = F.coalesce(
        "visit.return_date", F.date_add("visit.day", ROUTINE_RECALL_DAYS)
    )
    death_month = F.trunc(F.to_date("death_date"), "month")
    lapse_month = F.trunc(F.date_add(due_date, LOST_AFTER_DAYS + 1), "month")
    periods = periods.withColumn(
        "dead_from", F.greatest(month, F.least(death_month, until))
    )
    periods = periods.withColumn(
        "lapsed_from", F.greatest(month, F.least(lapse_month, "dead_from"))
    )
    spans = {
        "active": Span(F.lit(1), month, F.col("lapsed_from")),
        "lapsed": Span(F.lit(1), F.col("lapsed_from"), F.col("dead_from")),
        "dead": Span(F.lit(1), F.col("dead_from"), until),
    }
    last_month = (cutoff - timedelta(days=1)).replace(day=1)
    return (
        sum_spans_by_month(periods, "location_id", spans, last_month)
        .filter("active + lapsed + dead > 0")
        .selectExpr("location_id", "last_day(month_start) AS month_end", *spans)
    )
