"""Coverage indicators: distinct patients screened and rescreening rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline.functions import clinical
from screenline.functions.aggregates import earliest_visit
from screenline.operators.encounters import screenings
from screenline.operators.monthly import Span, sum_spans_by_month
from screenline.operators.skew import lookup_join
from screenline.programme import RUN_DATE
from screenline.sources import Input, open_sources
from screenline.storage import materialize


def rolling_patients_screened(
    spark: SparkSession, data: Input, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return 12-month patients and VIA positivity, and cumulative patients, by location and month.

    Distinct counts are not additive across months. Instead, each month a patient was screened opens
    a span that ends at their next screening month, or after 12 months at most. A patient's spans
    never overlap, so they can be summed.
    """
    screenings_df = screenings(open_sources(spark, data), clinical.via_result())
    patient_window = Window.partitionBy("location_id", "person_id").orderBy("month")
    patient_months_df = (
        screenings_df.groupBy(
            "location_id", "person_id", F.trunc("day", "month").alias("month")
        )
        .agg(
            F.count("*").alias("n"),
            F.count("via_result").alias("results"),
            F.count_if(clinical.is_abnormal()).alias("abnormal"),
        )
        .withColumn("next_month", F.lead("month").over(patient_window))
        .withColumn("is_new", F.lag("month").over(patient_window).isNull())
    )
    month = F.col("month")
    expiry_month = F.add_months("month", 12)
    spans = {
        "screenings": Span(F.col("n"), month, F.add_months("month", 1)),
        "patients_12m": Span(F.lit(1), month, F.least("next_month", expiry_month)),
        "results_12m": Span(F.col("results"), month, expiry_month),
        "abnormal_12m": Span(F.col("abnormal"), month, expiry_month),
        "patients_to_date": Span(F.col("is_new").cast("int"), month),
    }
    return sum_spans_by_month(
        patient_months_df, "location_id", spans, as_of.replace(day=1)
    ).selectExpr(
        "location_id",
        "month_start",
        "screenings",
        "patients_12m",
        "try_divide(abnormal_12m, results_12m) AS abnormal_share_12m",
        "patients_to_date",
    )


def rescreening_cohorts(
    spark: SparkSession, data: Input, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the share of each annual cohort of new patients screened in each later year."""
    patients_df = (
        screenings(open_sources(spark, data))
        .filter(F.year("day") <= as_of.year)
        .groupBy("person_id")
        .agg(F.collect_set(F.year("day")).alias("years"))
        .withColumn("cohort_year", F.array_min("years"))
    )
    return (
        patients_df.withColumn(
            "years_since", F.expr(f"explode(sequence(0, {as_of.year} - cohort_year))")
        )
        .groupBy("cohort_year", "years_since")
        .agg(
            F.expr("count(*) AS cohort_size"),
            F.expr(
                "count_if(array_contains(years, cohort_year + years_since)) AS screened"
            ),
        )
        .withColumn("screened_share", F.col("screened") / F.col("cohort_size"))
    )


def countable_screenings(
    spark: SparkSession, data: Input, *, interval_days: int = 365
) -> DataFrame:
    """Flag the screenings that count toward coverage, so early repeats are not double-counted.

    A patient's first screening counts, as does each one at least ``interval_days`` after the last
    counted screening. Every screening is linked to the most recent counted one, its anchor.

    The rule is sequential, but only the first screening of a day can count. It is therefore folded
    over a patient's distinct dates, so the array is bounded by the date range, not the row count.
    """
    if interval_days < 1:
        raise ValueError("the interval must be at least a day")
    screenings_df = materialize(
        screenings(open_sources(spark, data)).drop("location_id", "encounter_type"),
        "screenings",
    )

    def append_if_due(anchors: Column, candidate: Column) -> Column:
        is_due = (
            F.datediff(candidate.day, F.element_at(anchors, -1).day) >= interval_days
        )
        return F.when(is_due, F.concat(anchors, F.array(candidate))).otherwise(anchors)

    anchors_df = (
        screenings_df.groupBy("person_id", "day")
        .agg(earliest_visit().encounter_id.alias("encounter_id"))
        .groupBy("person_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "encounter_id"))).alias("days")
        )
        .select(
            "person_id",
            F.aggregate("days", F.slice("days", 1, 1), append_if_due).alias("anchors"),
        )
    )
    return (
        lookup_join(screenings_df, anchors_df, "person_id")
        .withColumn(
            "round_no",
            F.size(F.filter("anchors", lambda anchor: anchor.day <= F.col("day"))),
        )
        .withColumn("anchor_encounter_id", F.expr("anchors[round_no - 1].encounter_id"))
        .selectExpr(
            "encounter_id",
            "person_id",
            "encounter_id = anchor_encounter_id AS counted",
            "round_no",
            "anchor_encounter_id",
        )
    )
