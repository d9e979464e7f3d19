"""Data quality checks for late or implausible encounters, and chart audit sampling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline import concepts
from screenline.functions import clinical, packed
from screenline.functions.aggregates import latest
from screenline.functions.calendar import age_on
from screenline.operators.encounters import get_reportable_encounters, screenings
from screenline.programme import RUN_DATE, SCREENING
from screenline.sources import Input, open_sources
from screenline.storage import materialize

YES, POST_MENOPAUSAL = 1065, 6496


def implausible_encounters(
    spark: SparkSession, data: Input, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return one row for each plausibility rule that an encounter violates."""
    is_screening = clinical.is_form(SCREENING)
    form_rules = {
        "parity_over_gravida": is_screening & (clinical.parity() > clinical.gravida()),
        "pregnant_after_menopause": is_screening
        & packed.has_answer(concepts.PREGNANT, YES)
        & packed.has_answer(concepts.MENSTRUATION, POST_MENOPAUSAL),
        "return_in_past": clinical.return_date() < F.to_date("encounter_datetime"),
    }
    encounters = get_reportable_encounters(
        open_sources(spark, data),
        *(condition.alias(name) for name, condition in form_rules.items()),
        person=["gender", "birthdate", "death_date"],
    )
    day = F.col("day")
    rules = {
        "male": F.col("gender").isin("M", "m"),
        "before_birth": day < F.col("birthdate"),
        "after_death": day > F.to_date("death_date"),
        "future": day > as_of,
        "age_over_100": age_on(day) > 100,
    } | {name: F.col(name) for name in form_rules}
    violation = F.explode(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return encounters.select(
        "encounter_id", violation.alias("rule_name"), "person_id", "location_id"
    ).filter("rule_name IS NOT NULL")


def late_entry_restatement(
    spark: SparkSession, data: Input, *, grace_days: int = 5
) -> DataFrame:
    """Count screenings entered after the monthly reporting cutoff, by location and month.

    The cutoff is ``grace_days`` full days after the end of the month.
    """
    df = screenings(
        open_sources(spark, data), clinical.via_result(), "max_date_created"
    )
    month = F.trunc("day", "month")
    cutoff = F.date_add(F.add_months(month, 1), grace_days).cast("timestamp_ntz")
    is_late = F.col("max_date_created") >= cutoff
    is_abnormal = clinical.is_abnormal()
    return df.groupBy("location_id", month.alias("month_start")).agg(
        F.count("*").alias("screenings"),
        F.count_if(is_late).alias("late_screenings"),
        F.count_if(is_abnormal).alias("abnormal"),
        F.count_if(is_late & is_abnormal).alias("late_abnormal"),
        (F.count_if(is_late) / F.count("*")).alias("late_share"),
        F.max("max_date_created").alias("last_entry"),
    )


def prior_result_agreement(spark: SparkSession, data: Input) -> DataFrame:
    """Compare the prior VIA result stated on each form with the last recorded result, by year."""
    stated = packed.decode_answer(concepts.PRIOR_VIA_RESULT, clinical.TEST_RESULTS)
    df = screenings(
        open_sources(spark, data),
        clinical.via_result(),
        F.coalesce(stated, F.lit("none")).alias("stated"),
    )
    stated_values = (*clinical.TEST_RESULTS.values(), "none")
    # Aggregate to one row per person and day to bound the window partition size for skewed keys.
    daily_results = df.groupBy("person_id", "day").agg(
        latest("via_result", where=F.col("via_result").isNotNull()).via_result.alias(
            "result"
        ),
        *(F.count_if(F.col("stated") == value).alias(value) for value in stated_values),
    )
    prior_result = F.expr("lag(result) IGNORE NULLS").over(
        Window.partitionBy("person_id").orderBy("day")
    )
    recorded = (
        F.when(prior_result.isNull(), "none")
        .when(clinical.is_abnormal(prior_result), "positive")
        .otherwise("negative")
    )
    return (
        daily_results.withColumn("recorded", recorded)
        .unpivot(["person_id", "day", "recorded"], list(stated_values), "stated", "n")
        .filter("n > 0")
        .groupBy(F.year("day").alias("screening_year"), "stated", "recorded")
        .agg(
            F.sum("n").alias("screenings"),
            F.count_distinct("person_id").alias("patients"),
        )
    )


def chart_audit_sample(
    spark: SparkSession, data: Input, *, per_stratum: int = 5
) -> DataFrame:
    """Sample screening charts, stratified by location and VIA result, with sampling weights.

    Charts are selected in order of the SHA-256 of their id, so auditors can reproduce the sample.
    """
    result = (
        F.coalesce(clinical.via_result(), F.lit(0)).cast("tinyint").alias("via_result")
    )
    df = screenings(open_sources(spark, data), result)
    stratum_keys = ["location_id", "via_result"]
    df = materialize(df.select("encounter_id", *stratum_keys), "strata")
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        F.sha2(F.col("encounter_id").cast("string"), 256)
    )
    # Spark pushes the rank filter below the shuffle, so a full stratum is never sent to one task.
    sampled = df.withColumn("draw_no", F.row_number().over(sample_window)).filter(
        F.col("draw_no") <= per_stratum
    )
    stratum_sizes = df.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, stratum_keys).selectExpr(
        "encounter_id",
        *stratum_keys,
        "draw_no",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
    )
