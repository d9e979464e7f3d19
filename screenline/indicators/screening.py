"""Routine screening indicator reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline import concepts
from screenline.functions import clinical, packed
from screenline.functions.aggregates import earliest_visit
from screenline.operators.encounters import screenings
from screenline.sources import Input, open_sources

# Answer ids for HPV types and Pap results. Pap results are listed in order of precedence.
HPV_TYPES = {11773: "hpv_16", 11774: "hpv_18", 11775: "hpv_45"}
PAP_RESULTS = {
    1115: "pap_normal",
    7417: "pap_ascus",
    7419: "pap_lsil",
    7420: "pap_hsil",
    7418: "pap_agus",
    10055: "pap_cancer",
}


def monthly_screening_indicators(spark: SparkSession, data: Input) -> DataFrame:
    """Aggregate patients screened, VIA results and treatments by location and month."""
    sources = open_sources(spark, data)
    screenings_df = screenings(
        sources, clinical.via_result(), clinical.hiv_status(), clinical.treated()
    )
    indicator_conditions = {
        "via_negative": F.col("via_result") == clinical.NEGATIVE,
        "via_positive": F.col("via_result") == clinical.POSITIVE,
        "via_suspicious": F.col("via_result") == clinical.SUSPICIOUS,
        "hiv_positive": F.col("hiv_status") == clinical.POSITIVE,
        "treated": F.col("treated"),
    }
    month = F.trunc("day", "month").alias("month_start")
    patient_months_df = screenings_df.groupBy("person_id", "location_id", month).agg(
        earliest_visit().alias("opening"),
        F.count("*").alias("screenings"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in indicator_conditions.items()
        ),
    )
    # Each patient now has at most one row per location and month, which bounds the window size.
    is_first_screening = F.col("opening") == F.min("opening").over(
        Window.partitionBy("person_id")
    )
    monthly_df = (
        patient_months_df.withColumn("is_first", is_first_screening)
        .groupBy("location_id", "month_start")
        .agg(
            F.sum("screenings").alias("screenings"),
            F.count("*").alias("patients"),
            F.count_if("is_first").alias("first_screenings"),
            *(F.sum(name).alias(name) for name in indicator_conditions),
        )
    )
    return monthly_df.join(sources["locations"], "location_id").selectExpr(
        "location_id",
        "month_start",
        "uuid AS location_uuid",
        "screenings",
        "patients",
        "first_screenings",
        *indicator_conditions,
        "try_divide(via_positive + via_suspicious, via_negative + via_positive + via_suspicious)"
        " AS abnormal_share",
    )


def screening_by_age_and_hiv(spark: SparkSession, data: Input) -> DataFrame:
    """Aggregate screenings by year, age band and HIV status, with subtotals labelled ``all``."""
    screenings_df = screenings(
        open_sources(spark, data),
        clinical.via_result(),
        clinical.hiv_group(),
        person=["birthdate"],
    ).select("*", F.year("day").alias("screening_year"), clinical.age_band())
    year = "screening_year"
    age = "age_band"
    hiv = "hiv_group"
    return (
        screenings_df.groupingSets(
            [[year, age, hiv], [year, age], [year, hiv], [year]], year, age, hiv
        )
        .agg(
            F.count("*").alias("screenings"),
            F.count_distinct("person_id").alias("patients"),
            F.count("via_result").alias("via_results"),
            F.count_if(clinical.is_abnormal()).alias("abnormal"),
        )
        .fillna("all", [age, hiv])
        .withColumn("abnormal_share", F.try_divide("abnormal", "via_results"))
    )


def screening_method_mix(spark: SparkSession, data: Input) -> DataFrame:
    """Count VIA, VILI, Pap and HPV tests by quarter and visit reason (0 if missing).

    A screening counts under each method it used, so a quarter's shares may sum to more than 1.
    """
    reason = packed.decode_answer(concepts.VISIT_REASON, list(clinical.VISIT_REASONS))
    screenings_df = screenings(
        open_sources(spark, data),
        F.coalesce(reason, F.lit(0)).alias("visit_reason"),
        clinical.screening_methods(),
    )
    quarter = F.trunc("day", "quarter").alias("quarter_start")
    quarter_reason_window = Window.partitionBy("quarter_start", "visit_reason")
    return (
        screenings_df.groupBy(quarter, "visit_reason", "methods")
        .agg(F.count("*").alias("n"))
        .withColumn("in_cell", F.sum("n").over(quarter_reason_window))
        .withColumn("method", F.explode_outer("methods"))
        .fillna({"method": "none"})
        .groupBy("quarter_start", "visit_reason", "method")
        .agg(
            F.sum("n").alias("screenings"),
            (F.sum("n") / F.max("in_cell")).alias("share"),
        )
    )


def hpv_and_pap_results(spark: SparkSession, data: Input) -> DataFrame:
    """Count HPV tests, HPV types and Pap results by year and HIV status.

    The report table's ``hpv_test_result`` actually holds the VIA result, so it is not used here.
    """
    screenings_df = screenings(
        open_sources(spark, data),
        clinical.hiv_group(),
        packed.has_answer(concepts.SCREENING_METHOD, concepts.HPV_TEST).alias(
            "hpv_tested"
        ),
        *(
            packed.has_answer(concepts.HPV_TYPE, type_id).alias(HPV_TYPES[type_id])
            for type_id in HPV_TYPES
        ),
        packed.decode_answer(concepts.PAP_RESULT, PAP_RESULTS).alias("pap"),
    )
    hpv_type_count = sum(F.col(name).cast("int") for name in HPV_TYPES.values())
    return screenings_df.groupBy(
        F.year("day").alias("screening_year"), "hiv_group"
    ).agg(
        *(F.count_if(name).alias(name) for name in ("hpv_tested", *HPV_TYPES.values())),
        F.count_if(hpv_type_count > 1).alias("hpv_multiple"),
        *(
            F.count_if(F.col("pap") == name).alias(name)
            for name in PAP_RESULTS.values()
        ),
    )


def treatment_by_method(spark: SparkSession, data: Input) -> DataFrame:
    """Count treatments by location, quarter and method, broken down by treatment status."""
    screenings_df = screenings(
        open_sources(spark, data),
        clinical.treatment_method(),
        clinical.treatment_status(),
    )
    statuses = (*clinical.ABLATION_STATUSES.values(), "no_status")
    return (
        screenings_df.filter("treatment_method != 'none'")
        .groupBy(
            "location_id",
            F.trunc("day", "quarter").alias("quarter_start"),
            F.col("treatment_method").alias("method"),
        )
        .agg(
            F.count("*").alias("screenings"),
            *(
                F.count_if(F.col("treatment_status") == name).alias(name)
                for name in statuses
            ),
        )
        .withColumn("single_visit_share", F.col("single_visit") / F.col("screenings"))
    )


def positivity_outliers(
    spark: SparkSession, data: Input, *, z_limit: float = 3.09
) -> DataFrame:
    """Compare observed and case-mix-adjusted expected abnormal VIA counts by location and year.

    HIV-positive patients have a higher abnormal rate, so expected counts use the programme-wide
    rate for each HIV group. The default ``z_limit`` is the 99.8% control limit of a funnel plot.
    """
    screenings_df = screenings(
        open_sources(spark, data), clinical.via_result(), clinical.hiv_group()
    )
    strata_df = (
        screenings_df.groupBy(
            "location_id", F.year("day").alias("screening_year"), "hiv_group"
        )
        .agg(
            F.count("via_result").alias("n"),
            F.count_if(clinical.is_abnormal()).alias("found"),
        )
        .filter("n > 0")
    )
    year_hiv_window = Window.partitionBy("screening_year", "hiv_group")
    return (
        strata_df.withColumn(
            "p", F.sum("found").over(year_hiv_window) / F.sum("n").over(year_hiv_window)
        )
        .groupBy("location_id", "screening_year")
        .agg(
            F.expr("sum(n) AS via_results"),
            F.expr("sum(found) AS abnormal"),
            F.expr("sum(n * p) AS expected"),
            F.expr("sqrt(sum(n * p * (1 - p))) AS spread"),
        )
        .withColumn("standardised_ratio", F.try_divide("abnormal", "expected"))
        .withColumn(
            "outlier", F.expr("abs(abnormal - expected)") > z_limit * F.col("spread")
        )
        .drop("spread")
    )
