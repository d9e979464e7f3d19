"""Lab orders and results linked to encounters."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline import concepts
from screenline.catalog import CURRENT
from screenline.functions import clinical, packed
from screenline.functions.values import as_number
from screenline.operators.asof import asof_join
from screenline.operators.encounters import (
    read_encounters,
    get_reportable_encounters,
    screenings,
)
from screenline.operators.observations import group_values_by_concept
from screenline.sources import Input, open_sources
from screenline.storage import materialize

LAB_ORDER = ("test_datetime", "encounter_id")
HPV_RESULTS = {**clinical.TEST_RESULTS, 1138: "indeterminate"}


def attach_orders(spark: SparkSession, data: Input) -> DataFrame:
    """Left join clinical encounters to their test orders."""
    sources = open_sources(spark, data)
    orders = sources["flat_orders"].select(
        "encounter_id",
        "orders",
        F.lit(True).alias("has_order_row"),
        F.array_size(packed.distinct_items("orders")).alias("tests_ordered"),
    )
    return (
        read_encounters(sources)
        .select("encounter_id", "person_id", "encounter_type")
        .join(orders, "encounter_id", "left")
        .fillna({"has_order_row": False, "tests_ordered": 0})
    )


def order_results(
    spark: SparkSession, data: Input, *, within_days: int = 60
) -> DataFrame:
    """Match each test ordered at a reportable encounter to its first result.

    Result columns are null if there is no result within ``within_days``.
    """
    sources = open_sources(spark, data)
    orders = get_reportable_encounters(sources).join(
        sources["flat_orders"].drop("person_id"), "encounter_id"
    )
    ordered_tests = orders.select(
        "encounter_id",
        F.explode(packed.distinct_items("orders")).alias("test"),
        "person_id",
        "day",
    )
    results = group_values_by_concept(
        sources["flat_lab_obs"], "person_id", *LAB_ORDER
    ).selectExpr(
        "person_id",
        *LAB_ORDER,
        "concept AS test",
        "to_date(test_datetime) AS day",
        "values[0] AS text",
    )
    return asof_join(
        materialize(ordered_tests, "ordered-tests"),
        results,
        by=["person_id", "test"],
        on="day",
        direction="forward",
        ties=LAB_ORDER,
        within=timedelta(days=within_days),
    ).selectExpr(
        "encounter_id",
        "test",
        "person_id",
        "match.encounter_id AS lab_encounter_id",
        "match.text AS result_text",
        "datediff(match.day, day) AS days_to_result",
    )


def viral_load_at_screening(
    spark: SparkSession, data: Input, *, within_days: int = 365
) -> DataFrame:
    """Match each HIV-positive screening to the latest numeric viral load on or before its date."""
    sources = open_sources(spark, data)
    statuses = screenings(sources, clinical.hiv_status())
    hiv_positive = statuses.filter(F.col("hiv_status") == clinical.POSITIVE)
    viral_loads = sources["flat_lab_obs"].select(
        "person_id",
        *LAB_ORDER,
        F.to_date("test_datetime").alias("day"),
        as_number(packed.first_value(concepts.VIRAL_LOAD), "int").alias("viral_load"),
    )
    return asof_join(
        materialize(
            hiv_positive.select("encounter_id", "person_id", "day"), "hiv-positive"
        ),
        viral_loads.filter("viral_load >= 0"),
        by=["person_id"],
        on="day",
        direction="backward",
        ties=LAB_ORDER,
        within=timedelta(days=within_days),
    ).selectExpr(
        "encounter_id",
        "person_id",
        "match.encounter_id AS lab_encounter_id",
        "match.viral_load AS viral_load",
        "datediff(day, match.day) AS days_before",
    )


def hpv_result_audit(
    spark: SparkSession, data: Input, *, within_days: int = 60
) -> DataFrame:
    """Compare the report table's HPV results with lab results by year to quantify a known bug.

    ``hpv_test_result`` reads the VIA question, so it shows results for screenings that had no HPV
    test and none for many that had one. ``laboratory`` is the patient's first HPV result within
    ``within_days`` of the screening.
    """
    sources = open_sources(spark, data)
    encounters = screenings(
        sources,
        packed.has_answer(concepts.SCREENING_METHOD, concepts.HPV_TEST).alias(
            "hpv_tested"
        ),
        packed.decode_answer(
            CURRENT.field("hpv_test_result").concept, HPV_RESULTS
        ).alias("reported"),
    )
    results = sources["flat_lab_obs"].select(
        "person_id",
        *LAB_ORDER,
        F.to_date("test_datetime").alias("day"),
        packed.decode_answer(concepts.HPV_TEST, HPV_RESULTS).alias("laboratory"),
    )
    matched = asof_join(
        materialize(encounters, "hpv-screenings"),
        results.filter("laboratory IS NOT NULL"),
        by=["person_id"],
        on="day",
        direction="forward",
        ties=LAB_ORDER,
        within=timedelta(days=within_days),
    )
    year = F.year("day").alias("screening_year")
    grouped = matched.groupBy(year, "hpv_tested", "reported", "match.laboratory")
    return grouped.agg(F.count("*").alias("screenings")).fillna("none")
