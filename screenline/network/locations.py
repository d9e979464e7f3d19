"""Patient transfers between locations and metrics rolled up the reporting hierarchy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.functions import clinical
from screenline.functions.aggregates import sum_or_zero
from screenline.operators.encounters import (
    get_reportable_encounters,
    screenings,
    with_next_visit,
)
from screenline.operators.graphs import ancestors, page_rank
from screenline.operators.skew import lookup_join
from screenline.sources import Input, open_sources
from screenline.storage import materialize


def _aggregate_transfers(visits: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate consecutive visits at different locations by origin and destination."""
    return (
        with_next_visit(visits)
        .filter("location_id != next_visit.location_id")
        .groupBy(
            F.col("location_id").alias("from_location_id"),
            F.col("next_visit.location_id").alias("to_location_id"),
        )
        .agg(*agg_exprs)
    )


def location_transfers(spark: SparkSession, data: Input) -> DataFrame:
    """Summarise patient transfers between locations across consecutive visits."""
    return _aggregate_transfers(
        get_reportable_encounters(open_sources(spark, data), clinical.via_result()),
        F.count("*").alias("moves"),
        F.count_distinct("person_id").alias("patients"),
        F.count_if(clinical.is_abnormal()).alias("after_abnormal"),
        F.avg(F.datediff("next_visit.day", "day")).alias("mean_days"),
    )


def referral_hub_rank(spark: SparkSession, data: Input) -> DataFrame:
    """Score locations by PageRank on the patient transfer graph to identify referral hubs."""
    sources = open_sources(spark, data)
    transfers = _aggregate_transfers(
        get_reportable_encounters(sources), F.count_distinct("person_id")
    )
    edges = materialize(transfers.toDF("source", "target", "weight"), "flows")
    scores = page_rank(sources["locations"].selectExpr("location_id AS node"), edges)
    inflows = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("inflow")
    )
    return scores.join(inflows, "node", "left").selectExpr(
        "node AS location_id", "coalesce(inflow, 0) AS inflow", "score"
    )


def location_hierarchy_rollup(spark: SparkSession, data: Input) -> DataFrame:
    """Aggregate screening metrics over each location's area: itself and all its descendants."""
    sources = open_sources(spark, data)
    locations = sources["locations"]
    closure = ancestors(
        locations.selectExpr("location_id AS node", "parent_location_id AS parent")
    )
    attendances = (
        screenings(sources, clinical.via_result())
        .groupBy(F.col("location_id").alias("node"), "person_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(clinical.is_abnormal()).alias("abnormal"),
        )
    )
    metrics = (
        lookup_join(
            materialize(attendances, "attendances"), closure, "node", row_id="person_id"
        )
        .groupBy("ancestor")
        .agg(
            sum_or_zero("n", F.col("node") == F.col("ancestor")).alias(
                "own_screenings"
            ),
            F.sum("n").alias("area_screenings"),
            F.sum("abnormal").alias("area_abnormal"),
            F.count_distinct("person_id").alias("area_patients"),
        )
    )
    return (
        closure.groupBy("ancestor")
        .agg(F.count("*").alias("area_locations"))
        .join(metrics, "ancestor", "left")
        .fillna(0)
        .withColumnRenamed("ancestor", "location_id")
        .join(locations, "location_id", "left_semi")
    )
