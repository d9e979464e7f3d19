"""Patient histories aggregated into summaries, status periods, episodes and transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline.functions import clinical
from screenline.functions.aggregates import VISIT_ORDER, earliest_visit, latest
from screenline.operators.encounters import (
    get_reportable_encounters,
    screenings,
    with_next_visit,
)
from screenline.operators.ranks import MEDIAN_AND_P90_DAYS, summarise_days
from screenline.operators.sequences import Sequences
from screenline.sources import Input, open_sources
from screenline.storage import materialize


def patient_summary(spark: SparkSession, data: Input) -> DataFrame:
    """Return one row per patient with visit counts and the latest known results."""
    encounters = get_reportable_encounters(
        open_sources(spark, data),
        clinical.via_result(),
        clinical.hiv_status(),
        clinical.treated(),
        clinical.return_date(),
    )
    last_visit = latest("location_id", "return_date")
    last_known_results = (
        latest(name, where=F.col(name).isNotNull())[name].alias(f"last_{name}")
        for name in ("via_result", "hiv_status")
    )
    return encounters.groupBy("person_id").agg(
        *clinical.count_visits_by_form(),
        F.min("encounter_datetime").alias("first_seen"),
        F.max("encounter_datetime").alias("last_seen"),
        last_visit.location_id.alias("last_location_id"),
        last_visit.return_date.alias("return_date"),
        *last_known_results,
        F.max("via_result").alias("worst_via_result"),
        F.expr("max(day) FILTER (WHERE treated) AS last_treated_on"),
    )


def hiv_status_history(spark: SparkSession, data: Input) -> DataFrame:
    """Return each patient's HIV status periods; ``reverted`` flags a negative after a positive."""
    encounters = screenings(open_sources(spark, data), clinical.hiv_status())
    statuses = materialize(
        encounters.select("person_id", *VISIT_ORDER, "hiv_status"), "hiv-status"
    )
    known_statuses = statuses.filter(
        F.col("hiv_status").isin(clinical.NEGATIVE, clinical.POSITIVE)
    )
    with_neighbours = Sequences.of(known_statuses, "person_id", VISIT_ORDER).annotate(
        before={"previous": F.col("hiv_status")},
        after={"following": F.struct("hiv_status", "encounter_datetime")},
        running={"place": F.lit(1)},
    )
    is_period_start = F.expr("NOT hiv_status <=> previous")
    period_end = F.expr(
        "if(hiv_status <=> following.hiv_status, NULL, struct(place, following.encounter_datetime))"
    )
    periods = with_neighbours.annotate(
        after={"next_closing": period_end},
        running={"period": is_period_start.cast("int")},
    )
    return (
        periods.rows.filter(is_period_start)
        .withColumn("closing", F.coalesce(period_end, "next_closing"))
        .selectExpr(
            "person_id",
            "CAST(period AS int) AS period_no",
            "hiv_status",
            "encounter_datetime AS valid_from",
            "closing.encounter_datetime AS valid_to",
            "closing.place - place + 1 AS screenings",
            f"previous <=> {clinical.POSITIVE} AS reverted",
        )
    )


def care_episodes(spark: SparkSession, data: Input, *, gap_days: int = 90) -> DataFrame:
    """Sessionise each patient's encounters into episodes, splitting on gaps over ``gap_days``."""
    encounters = get_reportable_encounters(
        open_sources(spark, data), clinical.via_result(), clinical.treated()
    )
    # Gaps are measured in days, so pre-aggregate by day. This bounds each window partition to one
    # row per calendar day, and each row's location set to the total number of locations.
    patient_days = encounters.groupBy("person_id", "day").agg(
        earliest_visit("encounter_type").alias("opening"),
        latest("encounter_type").alias("closing"),
        F.count("*").alias("encounters"),
        F.collect_set("location_id").alias("locations"),
        F.max(clinical.is_abnormal()).alias("abnormal"),
        F.max("treated").alias("treated"),
    )
    patient_window = Window.partitionBy("person_id").orderBy("day")
    is_same_episode = F.datediff("day", F.lag("day").over(patient_window)) <= gap_days
    return (
        patient_days.withColumn("opens", F.when(is_same_episode, 0).otherwise(1))
        .withColumn("episode_no", F.sum("opens").over(patient_window).cast("int"))
        .groupBy("person_id", "episode_no")
        .agg(
            F.expr("min(opening).encounter_datetime AS started_at"),
            F.expr("max(closing).encounter_datetime AS ended_at"),
            F.expr("sum(encounters) AS encounters"),
            F.expr(
                "size(array_distinct(flatten(collect_list(locations)))) AS locations_visited"
            ),
            F.expr("min(opening).encounter_type AS first_type"),
            F.expr("max(closing).encounter_type AS last_type"),
            F.expr("max(abnormal) AS abnormal"),
            F.expr("max(treated) AS treated"),
        )
    )


def encounter_transitions(spark: SparkSession, data: Input) -> DataFrame:
    """Summarise encounter type transitions and their gaps in days; type 0 means no next visit."""
    transitions = with_next_visit(
        get_reportable_encounters(open_sources(spark, data))
    ).selectExpr(
        "encounter_type AS from_type",
        "coalesce(next_visit.encounter_type, 0) AS to_type",
        "datediff(next_visit.day, day) AS days",
    )
    summary = summarise_days(
        transitions,
        ["from_type", "to_type"],
        MEDIAN_AND_P90_DAYS,
        F.expr("sum(n) AS transitions"),
        F.expr("sum(n * days) / sum(n) AS mean_days"),
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_type")
    )
    return summary.withColumn("share", share).select(
        "from_type",
        "to_type",
        "transitions",
        "share",
        "mean_days",
        *MEDIAN_AND_P90_DAYS,
    )
