"""Profile form usage, field completeness and catalog coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.catalog import CURRENT
from screenline.catalog.fields import CodedField
from screenline.functions import packed
from screenline.functions.aggregates import sum_or_zero
from screenline.operators.decode import decode_fields
from screenline.operators.encounters import (
    HEADER_COLUMNS,
    read_encounters,
    filter_reportable,
)
from screenline.programme import SCREENING
from screenline.sources import Input, open_sources

# Screening form concepts that are checked for answers missing from the catalog.
MONITORED_CONCEPTS = (1839, 1834, 6709, 9434, 7484, 7490, 7423, 7479, 10380, 7500)


def unmapped_answers(spark: SparkSession, data: Input) -> DataFrame:
    """Return screening form answers that have no decoding rule in the current revision.

    ``extends_known`` flags answers that prefix matching would mistake for a known answer.
    """
    known_answers = [
        (field.concept, answer)
        for field in CURRENT.fields_on(SCREENING)
        if isinstance(field, CodedField) and field.concept in MONITORED_CONCEPTS
        for answer in field.answers
    ]
    known_pattern = "|".join(f"{concept}={answer}" for concept, answer in known_answers)
    known_tokens = F.lit(
        [packed.token(concept, answer) for concept, answer in known_answers]
    )
    unknown_tokens = F.array_except(
        packed.tokens("obs", MONITORED_CONCEPTS), known_tokens
    )
    candidate_answer = F.explode(
        F.array_distinct(F.transform(unknown_tokens, packed.unwrapped))
    )
    answer = F.col("answer")
    day = F.to_date("encounter_datetime")
    return (
        read_encounters(open_sources(spark, data), SCREENING)
        .select("encounter_datetime", candidate_answer.alias("answer"))
        .filter(~answer.rlike(rf"\A(?:{known_pattern})\z"))
        .withColumns(packed.split_concept_value("answer"))
        .groupBy("concept", "value")
        .agg(
            F.count("*").alias("encounters"),
            F.min(day).alias("first_seen"),
            F.max(day).alias("last_seen"),
            F.max(answer.rlike(rf"\A(?:{known_pattern})")).alias("extends_known"),
        )
    )


def field_completeness(spark: SparkSession, data: Input) -> DataFrame:
    """Return the non-null rate of each decoded column in the current report table, by year."""
    sources = open_sources(spark, data)
    field_names = tuple(field.name for field in CURRENT.fields)
    field_forms = tuple(field.forms[0] for field in CURRENT.fields)
    # Carry one small array of non-null flags through the joins instead of all 69 values.
    flags_df = decode_fields(read_encounters(sources), CURRENT.fields).selectExpr(
        *HEADER_COLUMNS,
        f"array({', '.join(f'{name} IS NOT NULL' for name in field_names)}) AS flags",
    )
    counts_sql = ", ".join(
        f"count_if(get(flags, {index}))" for index in range(len(field_names))
    )
    return (
        filter_reportable(flags_df, sources)
        .groupBy("encounter_type", F.year("encounter_datetime").alias("encounter_year"))
        .agg(F.count("*").alias("encounters"), F.expr(f"array({counts_sql}) AS counts"))
        .selectExpr("*", "posexplode(counts) AS (place, filled)")
        .filter(f"encounter_type = array{field_forms}[place]")
        .selectExpr(
            f"array{field_names}[place] AS field_name",
            "encounter_year",
            "encounters",
            "filled",
            "filled / encounters AS filled_share",
        )
    )


def concept_usage(spark: SparkSession, data: Input) -> DataFrame:
    """Return usage counts, repeat counts and the most frequent value per form type and concept."""
    encounters_df = open_sources(spark, data)["flat_obs"]
    # Sorting an encounter's tokens makes those of the same concept adjacent. First occurrences then
    # count encounters, and second occurrences count encounters that repeat the concept. Both counts
    # are additive, so encounter ids do not need to be shuffled.
    same_concept_sql = "startswith(get(sorted, place - {}), substring_index(token, '=', 1) || '=') IS TRUE"
    value_counts_df = (
        encounters_df.select(
            "encounter_type", F.sort_array(packed.tokens()).alias("sorted")
        )
        .select("*", F.posexplode_outer("sorted").alias("place", "token"))
        .filter("token IS NOT NULL")
        .groupBy("encounter_type", packed.unwrapped("token").alias("answer"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"count_if({same_concept_sql.format(1)}) AS after_first"),
            F.expr(f"count_if({same_concept_sql.format(2)}) AS after_second"),
        )
        .withColumns(packed.split_concept_value("answer"))
    )
    concept_stats_df = value_counts_df.groupBy("encounter_type", "concept").agg(
        F.expr("sum(n) AS tokens"),
        F.expr("sum(n - after_first) AS encounters"),
        F.expr("sum(after_first - after_second) AS repeating_encounters"),
        F.expr("count(*) AS distinct_values"),
        F.expr("min(struct(-n, value)).value AS top_value"),
    )
    form_counts_df = encounters_df.groupBy("encounter_type").agg(
        F.count("*").alias("forms")
    )
    return concept_stats_df.join(form_counts_df, "encounter_type").selectExpr(
        "encounter_type",
        "concept",
        "tokens",
        "encounters",
        "repeating_encounters",
        "encounters / forms AS form_share",
        "distinct_values",
        "top_value",
    )


def frequent_answers(
    spark: SparkSession, data: Input, *, one_in: int = 1000
) -> DataFrame:
    """Return the concept-value pairs that make up at least ``1 / one_in`` of all observations.

    Despite its name, ``tokens_estimate`` is exact. Map-side aggregation reduces coded answers and
    dates to a few thousand rows per task before the shuffle, so a sketch would save little. Raw
    pieces are counted first so that only the distinct ones are parsed.
    """
    counts_df = (
        open_sources(spark, data)["flat_obs"]
        .select(F.explode(packed.pieces()).alias("piece"))
        .groupBy("piece")
        .count()
        .groupBy(packed.unwrapped("piece").alias("answer"))
        .agg(
            sum_or_zero(
                "count", F.col("piece").rlike(packed.TOKEN_PREFIX_PATTERN)
            ).alias("tokens_estimate")
        )
        .filter("tokens_estimate > 0")
    )
    total_tokens = counts_df.agg(F.sum("tokens_estimate")).scalar()
    return (
        counts_df.withColumns(
            packed.split_concept_value("answer") | {"total_tokens": total_tokens}
        )
        .filter(F.col("tokens_estimate") * one_in >= F.col("total_tokens"))
        .select("concept", "value", "tokens_estimate", "total_tokens")
    )
