"""Checks for malformed observations, failed type casts and conflicting answers."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.catalog import CURRENT
from screenline.catalog.fields import TIME, CodedField, Reading, ValueField
from screenline.functions import packed
from screenline.functions.clinical import is_form
from screenline.functions.values import NUMBER_PATTERN, as_type
from screenline.operators.encounters import read_encounters
from screenline.operators.observations import group_values_by_concept
from screenline.plans.warehouse import Warehouse
from screenline.programme import SCREENING
from screenline.sources import Input, open_sources

SINGLE_CHOICE_FIELDS = (
    "via_or_via_vili_test_result",
    "hiv_status",
    "prior_via_result",
    "pregnancy_status",
    "prior_via_done",
)


def malformed_observations(spark: SparkSession, data: Input) -> DataFrame:
    """Find packed string segments that were truncated or split by a delimiter in free text."""
    body = F.substr("piece", F.instr("piece", "=") + 1)
    value = F.left(body, F.length(body) - len(packed.BOUNDARY))
    problem = (
        F.when(~F.col("piece").rlike(packed.TOKEN_PREFIX_PATTERN), "no_concept")
        .when(~body.endswith(packed.BOUNDARY), "unclosed")
        .when(value.contains(packed.BOUNDARY), "inner_boundary")
    )
    return (
        open_sources(spark, data)["flat_obs"]
        .filter("obs != ''")
        .select(
            "encounter_id", F.posexplode(packed.pieces()).alias("piece_no", "piece")
        )
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )


def rejected_values(
    spark: SparkSession, data: Input, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the numbers and dates that become null when cast to their report column type."""
    typed_fields = [
        field
        for field in CURRENT.fields
        if isinstance(field, ValueField) and field.reading is Reading.FIRST
    ]
    raw_text = F.col("raw_text")

    def check_cast(sql_type: str) -> Column:
        field_conditions = (
            (F.col("concept") == str(field.concept)) & is_form(*field.forms)
            for field in typed_fields
            if field.sql_type == sql_type
        )
        reason = F.when(raw_text == "", "empty")
        if sql_type != TIME:
            reason = reason.when(raw_text.rlike(NUMBER_PATTERN), "out_of_range")
        cast_failed = (
            reduce(or_, field_conditions) & as_type(raw_text, sql_type).isNull()
        )
        return F.when(cast_failed, reason.otherwise("malformed"))

    values = group_values_by_concept(
        read_encounters(open_sources(spark, data)),
        "encounter_id",
        "encounter_type",
        concepts=dict.fromkeys(field.concept for field in typed_fields),
    )
    reason = F.coalesce(
        *map(check_cast, dict.fromkeys(field.sql_type for field in typed_fields))
    )
    rejected = (
        values.withColumn("raw_text", F.get("values", 0))
        .select("encounter_id", "concept", "raw_text", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )
    return Warehouse.at(spark, output_dir).publish("rejected_values", rejected)


def conflicting_answers(spark: SparkSession, data: Input) -> DataFrame:
    """Find screening forms with multiple answers to a single-choice question.

    The report table silently uses ``reported_answer``, which may not be the one entered first.
    """

    def extract_answers(field: CodedField) -> Column:
        positions = (
            f"struct(instr(obs, '{packed.token(field.concept, answer)}') AS at, {answer} AS answer)"
            for answer in field.answers
        )
        matches = F.expr(
            f"filter(array({', '.join(positions)}), place -> place.at > 0)"
        )
        return F.struct(
            F.lit(str(field.concept)).alias("concept"), matches.alias("given")
        )

    questions = F.array(
        *(extract_answers(CURRENT.field(name)) for name in SINGLE_CHOICE_FIELDS)
    )
    return (
        read_encounters(open_sources(spark, data), SCREENING)
        .select("encounter_id", "person_id", F.inline(questions))
        .filter("size(given) > 1")
        .selectExpr(
            "encounter_id",
            "concept",
            "person_id",
            "array_join(CAST(given.answer AS array<string>), ',') AS answers",
            "given[0].answer AS reported_answer",
            "array_min(given).answer AS entered_first",
        )
    )
