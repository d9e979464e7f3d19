"""Compare report output across catalog revisions."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.catalog import BY_FORM, CURRENT, profile_named
from screenline.catalog.fields import CodedField
from screenline.functions import packed
from screenline.functions.clinical import is_form
from screenline.operators.decode import decode_fields
from screenline.operators.encounters import read_encounters, get_reportable_encounters
from screenline.plans.tables import store_report
from screenline.plans.warehouse import Warehouse
from screenline.programme import DYSPLASIA, RUN_DATE, SCREENING
from screenline.sources import Input, open_sources

# Questions coded differently in the two revisions, mapped to (by_form field, current field).
RECODED_QUESTIONS = {
    "visit_type": ("cur_visit_type_via", "cur_visit_type"),
    "plan": ("via_management_plan", "follow_up_plan"),
    "colposcopy": ("satisfactory_colposcopy", "dysp_satisfactory_colposcopy"),
    "lesion_size": ("cervical_lesion_size", "dysp_cervical_lesion_size"),
}
NOT_CODED = -1


def corrected_field_changes(
    spark: SparkSession,
    data: Input,
    *,
    output_dir: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Write the corrected version of the current report table and return every changed value."""
    sources = open_sources(spark, data)
    corrected_profile = profile_named("current_corrected")
    corrected_df = store_report(
        sources, Warehouse.at(spark, output_dir), corrected_profile, as_of
    )
    changed_fields = [
        field for field in CURRENT.fields if field not in corrected_profile.fields
    ]
    old_fields = [replace(field, name=f"old_{field.name}") for field in changed_fields]
    old_df = decode_fields(read_encounters(sources), old_fields).select(
        "encounter_id", *(field.name for field in old_fields)
    )
    stack_args = ", ".join(
        f"'{field.name}', old_{field.name}, {field.name}" for field in changed_fields
    )
    return (
        corrected_df.join(old_df, "encounter_id")
        .selectExpr(
            "encounter_id",
            f"stack({len(changed_fields)}, {stack_args}) AS (field_name, old_code, new_code)",
        )
        .filter("NOT old_code <=> new_code")
    )


def revision_comparison(spark: SparkSession, data: Input) -> DataFrame:
    """Cross-tabulate the codes two revisions assign to the same encounters; -1 means no code."""

    def decode_field(field: CodedField) -> Column:
        return F.coalesce(
            packed.decode_answer(field.concept, dict(field.rules)), F.lit(NOT_CODED)
        )

    def build_comparison(question: str, by_form_name: str, current_name: str) -> Column:
        codes = F.struct(
            F.lit(question).alias("question"),
            decode_field(BY_FORM.field(by_form_name)).alias("by_form_code"),
            decode_field(CURRENT.field(current_name)).alias("current_code"),
        )
        return F.when(is_form(*CURRENT.field(current_name).forms), codes)

    comparisons = F.array(
        *(build_comparison(name, *fields) for name, fields in RECODED_QUESTIONS.items())
    )
    return (
        get_reportable_encounters(
            open_sources(spark, data),
            comparisons.alias("asked"),
            forms=[SCREENING, DYSPLASIA],
        )
        .select(F.inline("asked"))
        .filter("question IS NOT NULL")
        .groupBy("question", "by_form_code", "current_code")
        .agg(F.count("*").alias("encounters"))
    )
