"""Steps that decode packed strings into typed fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from screenline import concepts
from screenline.catalog import CURRENT, Profile
from screenline.catalog.fields import CodedField, Field, Reading, ValueField
from screenline.functions import clinical, packed
from screenline.operators.decode import decode_fields
from screenline.operators.encounters import read_encounters
from screenline.programme import PATHOLOGY, SCREENING
from screenline.sources import Input, open_sources

POSITIVE_ANSWER, NORMAL_ANSWER = 703, 1115


def has_answer(
    spark: SparkSession,
    data: Input,
    *,
    concept: int = concepts.VIA_RESULT,
    answer: int = POSITIVE_ANSWER,
) -> DataFrame:
    """Flag whether each encounter has exactly this answer for the concept."""
    return _select_encounter_columns(
        spark, data, found=packed.has_answer(concept, answer)
    )


def has_answer_prefix(
    spark: SparkSession,
    data: Input,
    *,
    concept: int = concepts.CERVIX_IMPRESSION,
    answer: int = NORMAL_ANSWER,
) -> DataFrame:
    """Flag whether each encounter has an answer id starting with ``answer`` for the concept."""
    return _select_encounter_columns(
        spark, data, found=packed.has_answer_prefix(concept, answer)
    )


def has_concept(
    spark: SparkSession, data: Input, *, concept: int = concepts.RETURN_DATE
) -> DataFrame:
    """Flag whether each encounter contains the concept."""
    return _select_encounter_columns(spark, data, found=packed.has_concept(concept))


def has_numeric(
    spark: SparkSession, data: Input, *, concept: int = concepts.VIRAL_LOAD
) -> DataFrame:
    """Flag whether each encounter has a value for the concept that starts with a digit."""
    return _select_encounter_columns(spark, data, found=packed.has_numeric(concept))


def extract_first(
    spark: SparkSession, data: Input, *, concept: int = concepts.ASSESSMENT_NOTES
) -> DataFrame:
    """Extract the concept's first value from each encounter as a raw string."""
    return _select_encounter_columns(
        spark, data, first_text=packed.first_value(concept)
    )


def gate_by_form(spark: SparkSession, data: Input) -> DataFrame:
    """Return each encounter's VIA answer before and after restricting it to the screening form."""
    via_answer = packed.decode_answer(concepts.VIA_RESULT, clinical.VIA_RESULTS).cast(
        "tinyint"
    )
    return _select_encounter_columns(
        spark, data, written=via_answer, via_result=clinical.via_result()
    )


def decode_coded(
    spark: SparkSession,
    data: Input,
    *,
    form: int = SCREENING,
    profile: Profile = CURRENT,
) -> DataFrame:
    """Decode the coded fields for each encounter on the given form."""
    fields = [
        field for field in profile.fields_on(form) if isinstance(field, CodedField)
    ]
    return _select_decoded_fields(
        read_encounters(open_sources(spark, data), form), fields
    )


def coerce_fields(
    spark: SparkSession, data: Input, *, profile: Profile = CURRENT
) -> DataFrame:
    """Parse the numeric and date/time fields of each clinical encounter."""
    fields = [
        field
        for field in profile.fields
        if isinstance(field, ValueField) and field.reading is not Reading.ALL
    ]
    return _select_decoded_fields(read_encounters(open_sources(spark, data)), fields)


def decode_form(
    spark: SparkSession,
    data: Input,
    *,
    form: int = PATHOLOGY,
    profile: Profile = CURRENT,
) -> DataFrame:
    """Decode all of a form's fields for each encounter on that form."""
    return _select_decoded_fields(
        read_encounters(open_sources(spark, data), form), profile.fields_on(form)
    )


def _select_encounter_columns(
    spark: SparkSession, data: Input, **columns: Column
) -> DataFrame:
    encounters = open_sources(spark, data)["flat_obs"]
    return encounters.withColumns(columns).select(
        "encounter_id", "encounter_type", *columns
    )


def _select_decoded_fields(encounters: DataFrame, fields: Sequence[Field]) -> DataFrame:
    return decode_fields(encounters, fields).select(
        "encounter_id", *(f.name for f in fields)
    )
