"""Decode catalog fields into typed columns."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenline.catalog.fields import CodedField, Field, Reading, ValueField
from screenline.functions import packed
from screenline.functions.clinical import is_form
from screenline.functions.values import as_time, as_type, as_unsigned

_ANSWERS = "_answers"
_ANSWERED = "_answered"
_TOKENS = "_tokens"


def decode_fields(encounters: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add one typed column per field.

    Each packed string is parsed once into its coded answers and the required value tokens, and the
    fields are decoded from those intermediate columns. Catalyst prunes any unused columns.
    """
    concepts = dict.fromkeys(
        field.concept for field in fields if isinstance(field, ValueField)
    )
    parsed = encounters.select(
        "*",
        packed.given_answers().alias(_ANSWERS),
        packed.tokens("obs", concepts).alias(_TOKENS),
    )
    concept_hashes = F.expr(
        f"transform({_ANSWERS}, answer -> hash(substring_index(answer, '=', 1)))"
    )
    input_cols = F.expr(f"* EXCEPT ({_ANSWERS}, {_ANSWERED}, {_TOKENS})")
    return parsed.withColumn(_ANSWERED, concept_hashes).select(
        input_cols, *map(_decode_field, fields)
    )


def prune_obs_datetimes(encounters: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Prune ``obs_datetimes`` to the tokens that the fields read, which halves the row size."""
    concepts = dict.fromkeys(
        field.concept
        for field in fields
        if isinstance(field, ValueField) and field.reading is Reading.OBSERVED_AT
    )
    if not concepts:
        return encounters.withColumn("obs_datetimes", F.lit(None).cast("string"))
    pruned = F.array_join(packed.tokens("obs_datetimes", concepts), packed.SEPARATOR)
    return encounters.withColumn("obs_datetimes", pruned)


@cache
def _decode_field(field: Field) -> Column:
    if isinstance(field, CodedField):
        value = _decode_coded_answer(field, field.answers)
        off_form_value = _off_form_code(field)
    elif isinstance(field, ValueField):
        value = _extract_value(field)
        off_form_value = None
    else:
        value, off_form_value = F.lit(None), None
    if field.forms:
        value = F.when(is_form(*field.forms), value)
        if off_form_value is not None:
            value = value.otherwise(off_form_value)
    return value.cast(field.sql_type).alias(field.name)


def _decode_coded_answer(field: CodedField, answers: Sequence[int]) -> Column:
    codes = {answer: code for answer, code in field.rules if answer in answers}
    if field.by_prefix:
        return packed.decode_answer_by_prefix(field.concept, codes)
    code = packed.decode_answer(field.concept, codes, given=_ANSWERS)
    if field.forms:
        return code
    # Most forms do not include this question. Short-circuit on the concept hashes to avoid
    # comparing every rule with every answer.
    return F.when(F.expr(f"array_contains({_ANSWERED}, hash('{field.concept}'))"), code)


def _off_form_code(field: CodedField) -> Column | int | None:
    if field.on_any_form:
        return F.coalesce(
            _decode_coded_answer(field, field.on_any_form), F.lit(field.off_form)
        )
    return field.off_form


def _extract_value(field: ValueField) -> Column:
    match field.reading:
        case Reading.FIRST:
            value = as_type(
                packed.first_value(field.concept, among=_TOKENS), field.sql_type
            )
        case Reading.ALL:
            value = packed.all_values(field.concept, among=_TOKENS)
        case Reading.LEADING_DIGITS:
            value = as_unsigned(
                packed.first_value(field.concept, among=_TOKENS), field.sql_type
            )
        case Reading.OBSERVED_AT:
            value = as_time(packed.first_value(field.concept, "obs_datetimes"))
    return value if field.guard is None else F.when(packed.has_text(field.guard), value)
