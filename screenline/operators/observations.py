"""Explode packed observation strings into long format without a shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenline.functions import packed


def observations(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per token, with ``keep_cols``, position ``pos``, ``concept`` and ``value``."""
    return df.select(
        *keep_cols, F.posexplode(packed.tokens()).alias("pos", "token")
    ).select(
        *keep_cols,
        "pos",
        packed.concept_of("token").alias("concept"),
        packed.token_value("token").alias("value"),
    )


def group_values_by_concept(
    df: DataFrame, *keep_cols: str, concepts: Iterable[packed.Concept] | None = None
) -> DataFrame:
    """Return one row per concept on a form, with ``keep_cols``, ``concept`` and ordered ``values``.

    Each form's tokens are sorted by concept and split into contiguous groups, so the cost stays
    close to linear in the number of tokens.
    """

    def parse_token(token: Column, position: Column) -> Column:
        concept = packed.concept_of(token)
        value = packed.token_value(token)
        return F.struct(
            concept.alias("concept"), position.alias("pos"), value.alias("value")
        )

    def mark_group_start(token: Column, index: Column) -> Column:
        return F.when(
            ~token.concept.eqNullSafe(F.get("_sorted", index - 1).concept), index
        )

    def slice_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get("_starts", group_index + 1), F.array_size("_sorted"))
        return F.slice("_sorted", start + 1, end - start)

    sorted_tokens = F.sort_array(
        F.transform(packed.tokens("obs", concepts), parse_token)
    )
    return (
        df.select(*keep_cols, sorted_tokens.alias("_sorted"))
        .withColumn(
            "_starts", F.array_compact(F.transform("_sorted", mark_group_start))
        )
        .select(
            *keep_cols, F.explode(F.transform("_starts", slice_group)).alias("_run")
        )
        .selectExpr(*keep_cols, "_run[0].concept AS concept", "_run.value AS values")
    )
