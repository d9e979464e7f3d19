"""Cohort operations. A cohort is a DataFrame with one row per distinct ``person_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.operators.membership import KeyFilter
from screenline.operators.ranks import nth_smallest
from screenline.operators.skew import lookup_join
from screenline.programme import TEST_FLAG
from screenline.sources import Sources

PERSON_TABLES = ("person", "person_attribute")


def select_cohort(df: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``person_id`` values."""
    return df.select("person_id").filter("person_id IS NOT NULL").distinct()


def get_test_patients(attributes: DataFrame) -> DataFrame:
    """Return staff training records: ids with a non-voided ``true`` test flag, ignoring case."""
    test_flags = attributes.filter(
        rf"person_attribute_type_id = {TEST_FLAG} AND voided = 0 AND value RLIKE r'(?i)\Atrue\z'"
    )
    return test_flags.select("person_id").distinct()


def drop_test_patients(persons: DataFrame, attributes: DataFrame) -> DataFrame:
    """Remove test patients from a table with one row per person."""
    return exclude_persons(persons, get_test_patients(attributes))


def with_test_flag(persons: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add a ``test_patient`` flag to a table with one row per person."""
    return with_membership_flag(persons, get_test_patients(attributes), "test_patient")


def with_membership_flag(
    persons: DataFrame, members: DataFrame, flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether each person is in ``members``."""
    member_flags = members.select("person_id", F.lit(True).alias(flag_col))
    return persons.join(member_flags, "person_id", "left").fillna({flag_col: False})


def exclude_persons(persons: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the persons who are not in ``excluded``."""
    return persons.join(excluded, "person_id", "left_anti")


def rows_of(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter encounter, lab or report rows to the persons in the cohort."""
    prefiltered = KeyFilter.of(cohort, "person_id").narrow(df)
    return lookup_join(
        prefiltered, cohort.select("person_id"), "person_id", "left_semi"
    )


def prefilter_sources(sources: Sources, persons: DataFrame, *tables: str) -> Sources:
    """Apply a Bloom filter of ``persons`` to ``tables`` at scan time; false positives may pass."""
    bloom = KeyFilter.of(persons, "person_id")
    return sources.replace(
        **{name: bloom.narrow(sources.holding(name, persons)) for name in tables}
    )


def limit_cohort(cohort: DataFrame, limit: int | None) -> tuple[DataFrame, int | None]:
    """Return the ``limit`` persons with the smallest ids, and the largest id among them.

    If ``limit`` is ``None`` or exceeds the cohort size, return the whole cohort and ``None``.
    ``orderBy(...).limit(...)`` would move all selected rows to a single partition. Computing the
    cutoff id first turns the limit into a filter that each task applies independently.
    """
    cutoff_id = None if limit is None else nth_smallest(cohort, "person_id", limit)
    if cutoff_id is None:
        return cohort, None
    return cohort.filter(F.col("person_id") <= cutoff_id), cutoff_id
