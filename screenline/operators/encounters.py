"""Read encounters and filter them for reporting.

An encounter is *reportable* if it uses one of the programme's forms, belongs to a known person who
is not a test patient, and took place at a known location.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenline.functions.aggregates import VISIT_ORDER
from screenline.functions.clinical import is_form
from screenline.operators.cohorts import drop_test_patients
from screenline.operators.sequences import Sequences
from screenline.operators.skew import lookup_join
from screenline.programme import CLINICAL_FORMS, SCREENING
from screenline.sources import Sources
from screenline.storage import materialize

HEADER_COLUMNS = (
    "encounter_id",
    "person_id",
    "location_id",
    "encounter_type",
    "encounter_datetime",
)


def read_encounters(sources: Sources, *forms: int) -> DataFrame:
    """Read encounters filtered only by type, defaulting to the programme's three clinical forms."""
    return sources["flat_obs"].filter(is_form(*(forms or CLINICAL_FORMS)))


def patients(sources: Sources, *columns: str) -> DataFrame:
    """Return all persons except test patients. Deceased and voided persons are included."""
    persons = sources["person"].select("person_id", *columns)
    return drop_test_patients(persons, sources["person_attribute"])


def with_location_uuid(df: DataFrame, sources: Sources) -> DataFrame:
    """Add ``location_uuid``, dropping rows whose location is null or not in ``locations``."""
    locations = sources["locations"].selectExpr("location_id", "uuid AS location_uuid")
    return lookup_join(df, locations, "location_id")


def filter_known_locations(df: DataFrame, sources: Sources) -> DataFrame:
    """Keep encounters whose location exists in the ``locations`` table."""
    return lookup_join(
        df, sources["locations"].select("location_id"), "location_id", "left_semi"
    )


def filter_reportable(
    df: DataFrame, sources: Sources, person: Sequence[str] = ()
) -> DataFrame:
    """Keep encounters of :func:`patients` at known locations, adding the ``person`` columns."""
    how = "inner" if person else "left_semi"
    patient_encounters = lookup_join(df, patients(sources, *person), "person_id", how)
    return filter_known_locations(patient_encounters, sources)


def extract_form_facts(
    sources: Sources, *facts: Column | str, forms: Sequence[int] = CLINICAL_FORMS
) -> DataFrame:
    """Select each encounter's header columns, calendar ``day`` and the given form ``facts``."""
    day = F.to_date("encounter_datetime").alias("day")
    return read_encounters(sources, *forms).select(*HEADER_COLUMNS, day, *facts)


def get_reportable_encounters(
    sources: Sources,
    *facts: Column | str,
    forms: Sequence[int] = CLINICAL_FORMS,
    person: Sequence[str] = (),
) -> DataFrame:
    """Return :func:`extract_form_facts` for reportable encounters, with the ``person`` columns.

    Facts are extracted before any join, so the packed strings are never shuffled.
    """
    return filter_reportable(
        extract_form_facts(sources, *facts, forms=forms), sources, person
    )


def screenings(
    sources: Sources, *facts: Column | str, person: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`get_reportable_encounters` for the screening form only."""
    return get_reportable_encounters(sources, *facts, forms=[SCREENING], person=person)


def with_next_visit(visits: DataFrame) -> DataFrame:
    """Add ``next_visit``: the type, location and day of the patient's next encounter, or null."""
    lead_cols = {"next_visit": F.struct("encounter_type", "location_id", "day")}
    sequences = Sequences.of(materialize(visits, "visits"), "person_id", VISIT_ORDER)
    return sequences.annotate(after=lead_cols).rows
