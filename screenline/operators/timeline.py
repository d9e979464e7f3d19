"""Patient timelines: ordered encounters and lab results, with previous and next event columns."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenline.catalog.fields import Profile
from screenline.functions.clinical import is_form
from screenline.operators.decode import decode_fields
from screenline.operators.sequences import Sequences
from screenline.programme import CLINICAL_FORMS
from screenline.sources import Sources

TIMELINE_ORDER = ("day", "sort_index", "encounter_datetime", "encounter_id")
LAB_SORT_INDEX = 1

# Maps each neighbour column to its SQL type and its source field in the adjacent event or nearest
# clinical visit. Each column has a ``prev_`` and a ``next_`` variant.
NEIGHBOUR_FACTS = {
    "encounter_datetime": ("timestamp_ntz", "event.encounter_datetime"),
    "encounter_type": ("int", "event.encounter_type"),
    "clinical_datetime": ("timestamp_ntz", "visit.encounter_datetime"),
    "clinical_location_id": ("bigint", "visit.location_id"),
    "clinical_rtc_date": ("timestamp_ntz", "visit.rtc_date"),
}
NEIGHBOUR_TYPES = {
    f"{prefix}_{name}": sql_type
    for name, (sql_type, _) in NEIGHBOUR_FACTS.items()
    for prefix in ("prev", "next")
}


@dataclass(frozen=True)
class EncounterClasses:
    """The encounter types included in the timeline and their sort order within a day.

    Labs come first, then ``other`` forms such as triage, then ``clinical`` visits, and finally
    ``non_clinical`` forms such as outreach notes. Only clinical encounters count as visits.
    """

    clinical: tuple[int, ...] = CLINICAL_FORMS
    non_clinical: tuple[int, ...] = ()
    other: tuple[int, ...] = ()

    def includes(self) -> Column:
        """Return whether an encounter is included in the timeline."""
        return is_form(*self.clinical, *self.non_clinical, *self.other)

    def is_clinical(self) -> Column:
        """Return whether an encounter is a clinical visit."""
        return is_form(*self.clinical).alias("is_clinical")

    def sort_index(self) -> Column:
        """Return an encounter's sort priority within its day."""
        return (
            F.when(is_form(*self.non_clinical), 20)
            .when(is_form(*self.clinical), 10)
            .when(is_form(*self.other), 5)
            .otherwise(LAB_SORT_INDEX)
            .alias("sort_index")
        )


PROGRAMME_CLASSES = EncounterClasses()


def to_encounter_events(encounters: DataFrame, classes: EncounterClasses) -> DataFrame:
    """Convert encounters to timeline events."""
    included = encounters.filter(classes.includes()).drop("max_date_created")
    return included.select("*", classes.is_clinical(), classes.sort_index())


def to_lab_events(labs: DataFrame) -> DataFrame:
    """Convert lab results to timeline events, with no visit, location or observations to decode."""
    return labs.selectExpr(
        "encounter_id",
        "person_id",
        "CAST(NULL AS bigint) AS visit_id",
        "test_datetime AS encounter_datetime",
        "encounter_type",
        "CAST(NULL AS bigint) AS location_id",
        "false AS is_clinical",
        f"{LAB_SORT_INDEX} AS sort_index",
    )


def build_timeline_events(
    sources: Sources, classes: EncounterClasses = PROGRAMME_CLASSES
) -> DataFrame:
    """Union the encounters and lab results of all persons, without deduplicating."""
    encounters = to_encounter_events(sources["flat_obs"], classes)
    events = encounters.unionByName(
        to_lab_events(sources["flat_lab_obs"]), allowMissingColumns=True
    )
    return events.withColumn("day", F.to_date("encounter_datetime"))


def build_timelines(events: DataFrame) -> Sequences:
    """Order each person's events by day and class, so lab results precede same-day visits."""
    return Sequences.of(events, "person_id", TIMELINE_ORDER)


def with_rtc_date(events: DataFrame, profile: Profile) -> DataFrame:
    """Decode the profile's return date field as ``rtc_date``, for use in the neighbour columns."""
    return decode_fields(
        events, [replace(profile.field(profile.return_field), name="rtc_date")]
    )


def with_neighbour_columns(timelines: Sequences) -> Sequences:
    """Add the ``NEIGHBOUR_TYPES`` columns to timelines that have an ``rtc_date``.

    A visit's time, location and return date are wrapped in one struct so they come from the same
    row. A separate lag or lead would skip a null return date and take it from another visit.
    """
    event = F.expr("struct(encounter_datetime, encounter_type)")
    visit = F.expr(
        "if(is_clinical, struct(encounter_datetime, location_id, rtc_date), NULL)"
    )
    annotated = timelines.annotate(
        before={"prev_event": event, "prev_visit": visit},
        after={"next_event": event, "next_visit": visit},
    )
    neighbour_cols = (
        f"{prefix}_{source_field} AS {prefix}_{name}"
        for name, (_, source_field) in NEIGHBOUR_FACTS.items()
        for prefix in ("prev", "next")
    )
    return replace(
        annotated,
        sliced=annotated.sliced.selectExpr(*timelines.sliced.columns, *neighbour_cols),
    )
