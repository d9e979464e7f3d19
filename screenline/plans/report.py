"""Lazy plan for the report table: one decoded row per reportable encounter, with its neighbours."""

from datetime import UTC, date, datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenline.catalog import Profile
from screenline.functions.calendar import report_age
from screenline.operators import timeline
from screenline.operators.cohorts import prefilter_sources
from screenline.operators.decode import decode_fields, prune_obs_datetimes
from screenline.operators.encounters import patients, with_location_uuid
from screenline.sources import Sources

HEADER_TYPES = {
    "date_created": "timestamp",
    "person_id": "bigint",
    "encounter_id": "bigint",
    "encounter_type": "int",
    "encounter_datetime": "timestamp_ntz",
    "visit_id": "bigint",
    "location_id": "bigint",
    "location_uuid": "string",
    "uuid": "string",
    "age": "int",
}

# In the stored table, the neighbour columns are suffixed with the programme name.
NEIGHBOUR_SUFFIX = "_cervical_cancer_screening"


@cache
def report_schema(profile: Profile) -> StructType:
    """Return the schema of a profile's table: header, decoded field and neighbour columns."""
    types = (
        HEADER_TYPES
        | {field.name: field.sql_type for field in profile.fields}
        | {
            name + NEIGHBOUR_SUFFIX: dtype
            for name, dtype in timeline.NEIGHBOUR_TYPES.items()
        }
    )
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    )


def build_report_rows(
    sources: Sources,
    profile: Profile,
    as_of: date,
    *,
    cohort: DataFrame | None = None,
    run_time: datetime | None = None,
    classes: timeline.EncounterClasses = timeline.PROGRAMME_CLASSES,
) -> DataFrame:
    """Build the report rows for all patients, or only those in ``cohort``.

    A Bloom filter drops most non-cohort rows at scan time, before any parsing. A single shuffle is
    then reused for the exact cohort filter, the neighbour columns and the person join. Observations
    stay packed during the shuffle, and only output rows are decoded. Locations are joined after the
    neighbours are computed, because a visit at an unknown location still counts as a previous
    visit. ``age`` is the age on ``as_of``, and ``uuid`` is a copy of ``location_uuid``.
    """
    if cohort is not None:
        sources = prefilter_sources(
            sources, cohort, "flat_obs", "flat_lab_obs", "person"
        )
    events = timeline.with_rtc_date(
        timeline.build_timeline_events(sources, classes), profile
    )
    timelines = timeline.build_timelines(prune_obs_datetimes(events, profile.fields))
    persons = patients(sources, "birthdate")
    if cohort is not None:
        persons = persons.join(cohort, "person_id", "left_semi")
    with_neighbours = timeline.with_neighbour_columns(timelines).join(persons).rows

    # A plain literal would be inlined in the generated decoding code, forcing recompilation on
    # every run. An array lookup keeps the timestamp out of the generated code.
    run_time_array = F.array(F.lit(run_time or datetime.now(UTC)))
    written_at = F.get(run_time_array, F.isnull("encounter_id").cast("int"))
    with_header = with_location_uuid(with_neighbours, sources).withColumns(
        {
            "date_created": written_at,
            "uuid": F.col("location_uuid"),
            "age": report_age(as_of),
        }
    )
    return decode_fields(with_header, profile.fields).selectExpr(
        *HEADER_TYPES,
        f"* EXCEPT ({', '.join(with_header.columns)})",
        *(f"{name} AS {name}{NEIGHBOUR_SUFFIX}" for name in timeline.NEIGHBOUR_TYPES),
    )


def compact_view(report: DataFrame, profile: Profile) -> DataFrame:
    """Concatenate a report's non-null fields into one ``name=value|...`` string for readability.

    Float fields have no canonical string representation, so they remain separate columns.
    """
    float_cols = [field.name for field in profile.fields if field.sql_type == "float"]
    first, *rest = (
        f"'{field.name}=' || CAST({field.name} AS string)"
        for field in profile.fields
        if field.name not in float_cols
    )
    # One higher-order function call makes Spark split this projection into many short methods.
    # Whole-stage codegen would emit one method too large to JIT-compile, which is far slower.
    entries = ", ".join([f"filter(array({first}), entry -> entry IS NOT NULL)", *rest])
    return report.selectExpr(
        *(name for name in HEADER_TYPES if name != "date_created"),
        *float_cols,
        f"concat_ws('|', {entries}) AS decoded",
        *(f"{name}{NEIGHBOUR_SUFFIX} AS {name}" for name in timeline.NEIGHBOUR_TYPES),
    )


def visit_view(report: DataFrame, rebuilt_since: datetime | None = None) -> DataFrame:
    """Select the columns of the current profile that show the effect of a refresh.

    If ``rebuilt_since`` is given, add a ``rebuilt`` flag for rows written at or after that time.
    """
    datetime_cols = (
        name for name in timeline.NEIGHBOUR_TYPES if name.endswith("_datetime")
    )
    columns = [
        *("encounter_id", "person_id", "location_id", "encounter_datetime"),
        F.col("via_or_via_vili_test_result").alias("via_result"),
        *(F.col(name + NEIGHBOUR_SUFFIX).alias(name) for name in datetime_cols),
    ]
    if rebuilt_since is not None:
        columns.append((F.col("date_created") >= F.lit(rebuilt_since)).alias("rebuilt"))
    return report.select(*columns)
