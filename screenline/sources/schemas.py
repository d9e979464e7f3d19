"""Declared schemas of the source tables. All timestamps are wall-clock times with no time zone."""

from functools import cache

from pyspark.sql.types import StructType

_ENCOUNTER_SCHEMA = """
    encounter_id bigint NOT NULL, person_id bigint NOT NULL, visit_id bigint,
    encounter_datetime timestamp_ntz NOT NULL, encounter_type int NOT NULL, location_id bigint,
    obs string, obs_datetimes string, max_date_created timestamp_ntz
"""

TABLES = {
    "flat_obs": _ENCOUNTER_SCHEMA,
    "flat_obs_changes": f"""
        change_id bigint NOT NULL, changed_at timestamp_ntz NOT NULL, deleted boolean NOT NULL,
        {_ENCOUNTER_SCHEMA}
    """,
    "encounter": """
        encounter_id bigint NOT NULL, patient_id bigint NOT NULL, date_changed timestamp_ntz
    """,
    "flat_lab_obs": """
        encounter_id bigint NOT NULL, person_id bigint NOT NULL,
        test_datetime timestamp_ntz NOT NULL, encounter_type int, obs string,
        max_date_created timestamp_ntz
    """,
    "flat_orders": """
        encounter_id bigint NOT NULL, person_id bigint NOT NULL, orders string,
        max_date_created timestamp_ntz
    """,
    "person": """
        person_id bigint NOT NULL, gender string, birthdate date, death_date timestamp_ntz,
        date_changed timestamp_ntz, date_voided timestamp_ntz
    """,
    "person_attribute": """
        person_id bigint NOT NULL, person_attribute_type_id int NOT NULL, value string,
        voided int NOT NULL
    """,
    "locations": """
        location_id bigint NOT NULL, uuid string NOT NULL, location_name string,
        parent_location_id bigint
    """,
    "flat_log": """
        started_at timestamp_ntz, date_updated timestamp_ntz, table_name string, seconds int
    """,
    "build_queue": "person_id bigint",
    "sync_queue": "person_id bigint NOT NULL",
}

# Primary key column of each table that has one.
KEYS = {
    "flat_obs": "encounter_id",
    "encounter": "encounter_id",
    "flat_lab_obs": "encounter_id",
    "flat_orders": "encounter_id",
    "person": "person_id",
    "locations": "location_id",
}


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(TABLES[table])
