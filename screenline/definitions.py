"""Reference SQL that defines the expected output of each job.

A job's reference query is in ``sql/<job>.sql`` next to its module. It is written for DuckDB,
favours clarity over scalability, and reads the source tables by name. Tests validate the Spark job
against it. In a query, ``$name`` expands to the subquery in ``name.sql``, and
``$<profile>_fields`` expands to a profile's decoded columns.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from screenline.catalog import PROFILES, Profile
from screenline.catalog.fields import TEXT, TIME, CodedField, Field, Reading, ValueField

_PACKAGE = Path(__file__).parent
_TYPE_NAMES = {TEXT: "VARCHAR", TIME: "TIMESTAMP"}


def get_job_sql(job: Callable) -> str | None:
    """Return a batch or streaming job's expanded reference SQL, or ``None`` if it has none."""
    name = job.name if inspect.isclass(job) else job.__name__
    path = Path(inspect.getfile(job)).parent / "sql" / f"{name}.sql"
    return expand_sql_template(path.read_text(), path.parent) if path.exists() else None


def expand_sql_template(sql: str, search_dir: Path = _PACKAGE) -> str:
    """Recursively expand ``$name`` placeholders, searching ``search_dir`` and then the package."""

    def resolve_placeholder(match: re.Match) -> str:
        name = match[1]
        if profile := PROFILES.get(name.removesuffix("_fields")):
            return f"({expand_sql_template(_build_decoded_fields_sql(profile), search_dir)})"
        path, *_ = [
            *search_dir.glob(f"{name}.sql"),
            *_PACKAGE.glob(f"**/sql/{name}.sql"),
        ]
        return f"(\n{expand_sql_template(path.read_text(), path.parent)})"

    return re.sub(r"\$([a-z_]+)", resolve_placeholder, sql)


def _build_decoded_fields_sql(profile: Profile) -> str:
    """Build a query that decodes the profile's fields for each encounter.

    It also selects the concatenated ``decoded`` string and the ``rtc_date`` for adjacent visits.
    """
    columns = ",\n".join(
        f"{_build_field_sql(field)} AS {field.name}" for field in profile.fields
    )
    entries = (
        f"'{f.name}=' || {f.name}" for f in profile.fields if f.sql_type != "float"
    )
    map_query = (
        "SELECT encounter_id, map(list(concept), list(v)) AS {} FROM {} v GROUP BY ALL"
    )
    return f"""
        SELECT *, concat_ws('|', {", ".join(entries)}) AS decoded,
            {profile.return_field} AS rtc_date
        FROM (
            SELECT encounter_id, {columns}
            FROM flat_obs
            LEFT JOIN ({map_query.format("said", "$answers")}) USING (encounter_id)
            LEFT JOIN ({map_query.format("stamped", "$answer_times")}) USING (encounter_id)
        )
    """


def _build_field_sql(field: Field) -> str:
    form_filter = f"encounter_type IN {list(field.forms)}" if field.forms else "true"
    expr = "NULL"
    if isinstance(field, CodedField):
        terminator = "" if field.by_prefix else "!!"
        when_clauses = [
            f"WHEN {'true' if answer in field.on_any_form else form_filter}"
            f" AND obs LIKE '%!!{field.concept}={answer}{terminator}%' THEN {code}"
            for answer, code in field.rules
        ]
        if field.off_form is not None:
            when_clauses.append(f"WHEN NOT {form_filter} THEN {field.off_form}")
        expr = f"CASE {' '.join(when_clauses)} END"
    elif isinstance(field, ValueField):
        struct_field = {TEXT: "first_text", TIME: "as_time"}.get(
            field.sql_type, "as_number"
        )
        value = {
            Reading.FIRST: f"said['{field.concept}'].{struct_field}",
            Reading.ALL: f"said['{field.concept}'].all_text",
            Reading.LEADING_DIGITS: f"said['{field.concept}'].as_unsigned",
            Reading.OBSERVED_AT: f"stamped['{field.concept}'].as_time",
        }[field.reading]
        expr = f"CASE WHEN {form_filter} AND contains(obs, '{field.guard or ''}') THEN {value} END"
    return f"TRY_CAST({expr} AS {_TYPE_NAMES.get(field.sql_type, field.sql_type)})"
