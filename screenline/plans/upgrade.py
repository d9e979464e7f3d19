"""In-place schema migration of a stored report table to another revision."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from screenline.catalog import Profile
from screenline.plans.report import build_report_rows
from screenline.plans.warehouse import Warehouse, source_watermark
from screenline.sources import Sources


def upgrade_report(
    sources: Sources,
    warehouse: Warehouse,
    old_profile: Profile,
    profile: Profile,
    as_of: date,
) -> DataFrame:
    """Migrate a profile's table from the schema of ``old_profile`` by rebuilding it.

    Codes may change meaning between revisions, so every value is decoded again. Readers see the old
    table until the new one is committed. If the two contain different encounters, the migration
    fails and leaves the old table in place; sync it and retry. Returns the :func:`field_changes`.
    """
    started_at = datetime.now(UTC)
    watermark = source_watermark(sources)
    table = warehouse.report(profile)
    version = table.version()
    before = warehouse.report(old_profile, profile.table_name).read()
    part = table.stage(
        build_report_rows(warehouse.as_streamed(sources, profile), profile, as_of)
    )
    after = table.read_staged(part)
    signed_counts = before.selectExpr("encounter_id", "1 AS n")
    signed_counts = signed_counts.union(after.selectExpr("encounter_id", "-1 AS n"))
    if (
        diffs := signed_counts.groupBy("encounter_id")
        .sum("n")
        .filter("`sum(n)` != 0")
        .count()
    ):
        raise RuntimeError(
            f"{profile.table_name} and its successor differ in {diffs} encounters"
        )
    table.reset_to(part, version)
    warehouse.log_run(profile, started_at, watermark)
    return field_changes(before, old_profile, after, profile)


def field_changes(
    before: DataFrame, old_profile: Profile, after: DataFrame, profile: Profile
) -> DataFrame:
    """Return the status, non-null counts and changed row count for each field of either profile."""
    old, new = (
        {field.name for field in revision.fields} for revision in (old_profile, profile)
    )

    def build_stats_sql(name: str) -> str:
        status = (
            "added" if name not in old else "dropped" if name not in new else "kept"
        )
        metrics = {
            "filled_before": (f"count(old.{name})", name in old),
            "filled_after": (f"count(new.{name})", name in new),
            "rows_changed": (
                f"count_if(old.{name} IS DISTINCT FROM new.{name})",
                status == "kept",
            ),
        }
        exprs = (
            f"{sql if valid else 'bigint(NULL)'} {c}"
            for c, (sql, valid) in metrics.items()
        )
        return (
            f"struct('{name}' AS field_name, '{status}' AS status, {', '.join(exprs)})"
        )

    joined = before.alias("old").join(after.alias("new"), "encounter_id")
    return joined.selectExpr(
        f"inline(array({', '.join(map(build_stats_sql, sorted(old | new)))}))"
    )
