"""Maintenance jobs that modify stored tables outside a refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.catalog import CURRENT, Profile
from screenline.operators.changes import get_latest_changes
from screenline.operators.skew import lookup_join
from screenline.plans.tables import store_report
from screenline.plans.warehouse import Warehouse
from screenline.programme import RUN_DATE
from screenline.sources import Input, open_sources
from screenline.storage import Layout


def upsert_encounters(
    spark: SparkSession, data: Input, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the warehouse's copy of the encounter table.

    Returns the merged table; ``origin`` marks each encounter as unchanged from the source
    (``kept``), updated (``replaced``) or new (``inserted``). The merge is a single commit and is
    idempotent.
    """
    sources = open_sources(spark, data)
    encounters = sources["flat_obs"].withColumn("origin", F.lit("kept"))
    warehouse = Warehouse.at(spark, output_dir)
    table = warehouse.table(
        "encounters", encounters.schema, ["encounter_id"], Layout("encounter_id")
    )
    table.create(encounters)
    existing_keys = encounters.selectExpr("encounter_id", "'replaced' AS origin")
    latest_changes = get_latest_changes(sources["flat_obs_changes"])
    upserts = latest_changes.filter("NOT deleted").join(
        existing_keys, "encounter_id", "left"
    )
    table.merge(
        upserts.fillna({"origin": "inserted"}), deleted=latest_changes.filter("deleted")
    )
    return table.read()


def purge_voided_persons(
    spark: SparkSession,
    data: Input,
    *,
    output_dir: str | None = None,
    profile: Profile = CURRENT,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Delete voided persons from a report table and return deletion counts per location.

    A sync rebuilds voided persons but never removes them, so this job is needed to delete them.
    The table is built first if it does not exist in the warehouse.
    """
    sources = open_sources(spark, data)
    warehouse = Warehouse.at(spark, output_dir)
    table = warehouse.report(profile)
    before_purge = (
        table.read()
        if table.exists()
        else store_report(sources, warehouse, profile, as_of)
    )
    voided = sources["person"].filter("date_voided IS NOT NULL").select("person_id")
    warehouse.replace_patients(profile, voided, staged=[])

    encounters = before_purge.select("encounter_id", "person_id", "location_id")
    flagged = lookup_join(
        encounters, voided.withColumn("purged", F.col("person_id")), "person_id", "left"
    )
    deletion_counts = flagged.groupBy("location_id").agg(
        F.count("*").alias("rows_before"),
        F.count("purged").alias("rows_deleted"),
        F.count_distinct("purged").alias("persons_deleted"),
    )
    remaining_counts = (
        table.read().groupBy("location_id").agg(F.count("*").alias("rows_after"))
    )
    return deletion_counts.join(remaining_counts, "location_id", "left").fillna(
        {"rows_after": 0}
    )
