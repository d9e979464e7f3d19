"""A second, consolidated report table with data quality corrections applied."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.catalog import CURRENT
from screenline.network.linkage import linked_patient_records
from screenline.operators.cohorts import exclude_persons, drop_test_patients
from screenline.operators.encounters import read_encounters
from screenline.operators.membership import bloom_anti_join
from screenline.operators.skew import lookup_join
from screenline.operators.timeline import NEIGHBOUR_TYPES
from screenline.plans.report import NEIGHBOUR_SUFFIX, build_report_rows, visit_view
from screenline.plans.warehouse import Warehouse
from screenline.programme import RUN_DATE
from screenline.quality import duplicates
from screenline.sources import Input, Sources, open_sources
from screenline.storage import materialize


def consolidate_patient_histories(
    spark: SparkSession,
    data: Input,
    *,
    output_dir: str | None = None,
    as_of: date = RUN_DATE
) -> DataFrame:
    """Publish deduplicated histories and return encounters with source and canonical person ids.

    Duplicate forms and lab results are dropped and listed in ``dropped_copies``. Duplicate patient
    registrations are merged and listed in ``merged_persons``. A record shared by several people
    keeps its encounters, but their previous and next visit columns are null. The result is stored
    as ``consolidated_histories`` with all columns of the current profile.
    """
    sources = open_sources(spark, data)
    warehouse = Warehouse.at(spark, output_dir)
    duplicate_forms = duplicates.duplicate_encounters(spark, sources).withColumn(
        "is_form", F.lit(True)
    )
    duplicate_labs = duplicates.duplicate_lab_results(spark, sources).withColumn(
        "is_form", F.lit(False)
    )
    dropped = warehouse.publish("dropped_copies", duplicate_forms.union(duplicate_labs))
    shared_records = duplicates.shared_person_records(spark, sources)
    shared_records = materialize(
        shared_records.selectExpr("person_id", "true AS shared"), "shared"
    )
    merge_map = warehouse.publish(
        "merged_persons", _build_person_merge_map(sources, shared_records)
    )

    def deduplicate_and_remap(df: DataFrame, duplicate_rows: DataFrame) -> DataFrame:
        deduplicated = bloom_anti_join(df, duplicate_rows, "encounter_id")
        mapped = lookup_join(deduplicated, merge_map, "person_id", "left")
        canonical_id = F.coalesce("owner_id", "person_id")
        return materialize(mapped.withColumn("person_id", canonical_id), "cleaned")

    consolidated = sources.replace(
        flat_obs=deduplicate_and_remap(
            read_encounters(sources), dropped.filter("is_form")
        ),
        flat_lab_obs=deduplicate_and_remap(
            sources["flat_lab_obs"], dropped.filter("NOT is_form")
        ),
    )
    report_rows = lookup_join(
        build_report_rows(consolidated, CURRENT, as_of),
        shared_records,
        "person_id",
        "left",
    )
    neighbour_cols = (name + NEIGHBOUR_SUFFIX for name in NEIGHBOUR_TYPES)
    table = warehouse.report(CURRENT, "consolidated_histories")
    table.overwrite(
        report_rows.withColumns(
            {name: F.when(F.isnull("shared"), F.col(name)) for name in neighbour_cols}
        )
    )

    visits = visit_view(table.read())
    source_ids = read_encounters(sources).selectExpr(
        "encounter_id", "person_id AS source_person_id"
    )
    with_lineage = lookup_join(visits, shared_records, "person_id", "left").join(
        source_ids, "encounter_id"
    )
    leading_cols = ("encounter_id", "person_id", "source_person_id", "shared")
    return with_lineage.fillna({"shared": False}).select(
        *leading_cols, *visits.drop(*leading_cols).columns
    )


def _build_person_merge_map(sources: Sources, shared_records: DataFrame) -> DataFrame:
    """Map each duplicate ``person_id`` to the canonical ``owner_id`` it is merged into."""
    groups = linked_patient_records(sources.spark, sources).filter("group_size > 1")
    eligible = exclude_persons(
        drop_test_patients(groups, sources["person_attribute"]), shared_records
    )
    members = materialize(eligible.select("person_id", "group_id"), "members")
    canonical_ids = members.groupBy("group_id").agg(
        F.min("person_id").alias("owner_id")
    )
    mapped = lookup_join(members, canonical_ids, "group_id", row_id="person_id")
    return mapped.filter("person_id != owner_id").select("person_id", "owner_id")
