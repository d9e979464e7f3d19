"""Running aggregates. Each batch is aggregated map-side and upserts only the affected keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.functions import clinical
from screenline.functions.aggregates import latest
from screenline.operators.encounters import (
    filter_known_locations,
    extract_form_facts,
    filter_reportable,
    patients,
)
from screenline.programme import SCREENING
from screenline.storage import CommitId, StoredTable
from screenline.streaming.base import StreamJob

_CHANGE_HEADER = """
    change_id bigint, changed_at timestamp_ntz, deleted boolean, encounter_id bigint,
    person_id bigint
"""


class DailyCounts(StreamJob):
    """Count visits and abnormal results per location and day, including late-arriving forms."""

    name = "daily_counts"
    feeds = ("flat_obs",)
    columns = """
        location_id bigint, encounter_day date, screenings bigint, colposcopies bigint,
        pathology_reports bigint, abnormal bigint
    """
    key = ("location_id", "encounter_day")
    bucket_by = "encounter_day"

    def updates(self) -> DataFrame:
        return extract_form_facts(self.sources, clinical.via_result())

    def apply(self, batch_df: DataFrame, commit_id: CommitId) -> None:
        batch_counts_df = (
            filter_reportable(batch_df, self._sources_for(batch_df))
            .groupBy("location_id", F.col("day").alias("encounter_day"))
            .agg(
                *clinical.count_visits_by_form(),
                F.count_if(clinical.is_abnormal()).alias("abnormal"),
            )
        )
        count_cols = (name for name in batch_counts_df.columns if name not in self.key)
        total_exprs = (
            f"added.{name} + coalesce(so_far.{name}, 0) AS {name}"
            for name in count_cols
        )
        existing_df = self.table.rows_of(batch_df.selectExpr("day AS encounter_day"))
        joined_df = batch_counts_df.alias("added").join(
            existing_df.alias("so_far"), list(self.key), "left"
        )
        self.table.merge(
            joined_df.selectExpr(*self.key, *total_exprs), commit_id=commit_id
        )


class PatientStatus(StreamJob):
    """Track each screened patient's screen-and-treat status, using one state row per patient."""

    name = "patient_status"
    feeds = ("flat_obs",)
    columns = """
        person_id bigint, screenings bigint, last_via_result tinyint, last_via_day date,
        last_treated_on date, status string
    """
    key = ("person_id",)
    output_mode = "update"

    def updates(self) -> DataFrame:
        last_test = latest("via_result", "day", where=F.col("via_result").isNotNull())
        status = (
            F.when(F.col("last_via_result").isNull(), "no_result")
            .when(~clinical.is_abnormal("last_via_result"), "negative")
            .when(F.col("last_treated_on") >= F.col("last_via_day"), "treated")
            .otherwise("needs_care")
        )
        screenings_df = extract_form_facts(
            self.sources, clinical.via_result(), clinical.treated(), forms=[SCREENING]
        )
        return (
            filter_known_locations(screenings_df, self.sources)
            .groupBy("person_id")
            .agg(
                F.count("*").alias("screenings"),
                last_test.via_result.alias("last_via_result"),
                last_test.day.alias("last_via_day"),
                F.max(F.when(F.col("treated"), F.col("day"))).alias("last_treated_on"),
            )
            .withColumn("status", status)
        )

    def apply(self, batch_df: DataFrame, commit_id: CommitId) -> None:
        valid_df = batch_df.join(
            patients(self._sources_for(batch_df)), "person_id", "left_semi"
        )
        self.table.merge(valid_df, commit_id=commit_id)


class LatestVersions(StreamJob):
    """Track the latest change for each encounter, with its distinct version and person counts.

    Distinct counts need the full change history. Change metadata is stored in a narrow table rather
    than in streaming state, and each batch recomputes counts only for the encounters it affects.
    """

    name = "latest_versions"
    feeds = ("flat_obs_changes",)
    columns = """
        encounter_id bigint, last_change_id bigint, changed_at timestamp_ntz, deleted boolean,
        person_id bigint, versions bigint, owners bigint
    """
    key = ("encounter_id",)
    bucket_by = "encounter_id"

    def updates(self) -> DataFrame:
        return self.sources["flat_obs_changes"].select(*self._history.schema.names)

    def apply(self, batch_df: DataFrame, commit_id: CommitId) -> None:
        self._history.merge(batch_df.distinct(), commit_id=commit_id)
        changes_df = self._history.rows_of(batch_df)
        version = F.expr(
            "struct(change_id AS last_change_id, changed_at, deleted, person_id)"
        )
        summary_df = changes_df.groupBy("encounter_id").agg(
            F.max(version).alias("newest"),
            F.count_distinct("change_id").alias("versions"),
            F.count_distinct("person_id").alias("owners"),
        )
        self.table.merge(summary_df.select("*", "newest.*"), commit_id=commit_id)

    @property
    def _history(self) -> StoredTable:
        return self._own_table("history", _CHANGE_HEADER)
