"""Incremental sync of the report table from the encounter change feed."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from screenline.catalog import CURRENT, Profile
from screenline.operators.changes import get_latest_changes
from screenline.operators.cohorts import select_cohort
from screenline.operators.membership import bloom_semi_join
from screenline.plans.refresh import rebuild_all
from screenline.plans.report import build_report_rows
from screenline.plans.warehouse import last_watermark
from screenline.storage import CommitId, StoredTable, materialize
from screenline.streaming.base import StreamJob


@dataclass(frozen=True)
class ReportSync(StreamJob):
    """Rebuild the report rows of patients affected by each batch of changes, and log the run.

    The source encounter table is not modified. The warehouse stores the latest change for each
    encounter, and every refresh overlays those changes on the source. Unlike a timestamp-based
    sync, this also rebuilds the patient that a reassigned or deleted encounter used to belong to,
    so the table matches a full rebuild.
    """

    name = "report_sync"
    feeds = ("flat_obs_changes",)

    profile: Profile = CURRENT

    @property
    def folder(self) -> str:
        return f"{self.warehouse.work_folder(self.profile)}/{self.name}"

    @property
    def table(self) -> StoredTable:
        return self.warehouse.report(self.profile)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start consuming the change feed, building the table first if it does not exist."""
        if not self.table.exists():
            rebuild_all(self.sources, self.warehouse, self.profile, self.as_of)
        return super().start(interval)

    def updates(self) -> DataFrame:
        return self.sources["flat_obs_changes"]

    def apply(self, batch_df: DataFrame, commit_id: CommitId) -> None:
        started_at = datetime.now(UTC)
        if not self.table.has_applied(commit_id):
            cohort_df = self._note_changes(batch_df, commit_id)
            base_version = self.table.version()
            updated_sources = self.warehouse.as_streamed(
                self.sources, self.profile, cohort_df
            )
            sources = updated_sources.replace(
                flat_obs=materialize(updated_sources["flat_obs"], "histories")
            )
            part = self.table.stage(
                build_report_rows(sources, self.profile, self.as_of, cohort=cohort_df)
            )
            self.warehouse.replace_patients(
                self.profile,
                cohort_df,
                [part],
                commit_id,
                base=base_version,
                has_former_owners=True,
            )
        # The feed does not cover labs or persons, so the batch sync watermark must not advance.
        watermark = last_watermark(self.warehouse.log().read(), self.profile)
        self.warehouse.log_run(self.profile, started_at, watermark, commit_id)

    def _note_changes(self, batch_df: DataFrame, commit_id: CommitId) -> DataFrame:
        """Persist a batch's new changes and return the old and new person IDs of those encounters.

        The person IDs are written first, so they are still available if the batch is replayed after
        a crash. The changes are committed before the report rows, so no other refresh can miss them.
        """
        changes_table = self.warehouse.streamed_changes(self.profile)
        cohort_table = self._own_table("touched", "person_id bigint")
        if not changes_table.has_applied(commit_id):
            existing_df = changes_table.rows_of(batch_df)
            seen_ids_df = existing_df.selectExpr("encounter_id", "change_id AS seen_id")
            incoming_df = get_latest_changes(batch_df).join(
                seen_ids_df, "encounter_id", "left"
            )
            part = changes_table.stage(
                incoming_df.filter("seen_id IS NULL OR seen_id < change_id")
            )
            staged_df = changes_table.read_staged(part)
            old_person_dfs = (
                bloom_semi_join(previous_df, staged_df, "encounter_id").select(
                    "person_id"
                )
                for previous_df in (existing_df, self.sources["flat_obs"])
            )
            cohort_table.overwrite(
                select_cohort(
                    reduce(
                        DataFrame.union, old_person_dfs, staged_df.select("person_id")
                    )
                )
            )
            changes_table.commit([part], commit_id=commit_id)
        return cohort_table.read()
