"""Alerts for abnormal screenings with no follow-up care."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.functions import clinical
from screenline.operators.asof import asof_join
from screenline.operators.encounters import extract_form_facts, filter_reportable
from screenline.programme import DYSPLASIA, PATHOLOGY
from screenline.storage import CommitId, materialize
from screenline.streaming.base import StreamJob

FOLLOW_UP_DAYS = 90

_EVENT_COLUMNS = """
    encounter_id bigint, person_id bigint, location_id bigint, day date, via_result tinyint,
    is_care boolean
"""


class UntreatedAlerts(StreamJob):
    """Track abnormal screenings without colposcopy, pathology or treatment within 90 days.

    The table holds every abnormal screening that still awaits care. A row becomes an alert once its
    deadline is before ``as_of``, so alerts fire even when no new data arrives. A form that records
    care within the follow-up window deletes the row, however late it is entered.
    """

    name = "untreated_alerts"
    feeds = ("flat_obs",)
    columns = """
        encounter_id bigint, person_id bigint, location_id bigint, via_result tinyint, deadline date
    """
    key = ("encounter_id",)

    def read(self) -> DataFrame:
        return self.table.read().filter(F.col("deadline") < self.as_of)

    def updates(self) -> DataFrame:
        is_care = clinical.is_form(DYSPLASIA, PATHOLOGY) | clinical.treated()
        facts_df = extract_form_facts(
            self.sources, clinical.via_result(), is_care.alias("is_care")
        )
        return facts_df.filter(F.col("is_care") | clinical.is_abnormal())

    def apply(self, batch_df: DataFrame, commit_id: CommitId) -> None:
        if self.table.has_applied(commit_id):
            return
        events_table = self._own_table("events", _EVENT_COLUMNS)
        part = events_table.stage(
            filter_reportable(batch_df, self._sources_for(batch_df))
        )
        events_table.commit([part], commit_id=commit_id)
        new_events_df = events_table.read_staged(part)

        # Care events can only close a case, so closed cases never need to be re-evaluated.
        open_cases_df = materialize(
            self.table.rows_of(new_events_df.filter("is_care")), "cases"
        )
        new_cases_df = new_events_df.filter("NOT is_care").withColumn(
            "deadline", F.date_add("day", FOLLOW_UP_DAYS)
        )
        cases_df = open_cases_df.unionByName(
            new_cases_df.select(*open_cases_df.columns)
        )
        care_df = events_table.rows_of(new_events_df).filter("is_care")
        joined_df = asof_join(
            cases_df.withColumn("day", F.date_sub("deadline", FOLLOW_UP_DAYS)),
            care_df.select("encounter_id", "person_id", "day"),
            by=["person_id"],
            on="day",
            direction="forward",
            ties=["encounter_id"],
            within=timedelta(days=FOLLOW_UP_DAYS),
        )
        self.table.merge(
            joined_df.filter("match IS NULL"),
            deleted=open_cases_df,
            commit_id=commit_id,
        )
