"""Streaming job that parses screening forms into typed rows."""

from pyspark.sql import DataFrame

from screenline.functions import clinical
from screenline.functions.calendar import age_on
from screenline.operators.encounters import (
    extract_form_facts,
    filter_reportable,
    with_location_uuid,
)
from screenline.programme import SCREENING
from screenline.storage import CommitId
from screenline.streaming.base import StreamJob


class ScreeningResults(StreamJob):
    """Append one typed row per screening, writing each batch exactly once."""

    name = "screening_results"
    feeds = ("flat_obs",)
    columns = """
        encounter_id bigint, person_id bigint, encounter_datetime timestamp_ntz,
        location_uuid string, encounter_age int, via_result tinyint, hiv_status tinyint,
        treated boolean, return_date date
    """

    def updates(self) -> DataFrame:
        return extract_form_facts(
            self.sources,
            clinical.via_result(),
            clinical.hiv_status(),
            clinical.treated(),
            clinical.return_date(),
            forms=[SCREENING],
        )

    def apply(self, batch_df: DataFrame, commit_id: CommitId) -> None:
        reportable_df = filter_reportable(
            batch_df, self._sources_for(batch_df), person=["birthdate"]
        )
        enriched_df = with_location_uuid(reportable_df, self.sources).withColumn(
            "encounter_age", age_on("day")
        )
        self.table.merge(enriched_df, commit_id=commit_id)
