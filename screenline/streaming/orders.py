"""Incremental matching of test orders to lab results."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.functions import packed
from screenline.functions.calendar import wall_clock
from screenline.operators.asof import asof_join
from screenline.storage import CommitId, materialize
from screenline.streaming.base import StreamJob

RESULT_WINDOW = timedelta(hours=1440)

_ENTRY_COLUMNS = """
    is_result boolean, encounter_id bigint, person_id bigint, test string,
    entered_at timestamp_ntz, arrived_in bigint
"""


class OrderMatches(StreamJob):
    """Maintain one row per ordered test, with the first result entered within 60 days of the order.

    A stream-stream join would pair all orders and results of a person and, without a watermark,
    keep them in state indefinitely. Instead, both feeds are appended to a narrow entries table, and
    each batch recomputes an as-of join for the persons and time range that it can affect.
    """

    name = "order_matches"
    feeds = ("flat_orders", "flat_lab_obs")
    columns = """
        encounter_id bigint, test string, person_id bigint, lab_encounter_id bigint,
        result_entered_at timestamp_ntz
    """
    key = ("encounter_id", "test")

    def updates(self) -> DataFrame:
        tests_by_feed = {
            "flat_orders": packed.distinct_items("orders"),
            "flat_lab_obs": F.array_distinct(
                F.transform(packed.tokens(), packed.concept_of)
            ),
        }
        orders_df, results_df = (
            self.sources[feed].select(
                F.lit(feed == "flat_lab_obs").alias("is_result"),
                "encounter_id",
                "person_id",
                F.explode(tests).alias("test"),
                F.col("max_date_created").alias("entered_at"),
            )
            for feed, tests in tests_by_feed.items()
        )
        return orders_df.union(results_df)

    def apply(self, batch_df: DataFrame, commit_id: CommitId) -> None:
        entries_table = self._own_table("entries", _ENTRY_COLUMNS)
        part = entries_table.stage(
            batch_df.withColumn("arrived_in", F.lit(commit_id.number).cast("bigint"))
        )
        entries_table.commit([part], commit_id=commit_id)
        staged_df = entries_table.read_staged(part)
        is_new = F.col("arrived_in") == commit_id.number
        min_entered_at = staged_df.agg(F.min("entered_at")).first()[0]
        in_window = is_new | (
            F.col("entered_at") >= wall_clock(min_entered_at) - F.lit(RESULT_WINDOW)
        )
        affected_df = materialize(
            entries_table.rows_of(staged_df).filter(in_window), "tests"
        )
        joined_df = asof_join(
            affected_df.filter("NOT is_result"),
            affected_df.filter("is_result"),
            by=["person_id", "test"],
            on="entered_at",
            direction="forward",
            ties=["encounter_id"],
            within=RESULT_WINDOW,
        )
        has_new_match = F.col("match.arrived_in") == commit_id.number
        upserts_df = joined_df.filter(is_new | has_new_match).withColumns(
            {
                "lab_encounter_id": F.col("match.encounter_id"),
                "result_entered_at": F.col("match.entered_at"),
            }
        )
        self.table.merge(upserts_df, commit_id=commit_id)
