"""Sync mode: incrementally rebuild only the patients whose data changed since the last run."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.functions.calendar import wall_clock
from screenline.operators.cohorts import select_cohort, drop_test_patients
from screenline.plans.runs import Refresh, RunResult
from screenline.plans.warehouse import last_watermark, source_watermark
from screenline.sources import Sources

logger = logging.getLogger(__name__)

# Change feed name -> (source table, person ID column, change timestamp column).
FEEDS = {
    "by_encounter": ("encounter", "patient_id", "date_changed"),
    "by_obs": ("flat_obs", "person_id", "max_date_created"),
    "by_lab": ("flat_lab_obs", "person_id", "max_date_created"),
    "by_order": ("flat_orders", "person_id", "max_date_created"),
    "by_void": ("person", "person_id", "date_voided"),
    "by_person": ("person", "person_id", "date_changed"),
}
PENDING = "pending"


def read_feed_since(sources: Sources, feed: str, since: datetime | None) -> DataFrame:
    """Read a feed's ``person_id`` and ``stamp`` strictly after ``since``; no rows for ``None``."""
    table, person_col, timestamp_col = FEEDS[feed]
    markers = sources[table].selectExpr(
        f"{person_col} AS person_id", f"{timestamp_col} AS stamp"
    )
    return markers.filter(F.col("stamp") > wall_clock(since))


def get_change_markers(
    sources: Sources, since: datetime | None, pending: DataFrame
) -> DataFrame:
    """Union all change feeds and the pending queue as ``person_id``, ``stamp`` and ``feed``."""
    markers = {feed: read_feed_since(sources, feed, since) for feed in FEEDS}
    markers[PENDING] = pending.select("person_id", wall_clock(None).alias("stamp"))
    tagged = (df.withColumn("feed", F.lit(feed)) for feed, df in markers.items())
    return reduce(DataFrame.union, tagged)


@dataclass(frozen=True)
class SyncWindow:
    """The range of source timestamps covered by one sync."""

    started_at: datetime
    since: datetime | None
    until: datetime | None


class Sync(Refresh):
    """Enqueue the changed patients, replace their rows, and only then advance the watermark.

    A sync interrupted at any point leaves a complete table, its queue and the old watermark, so a
    retry gives the same result as an uninterrupted run. Late-arriving or backdated forms need no
    special handling, because a patient's full history is rebuilt.
    """

    queue_name = "sync_queue"

    def run(self) -> RunResult:
        """Run the sync end to end."""
        window = self.enqueue()
        result = self.rebuild(window)
        self.finish(window)
        return self._report(result)

    def enqueue(self) -> SyncWindow:
        """Add the persons changed since the last logged watermark to the stored queue."""
        # Capture the source watermark first so that later changes are picked up by the next sync.
        started_at = datetime.now(UTC)
        until = source_watermark(self.sources)
        since = last_watermark(self.warehouse.log().read(), self.profile)
        if since is None:
            logger.warning(
                "%s has no watermark; only its queue is synced", self.profile.table_name
            )
        changed = select_cohort(
            get_change_markers(self.sources, since, self.queue.read())
        )
        self.queue.overwrite(
            drop_test_patients(changed, self.sources["person_attribute"])
        )
        return SyncWindow(started_at, since, until)

    def rebuild(self, window: SyncWindow) -> RunResult:
        """Replace the rows of the queued persons."""
        cohort = self.queue.read()
        base_version = self.table.version()
        part, rows_written = self._stage_rows(cohort)
        self.warehouse.replace_patients(self.profile, cohort, [part], base=base_version)
        person_count = cohort.count()
        return RunResult(person_count, person_count, rows_written, window.since)

    def finish(self, window: SyncWindow) -> None:
        """Clear the queue and log the new watermark."""
        self.queue.clear()
        self.warehouse.log_run(self.profile, window.started_at, window.until)
