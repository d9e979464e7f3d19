"""Base class and result type shared by build and sync refreshes."""

import logging
from dataclasses import dataclass
from datetime import date, datetime
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenline.catalog import CURRENT, Profile
from screenline.operators.cohorts import select_cohort
from screenline.plans.report import build_report_rows
from screenline.plans.warehouse import Warehouse
from screenline.programme import RUN_DATE
from screenline.sources import Sources
from screenline.storage import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """Metrics for a completed refresh.

    ``persons_taken`` counts dequeued persons; ``persons`` counts those rebuilt, which excludes test
    patients. ``watermark_read`` is the lower bound a sync used for change detection.
    """

    persons_taken: int
    persons: int
    rows_written: int
    watermark_read: datetime | None = None


@dataclass(frozen=True)
class Refresh:
    """Base class for refreshing one profile's table. All state is persisted in the warehouse."""

    queue_name: ClassVar[str]

    sources: Sources
    warehouse: Warehouse
    profile: Profile = CURRENT
    as_of: date = RUN_DATE

    @property
    def table(self) -> StoredTable:
        """The report table being refreshed."""
        return self.warehouse.report(self.profile)

    @property
    def queue(self) -> StoredTable:
        """The queue of pending persons for this refresh mode."""
        return self.warehouse.queue(self.profile, self.queue_name)

    def waiting(self) -> DataFrame:
        """Return the queued persons plus those that :meth:`admit` would enqueue."""
        return select_cohort(
            self.queue.read().union(self._not_admitted(self._requests()))
        )

    def admit(self) -> None:
        """Enqueue the persons added to the source queue since the last call.

        The source queue is populated externally and is read-only here, so new requests are detected
        by counting them per person. A person is enqueued again when their count increases.
        """
        part = self._admitted.stage(self._requests())
        self.queue.merge(self._not_admitted(self._admitted.read_staged(part)))
        self._admitted.reset_to(part)

    @property
    def _admitted(self) -> StoredTable:
        schema = StructType.fromDDL("person_id bigint, requests bigint")
        return StoredTable(
            self.warehouse.spark, f"{self.queue.folder}_admitted", schema
        )

    def _requests(self) -> DataFrame:
        requests = self.sources[self.queue_name].filter("person_id IS NOT NULL")
        return requests.groupBy("person_id").agg(F.count("*").alias("requests"))

    def _not_admitted(self, requests: DataFrame) -> DataFrame:
        previous_counts = self._admitted.read().withColumnRenamed(
            "requests", "admitted"
        )
        joined = requests.join(previous_counts, "person_id", "left")
        return joined.filter("requests > coalesce(admitted, 0)").select("person_id")

    def _stage_rows(self, cohort: DataFrame) -> tuple[str, int]:
        """Stage the cohort's report rows without committing; return the part and its row count."""
        sources = self.warehouse.as_streamed(self.sources, self.profile, cohort)
        report = build_report_rows(sources, self.profile, self.as_of, cohort=cohort)
        part = self.table.stage(report)
        return part, self.table.read_staged(part).count()

    def _report(self, result: RunResult) -> RunResult:
        logger.info(
            "%s: rebuilt %d patients, wrote %d rows",
            self.profile.table_name,
            result.persons,
            result.rows_written,
        )
        return result
