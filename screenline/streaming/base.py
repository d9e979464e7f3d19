"""Feed reader and base class for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from screenline.operators.cohorts import PERSON_TABLES, prefilter_sources
from screenline.plans.warehouse import Warehouse
from screenline.programme import RUN_DATE
from screenline.sources import Sources
from screenline.sources.schemas import schema_of
from screenline.storage import CommitId, Layout, StoredTable, materialize

BATCH_BYTES = 8 * 2**30


def read_feed(
    spark: SparkSession, path: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the schema of a source table."""
    reader = spark.readStream.schema(schema_of(table)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path, recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that maintains one table in the warehouse.

    The tables named in ``feeds`` must be streams in ``sources``; see :meth:`Sources.replace` and
    :func:`read_feed`. The checkpoint is stored next to the table, so a restarted job resumes.

    Persons are joined per micro-batch rather than in the stream, because only a batch can be
    sampled for skewed keys that would otherwise land in a single task. The job's tables are
    bucketed by the ``bucket_by`` column, and a batch reads and rewrites only the buckets it affects.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]]
    columns: ClassVar[str]
    key: ClassVar[tuple[str, ...]] = ()
    bucket_by: ClassVar[str] = "person_id"
    output_mode: ClassVar[str] = "append"

    sources: Sources
    warehouse: Warehouse
    as_of: date = RUN_DATE

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, commit_id: CommitId) -> None:
        """Apply one micro-batch to the table. Must be idempotent, as a restart may replay it."""

    @property
    def folder(self) -> str:
        """The directory that holds the job's tables and checkpoint."""
        return f"{self.warehouse.folder}/{self.name}"

    @property
    def table(self) -> StoredTable:
        """The table that the job maintains."""
        return self._own_table("table", self.columns, self.key)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or run once if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.updates().writeStream.outputMode(self.output_mode).trigger(**trigger)
        )
        checkpoint_path = f"{self.folder}/progress"
        return writer.foreachBatch(self._on_batch).start(
            checkpointLocation=checkpoint_path
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_id = CommitId(self.folder.removeprefix(self.warehouse.folder), batch_id)
        # Reload the static tables, or a long-running job would never see new patients.
        replace(self, sources=self.sources.reopened()).apply(
            materialize(batch_df, "batch"), commit_id
        )

    def _sources_for(self, df: DataFrame) -> Sources:
        """Prefilter the person tables to the persons in ``df``. A few false positives may remain."""
        return prefilter_sources(self.sources, df, *PERSON_TABLES)

    def _own_table(
        self, name: str, schema_ddl: str, key: tuple[str, ...] = ()
    ) -> StoredTable:
        schema = StructType.fromDDL(schema_ddl)
        layout = Layout(self.bucket_by)
        return StoredTable(
            self.warehouse.spark, f"{self.folder}/{name}", schema, key, layout
        )
