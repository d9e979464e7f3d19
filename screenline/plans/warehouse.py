"""The output warehouse: a report table and two queues per profile, plus a shared run log."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenline.catalog import Profile
from screenline.functions.calendar import wall_clock
from screenline.operators.changes import apply_changes
from screenline.operators.membership import KeyFilter, bloom_semi_join
from screenline.plans.report import report_schema
from screenline.sources import Sources
from screenline.sources.schemas import schema_of
from screenline.storage import (
    CommitId,
    Layout,
    StoredTable,
    materialize,
    scratch_folder,
)
from screenline.storage.files import get_modification_time

# Refreshes filter by person; readers filter by period and location, and benefit from data skipping.
REPORT_LAYOUT = Layout(
    "person_id",
    partitions={"encounter_year": "year(encounter_datetime)"},
    order=("location_id", "encounter_datetime"),
    cores_per_bucket=4,
)


def source_watermark(sources: Sources) -> datetime | None:
    """Return the latest observation creation timestamp in ``flat_obs``."""
    return sources["flat_obs"].agg(F.max("max_date_created")).first()[0]


def last_watermark(log: DataFrame, profile: Profile) -> datetime | None:
    """Return the latest watermark recorded in the run log for a profile's table."""
    runs = log.filter(F.col("table_name") == profile.table_name)
    return runs.agg(F.max("date_updated")).first()[0]


@dataclass(frozen=True)
class Warehouse:
    """The tables that jobs maintain under one folder."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Warehouse":
        """Open the warehouse in ``folder``, or a new one in scratch space if it is ``None``."""
        return cls(spark, str(folder) if folder else scratch_folder(spark, "warehouse"))

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        layout: Layout = Layout(),
    ) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, key, layout)

    def report(self, profile: Profile, name: str | None = None) -> StoredTable:
        """Return a profile's report table, or the table ``name`` with that schema and layout."""
        schema = report_schema(profile)
        return self.table(
            name or profile.table_name, schema, ["encounter_id"], REPORT_LAYOUT
        )

    def streamed_changes(self, profile: Profile) -> StoredTable:
        """Return a profile's table of the latest applied streaming change per encounter."""
        folder = f"{self.work_folder(profile)}/changes"
        schema = schema_of("flat_obs_changes")
        return StoredTable(
            self.spark, folder, schema, ["encounter_id"], Layout("encounter_id")
        )

    def as_streamed(
        self, sources: Sources, profile: Profile, cohort: DataFrame | None = None
    ) -> Sources:
        """Return the sources with :meth:`streamed_changes` applied, at least for ``cohort``.

        Every refresh reads encounters through this method to avoid reverting streamed changes.
        """
        changes = self.streamed_changes(profile)
        encounters = sources["flat_obs"]
        if not changes.exists():
            return sources
        latest = changes.read()
        if cohort is None:
            # Most encounters are unchanged, so prefilter by key to avoid shuffling their forms.
            change_filter = KeyFilter.of(latest, "encounter_id")
            updated = apply_changes(
                change_filter.narrow(encounters), latest, narrowed=True
            )
            return sources.replace(
                flat_obs=change_filter.rest(encounters).unionByName(updated)
            )
        cohort_filter = KeyFilter.of(cohort, "person_id")
        encounters = cohort_filter.narrow(sources.holding("flat_obs", cohort))
        reassigned = KeyFilter.of(encounters, "encounter_id").narrow(
            cohort_filter.rest(latest)
        )
        latest = cohort_filter.narrow(latest).union(reassigned)
        return sources.replace(
            flat_obs=apply_changes(encounters, latest, narrowed=True)
        )

    def queue(self, profile: Profile, name: str) -> StoredTable:
        """Return a profile's ``build_queue`` or ``sync_queue``."""
        return StoredTable(
            self.spark, f"{self.work_folder(profile)}/{name}", schema_of(name)
        )

    def log(self) -> StoredTable:
        """Return the run log, which supports concurrent appends from all refreshes."""
        return self.table("flat_log", schema_of("flat_log"))

    def logged_runs(self, sources: Sources) -> DataFrame:
        """Read the log the next refresh will use: the warehouse's if present, else the source's."""
        return self.log().read() if self.log().exists() else sources["flat_log"]

    def work_folder(self, profile: Profile) -> str:
        """Return the folder holding the state needed to resume a profile's refreshes."""
        return f"{self.folder}/work/{profile.name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and return the stored rows."""
        table = self.table(name, df.schema)
        table.overwrite(df)
        return table.read()

    def export(self, profile: Profile, folder: str) -> None:
        """Write a report table to a new folder as plain Parquet, partitioned by year."""
        year = F.year("encounter_datetime")
        df = self.report(profile).read().withColumn("encounter_year", year)
        sorted_df = df.sortWithinPartitions(
            "encounter_year", "location_id", "encounter_datetime"
        )
        sorted_df.write.partitionBy("encounter_year").parquet(folder)

    def replace_patients(
        self,
        profile: Profile,
        cohort: DataFrame,
        staged: list[str],
        commit_id: CommitId | None = None,
        *,
        base: int | None = None,
        has_former_owners: bool = False,
    ) -> None:
        """Replace all of the cohort's report rows with the staged rows in a single commit.

        Deleting by person removes encounters that no longer exist in the source. An encounter may
        also have been reassigned from a patient outside the cohort, so the IDs of the whole table
        are scanned for its stale row. Set ``has_former_owners`` to skip this scan when the cohort
        is known to include all such patients.
        """
        table = self.report(profile)
        if table.has_applied(commit_id):
            return table.commit([], commit_id=commit_id)
        base = table.version() if base is None else base
        cohort.select("person_id").write.parquet(
            f"{self._cohorts(profile, base)}/{uuid4().hex}"
        )
        stale_keys = table.rows_of(cohort).select("encounter_id", "person_id")
        if staged and not has_former_owners:
            existing_keys = table.read().select(*stale_keys.columns)
            matched_keys = bloom_semi_join(
                existing_keys, table.read_staged(*staged), "encounter_id"
            )
            stale_keys = stale_keys.union(matched_keys)
        table.commit(staged, materialize(stale_keys, "outdated"), commit_id, base)

    def replaced_since(
        self, profile: Profile, version: int, until: int
    ) -> DataFrame | None:
        """Return the persons replaced between two different table versions; ``None`` means all."""
        folders = [self._cohorts(profile, base) for base in range(version, until)]
        all_exist = all(
            get_modification_time(self.spark, folder) is not None for folder in folders
        )
        if not all_exist or self.report(profile).was_reset_after(version):
            return None
        reader = self.spark.read.schema("person_id bigint")
        return reader.parquet(*folders, recursiveFileLookup=True).distinct()

    def log_run(
        self,
        profile: Profile,
        started_at: datetime,
        watermark: datetime | None,
        commit_id: CommitId | None = None,
    ) -> None:
        """Append a completed run to the run log. The start time is recorded in UTC."""
        seconds = int((datetime.now(UTC) - started_at).total_seconds())
        row = self.spark.range(1, numPartitions=1).select(
            wall_clock(started_at.astimezone(UTC).replace(tzinfo=None)).alias(
                "started_at"
            ),
            wall_clock(watermark).alias("date_updated"),
            F.lit(profile.table_name).alias("table_name"),
            F.lit(seconds).alias("seconds"),
        )
        self.log().merge(row, commit_id=commit_id)

    def _cohorts(self, profile: Profile, base: int) -> str:
        return f"{self.work_folder(profile)}/cohorts/{base}"
