"""Build mode: rebuild the full histories of patients queued by operators."""

from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenline.operators.cohorts import (
    select_cohort,
    limit_cohort,
    with_test_flag,
    exclude_persons,
)
from screenline.operators.membership import bloom_semi_join, bloom_anti_join
from screenline.plans.runs import Refresh, RunResult
from screenline.plans.warehouse import last_watermark, source_watermark
from screenline.storage import CommitId, StoredTable, materialize
from screenline.storage.files import ConcurrentWriteError, Manifest


@dataclass(frozen=True)
class _BuildProgress:
    """Checkpoint state of a build. Persons are staged in id order, up to ``staged_up_to``.

    The staged rows are at least as new as ``table_version`` of the report table.
    """

    number: int
    table_version: int
    taken: str
    started_at: str
    watermark: str | None
    persons_taken: int
    persons: int
    dequeued: bool = False
    parts: list[str] = field(default_factory=list)
    rows_staged: int = 0
    staged_up_to: int | None = None

    @property
    def all_staged(self) -> bool:
        return bool(self.parts) and self.staged_up_to is None


class Build(Refresh):
    """Dequeue persons from the build queue, stage their rows, and publish them atomically.

    Each step is checkpointed in the warehouse before the next begins. Rerunning an interrupted
    build resumes it with the same cohort and staged rows, except that persons rebuilt by a
    concurrent refresh are restaged.
    """

    queue_name = "build_queue"

    def run(self, size: int | None = None, cycle_size: int | None = None) -> RunResult:
        """Build the ``size`` smallest queued ids (all by default), or resume an unfinished build.

        ``cycle_size`` limits the persons staged per batch, which bounds the work lost in a crash.
        """
        self.take(size)
        while self.stage(cycle_size):
            pass
        return self.publish()

    def take(self, size: int | None = None) -> None:
        """Dequeue the persons for this build, unless they have already been dequeued."""
        manifest, progress = self._load()
        queue_cleared = False
        if progress is None:
            queue_version = self.queue.version()
            pending = select_cohort(self.queue.read())
            cohort, last_id = limit_cohort(pending, size)
            progress = self._begin(cohort, manifest.content.get("finished", 0) + 1)
            manifest = manifest.advance(asdict(progress))
            if last_id is None:
                with suppress(ConcurrentWriteError):
                    self.queue.clear(base=queue_version)
                    queue_cleared = True
        elif progress.dequeued:
            return
        if not queue_cleared:
            self.queue.rewrite(
                lambda queued: exclude_persons(
                    select_cohort(queued), self._taken(progress)
                )
            )
        self._history.commit([progress.taken], commit_id=self._commit_id(progress))
        manifest.update(dequeued=True)

    def history(self) -> DataFrame:
        """Return the persons in each build: ``run_no`` (from 1), ``person_id``, ``test_patient``."""
        return self._history.read()

    def stage(self, cycle_size: int | None = None) -> bool:
        """Stage the next batch without exposing it to readers; return True if persons remain."""
        manifest, progress = self._load()
        if progress is None:
            raise RuntimeError("no build is under way")
        if progress.all_staged:
            return False
        pending = self._cohort(progress)
        if progress.staged_up_to is not None:
            pending = pending.filter(F.col("person_id") > progress.staged_up_to)
        cohort, last_id = limit_cohort(pending, cycle_size)
        part, row_count = self._stage_rows(cohort)
        progress = replace(
            progress,
            parts=[*progress.parts, part],
            rows_staged=progress.rows_staged + row_count,
            staged_up_to=last_id,
        )
        manifest.advance(asdict(progress))
        return not progress.all_staged

    def publish(self) -> RunResult:
        """Replace the cohort's rows with the staged rows, then log the run."""
        manifest, progress = self._load()
        if progress is None or not progress.all_staged:
            raise RuntimeError(
                "a build can only be published once all its persons are staged"
            )
        cohort = self._cohort(progress)
        commit_id = self._commit_id(progress)
        while not self.table.has_applied(commit_id):
            if (version := self.table.version()) == progress.table_version:
                break
            progress = self._restage_overtaken(progress, version)
            manifest = manifest.advance(asdict(progress))
        self.warehouse.replace_patients(
            self.profile, cohort, progress.parts, commit_id, base=progress.table_version
        )
        self.warehouse.log_run(
            self.profile,
            started_at=datetime.fromisoformat(progress.started_at),
            watermark=progress.watermark and datetime.fromisoformat(progress.watermark),
            commit_id=commit_id,
        )
        manifest.advance({"finished": progress.number})
        return self._report(
            RunResult(progress.persons_taken, progress.persons, progress.rows_staged)
        )

    def _begin(self, persons: DataFrame, run_no: int) -> _BuildProgress:
        started_at = datetime.now(UTC)
        version = self.table.version()
        observation = Observation()
        # A build only updates its own cohort. Advancing the watermark would make the next sync miss
        # other persons' changes, so only a table's first run reads it from the source.
        logged_watermark = last_watermark(self.warehouse.log().read(), self.profile)
        watermark = logged_watermark or source_watermark(self.sources)
        counts = (
            F.expr("count(*) AS persons_taken"),
            F.expr("count_if(!test_patient) AS persons"),
        )
        flagged = with_test_flag(persons, self.sources["person_attribute"])
        history_rows = flagged.withColumn("run_no", F.lit(run_no))
        history_part = self._history.stage(history_rows.observe(observation, *counts))
        timestamps = (started_at.isoformat(), watermark and watermark.isoformat())
        return _BuildProgress(
            run_no, version, history_part, *timestamps, **observation.get
        )

    def _restage_overtaken(
        self, progress: _BuildProgress, version: int
    ) -> _BuildProgress:
        """Restage persons whose rows or encounters were written by a concurrent refresh."""
        cohort = self._cohort(progress)
        parts = []
        retained_count = 0
        replaced_persons = self.warehouse.replaced_since(
            self.profile, progress.table_version, version
        )
        if replaced_persons is not None:
            staged = self.table.read_staged(*progress.parts)
            conflicting_rows = bloom_semi_join(
                staged, self.table.rows_of(replaced_persons), "encounter_id"
            )
            stale_persons = replaced_persons.union(conflicting_rows.select("person_id"))
            cohort = materialize(
                cohort.join(stale_persons, "person_id", "left_semi"), "overtaken"
            )
            parts = [self.table.stage(bloom_anti_join(staged, cohort, "person_id"))]
            retained_count = self.table.read_staged(*parts).count()
        part, restaged_count = replace(
            self, sources=self.sources.reopened()
        )._stage_rows(cohort)
        return replace(
            progress,
            table_version=version,
            parts=[*parts, part],
            rows_staged=retained_count + restaged_count,
        )

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.work_folder(self.profile)}/builds"

    @property
    def _history(self) -> StoredTable:
        schema = StructType.fromDDL(
            "run_no int, person_id bigint, test_patient boolean"
        )
        return StoredTable(self.warehouse.spark, f"{self._folder}/history", schema)

    def _commit_id(self, progress: _BuildProgress) -> CommitId:
        return CommitId(f"build/{self.profile.name}", progress.number)

    def _load(self) -> tuple[Manifest, _BuildProgress | None]:
        manifest = Manifest.latest(self.warehouse.spark, f"{self._folder}/progress")
        return manifest, (
            _BuildProgress(**manifest.content) if "number" in manifest.content else None
        )

    def _taken(self, progress: _BuildProgress) -> DataFrame:
        return self._history.read_staged(progress.taken)

    def _cohort(self, progress: _BuildProgress) -> DataFrame:
        return self._taken(progress).filter("NOT test_patient").select("person_id")
