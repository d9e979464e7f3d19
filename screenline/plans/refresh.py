"""Scheduler entry points for refreshing report tables."""

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from screenline.catalog import CURRENT, Profile, profile_named
from screenline.operators.cohorts import select_cohort
from screenline.plans.build import Build
from screenline.plans.monitoring import drift
from screenline.plans.report import build_report_rows
from screenline.plans.runs import RunResult
from screenline.plans.sync import Sync
from screenline.plans.tables import store_report
from screenline.plans.warehouse import Warehouse, source_watermark
from screenline.programme import RUN_DATE
from screenline.sources import Input, Sources, open_sources

MODES = ("build", "sync")


def refresh(
    spark: SparkSession,
    mode: str,
    profile: str,
    data: Input,
    output_dir: str,
    run_date: date,
    *,
    size: int | None = None,
    cycle_size: int | None = None,
) -> RunResult:
    """Run a ``build`` or a ``sync`` of one profile's table in the warehouse at ``output_dir``.

    The warehouse's run log is seeded from the source's and maintained independently afterwards.
    Each run first ingests new requests from the source queue; the source folder is never modified.
    ``size`` and ``cycle_size`` are passed to :meth:`Build.run`. Invalid arguments raise
    ``ValueError`` before any table is accessed.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
    resolved_profile = profile_named(profile)
    if not data or not output_dir:
        raise ValueError("both an input and an output folder are needed")
    if not isinstance(run_date, date):
        raise ValueError(f"the run date must be a date, not {run_date!r}")
    limits = [limit for limit in (size, cycle_size) if limit is not None]
    if limits and (mode != "build" or min(limits) < 1):
        raise ValueError(
            "size and cycle size must be positive and apply only to a build"
        )

    sources = open_sources(spark, data)
    warehouse = Warehouse.at(spark, output_dir)
    warehouse.log().create(sources["flat_log"])
    job = (Build if mode == "build" else Sync)(
        sources, warehouse, resolved_profile, run_date
    )
    job.admit()
    return job.run(size, cycle_size) if isinstance(job, Build) else job.run()


def sync_profiles(
    spark: SparkSession,
    profiles: Sequence[str],
    data: Input,
    output_dir: str,
    run_date: date,
) -> dict[str, RunResult]:
    """Sync several profiles' tables concurrently. They share only the sources and the run log."""

    def sync(profile: str) -> RunResult:
        return refresh(spark, "sync", profile, data, output_dir, run_date)

    names = [profile_named(name).name for name in dict.fromkeys(profiles)]
    with ThreadPoolExecutor() as pool:
        return dict(zip(names, pool.map(sync, names)))


def enqueue(warehouse: Warehouse, profile: Profile, persons: DataFrame) -> None:
    """Add the given persons to the queue for the profile's next build."""
    warehouse.queue(profile, "build_queue").merge(select_cohort(persons))


def queue_drifted(
    sources: Sources, warehouse: Warehouse, profile: Profile, as_of: date
) -> DataFrame:
    """Store a table's :func:`drift` from a fresh build and queue affected persons for a build."""
    drifted = _diff_against_rebuild(sources, warehouse, profile, as_of)
    stored = warehouse.publish(f"{profile.table_name}_drift", drifted)
    person_ids = stored.selectExpr(
        "explode(array(synced_person_id, fresh_person_id)) AS person_id"
    )
    enqueue(warehouse, profile, person_ids)
    return stored


def repair_drift(
    sources: Sources, warehouse: Warehouse, profile: Profile, as_of: date
) -> DataFrame:
    """Rebuild the persons with drifted rows and return the drift found. Raise if any remains."""
    drifted = queue_drifted(sources, warehouse, profile, as_of)
    Build(sources, warehouse, profile, as_of).run()
    if diffs := _diff_against_rebuild(sources, warehouse, profile, as_of).count():
        raise RuntimeError(
            f"{diffs} rows of {profile.table_name} still differ from a fresh build"
        )
    return drifted


def _diff_against_rebuild(
    sources: Sources, warehouse: Warehouse, profile: Profile, as_of: date
) -> DataFrame:
    fresh = build_report_rows(warehouse.as_streamed(sources, profile), profile, as_of)
    return drift(warehouse.report(profile).read(), fresh)


def rebuild_all(
    sources: Sources, warehouse: Warehouse, profile: Profile, as_of: date
) -> None:
    """Build a profile's table for all patients and log its watermark for subsequent syncs."""
    started_at = datetime.now(UTC)
    watermark = source_watermark(sources)
    store_report(sources, warehouse, profile, as_of)
    warehouse.log_run(profile, started_at, watermark)


_SLICE_COUNTS = (
    "persons_taken",
    "persons_built",
    "rows_written",
    "table_rows",
    "queue_left",
)
_SLICE_SCHEMA = pa.schema(
    [("run_no", pa.int32()), *((name, pa.int64()) for name in _SLICE_COUNTS)]
)


def build_in_slices(
    spark: SparkSession,
    data: Input,
    *,
    output_dir: str | None = None,
    as_of: date = RUN_DATE,
    slices: int = 4,
) -> DataFrame:
    """Drain the build queue in equal, separately committed batches and return metrics per run."""
    sources = open_sources(spark, data)
    build = Build(sources, Warehouse.at(spark, output_dir), CURRENT, as_of)
    build.admit()
    pending_count = select_cohort(build.queue.read()).count()
    batch_size = math.ceil(pending_count / slices)
    runs = []
    while pending_count:
        result = build.run(batch_size)
        pending_count = build.queue.read().count()
        runs.append(
            {
                "run_no": len(runs) + 1,
                "persons_taken": result.persons_taken,
                "persons_built": result.persons,
                "rows_written": result.rows_written,
                "table_rows": build.table.read().count(),
                "queue_left": pending_count,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(runs, _SLICE_SCHEMA))
