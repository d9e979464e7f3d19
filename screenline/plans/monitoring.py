"""Read-only refresh monitoring: pending changes, watermark lag, and drift missed by syncs.

Each job reads the warehouse in ``output_dir``. If omitted, it reports on an initial refresh.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline.catalog import CURRENT, Profile
from screenline.functions.aggregates import sum_or_zero
from screenline.functions.calendar import wall_clock
from screenline.operators.cohorts import with_membership_flag, with_test_flag
from screenline.operators.skew import lookup_join
from screenline.operators.timeline import NEIGHBOUR_TYPES, build_timeline_events
from screenline.plans.build import Build
from screenline.plans.sync import FEEDS, PENDING, Sync, get_change_markers
from screenline.plans.warehouse import Warehouse, last_watermark, source_watermark
from screenline.sources import Input, open_sources

# Sorting takes about 1 KB per report row, and the drift comparison sorts both sides of the join.
ROWS_PER_COMPARISON = 200_000


def changed_patients(
    spark: SparkSession,
    data: Input,
    *,
    output_dir: str | None = None,
    profile: Profile = CURRENT,
) -> DataFrame:
    """Return the persons due for the next sync, with a flag per feed and a test patient flag."""
    sources = open_sources(spark, data)
    warehouse = Warehouse.at(spark, output_dir)
    since = last_watermark(warehouse.logged_runs(sources), profile)
    feed_flags = (
        F.expr(f"bool_or(feed = '{feed}') AS {feed}") for feed in (PENDING, *FEEDS)
    )
    changed = (
        get_change_markers(sources, since, Sync(sources, warehouse, profile).waiting())
        .groupBy("person_id")
        .agg(*feed_flags, F.max("stamp").alias("last_change"))
    )
    return with_test_flag(changed, sources["person_attribute"])


def refresh_watermarks(
    spark: SparkSession, data: Input, *, output_dir: str | None = None
) -> DataFrame:
    """Count the source rows and persons newer than the watermark of each table in the run log."""
    sources = open_sources(spark, data)
    tables = (
        Warehouse.at(spark, output_dir)
        .logged_runs(sources)
        .filter("table_name IS NOT NULL")
        .distinct()
        .groupBy("table_name")
        .agg(F.count("*").alias("runs"), F.max("date_updated").alias("last_watermark"))
    )
    # Safe to collect: one row per logged table, regardless of source size.
    watermarks = sorted({row.last_watermark for row in tables.collect()} - {None})
    backlog = _count_backlog(sources["flat_obs"], watermarks or [None])
    has_watermark = F.col("last_watermark").isNotNull()
    return tables.join(backlog, "last_watermark", "left").select(
        "table_name",
        "runs",
        "last_watermark",
        wall_clock(source_watermark(sources)).alias("source_watermark"),
        *(
            F.when(has_watermark, F.coalesce(name, F.lit(0))).alias(name)
            for name in ("rows_behind", "persons_behind")
        ),
    )


def _count_backlog(encounters: DataFrame, watermarks: list) -> DataFrame:
    """Count the rows and persons newer than each of the ascending watermarks in a single pass.

    Each row is bucketed by the number of watermarks it exceeds, and each person is counted in their
    highest bucket. Only the bucket totals are then exploded across the watermarks they exceed.
    """
    watermark_array = F.array(*map(wall_clock, watermarks))
    num_exceeded = F.size(
        F.filter(watermark_array, lambda ts: F.col("max_date_created") > ts)
    )
    max_exceeded = F.max("passed").over(Window.partitionBy("person_id"))
    return (
        encounters.filter(F.col("max_date_created") > wall_clock(watermarks[0]))
        .groupBy("person_id", num_exceeded.alias("passed"))
        .agg(F.count("*").alias("n"))
        .withColumn("is_newest", F.col("passed") == max_exceeded)
        .groupBy("passed")
        .agg(F.sum("n").alias("n"), F.count_if("is_newest").alias("persons"))
        .withColumn(
            "last_watermark", F.explode(F.slice(watermark_array, 1, F.col("passed")))
        )
        .groupBy("last_watermark")
        .agg(F.sum("n").alias("rows_behind"), F.sum("persons").alias("persons_behind"))
    )


def run_counts(
    spark: SparkSession,
    data: Input,
    *,
    output_dir: str | None = None,
    profile: Profile = CURRENT,
) -> DataFrame:
    """Return one row with the build queue's person and row counts at each pipeline stage."""
    warehouse = Warehouse.at(spark, output_dir)
    sources = warehouse.as_streamed(open_sources(spark, data), profile)
    locations = sources["locations"].selectExpr("location_id", "true AS located")
    events = build_timeline_events(sources).select(
        "encounter_id", "person_id", "location_id", "is_clinical"
    )
    event_counts = (
        lookup_join(events, locations, "location_id", "left")
        .groupBy("person_id")
        .agg(
            F.expr("count_if(is_clinical) AS encounters"),
            F.expr("count_if(NOT is_clinical) AS labs"),
            F.expr("count(located) AS located"),
        )
    )
    queued = (
        Build(sources, warehouse, profile)
        .waiting()
        .join(event_counts, "person_id", "left")
    )
    queued = with_test_flag(queued, sources["person_attribute"])
    queued = with_membership_flag(queued, sources["person"], "on_file")
    in_cohort = ~F.col("test_patient")
    is_buildable = in_cohort & F.col("on_file")
    return queued.agg(
        F.count("*").alias("persons_queued"),
        F.count_if(in_cohort).alias("persons_to_update"),
        sum_or_zero("encounters", in_cohort).alias("encounter_rows"),
        sum_or_zero("labs", in_cohort).alias("lab_rows"),
        sum_or_zero(F.col("encounters") + F.col("labs"), is_buildable).alias(
            "rows_produced"
        ),
        sum_or_zero("located", is_buildable).alias("rows_written"),
        F.count_if(is_buildable & (F.col("located") > 0)).alias("persons_written"),
    )


def build_outcomes(build: Build) -> DataFrame:
    """Return the first run, last run and outcome for each person a profile's builds dequeued."""
    requests = (
        build.history()
        .groupBy("person_id")
        .agg(
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
            F.max_by("test_patient", "run_no").alias("test_patient"),
        )
    )
    row_counts = (
        build.table.read().groupBy("person_id").agg(F.count("*").alias("stored_rows"))
    )
    outcome = (
        F.when(F.col("test_patient"), "test_patient")
        .when(~F.col("on_file"), "unknown_person")
        .when(F.col("stored_rows") == 0, "no_rows")
        .otherwise("built")
    )
    return (
        with_membership_flag(requests, build.sources["person"], "on_file")
        .join(row_counts, "person_id", "left")
        .fillna({"stored_rows": 0})
        .select(
            "person_id",
            "first_run",
            "last_run",
            "stored_rows",
            outcome.alias("outcome"),
        )
    )


def drift(synced: DataFrame, fresh: DataFrame) -> DataFrame:
    """Find and classify the encounters that differ between a synced table and a fresh build.

    Syncs detect only timestamped changes, so an edit without a timestamp, a hard delete or a
    reassigned encounter can cause drift of type ``missing``, ``ghost`` (an orphaned row),
    ``own_values`` or ``neighbours``. All columns of ``synced`` are compared except ``date_created``
    and ``age``, which depend on the run date.

    Spark never splits the partitions of a full outer join, so ``synced`` is counted first and both
    sides are repartitioned if it is too large for the session's shuffle partition count.
    """
    neighbour_cols = [
        name for name in synced.columns if name.startswith(tuple(NEIGHBOUR_TYPES))
    ]
    own_cols = [
        c for c in synced.columns if c not in (*neighbour_cols, "date_created", "age")
    ]
    num_partitions = math.ceil(synced.count() / ROWS_PER_COMPARISON)
    is_large = num_partitions > int(
        synced.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def prepare(report: DataFrame, name: str) -> DataFrame:
        if is_large:
            report = report.repartition(num_partitions, "encounter_id")
        return report.selectExpr(
            "encounter_id",
            f"struct({', '.join(own_cols)}) AS {name}",
            f"struct({', '.join(neighbour_cols)}) AS {name}_neighbours",
        )

    drift_type = (
        F.when(F.col("synced").isNull(), "missing")
        .when(F.col("fresh").isNull(), "ghost")
        .when(F.col("synced") != F.col("fresh"), "own_values")
        .when(F.col("synced_neighbours") != F.col("fresh_neighbours"), "neighbours")
    )
    joined = prepare(synced, "synced").join(
        prepare(fresh, "fresh"), "encounter_id", "full"
    )
    return joined.select(
        "encounter_id",
        drift_type.alias("drift"),
        F.col("synced.person_id").alias("synced_person_id"),
        F.col("fresh.person_id").alias("fresh_person_id"),
    ).filter("drift IS NOT NULL")
