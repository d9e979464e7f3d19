"""Tests for reading source tables and loading their dumps."""

import pyarrow.parquet as pq
import pytest

from screenline.catalog import CURRENT
from screenline.plans.monitoring import run_counts
from screenline.plans.report import build_report_rows, visit_view
from screenline.plans.tables import flat_current
from screenline.programme import RUN_DATE
from screenline.sources import SchemaError, Sources
from screenline.sources.dump import load_dump, write_dump
from tests.clinic import WALK_IN_PERSON_ID, at
from tests.comparing import sorted_rows


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda tbl: tbl.drop_columns("birthdate"), "birthdate is missing"),
        (
            lambda tbl: tbl.set_column(0, "person_id", tbl[0].cast("string")),
            "person_id is string",
        ),
    ],
)
def test_missing_or_mistyped_column_raises_schema_error(
    spark, clinic, damage, complaint
):
    data_dir = clinic.save()
    path = f"{data_dir}/person.parquet"
    assert Sources(spark, data_dir)["person"].isEmpty()
    pq.write_table(damage(pq.read_table(path)), path)
    with pytest.raises(SchemaError, match=complaint):
        flat_current(spark, data_dir)


def test_missing_table_and_invalid_override_errors_include_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="flat_obs"):
        Sources(spark, tmp_path)["flat_obs"]
    with pytest.raises(SchemaError, match="sync_queue"):
        Sources(spark, tmp_path).replace(sync_queue=spark.range(1))


def test_job_reads_source_table_override(spark, awkward):
    queue_df = spark.range(WALK_IN_PERSON_ID, WALK_IN_PERSON_ID + 1).toDF("person_id")
    sources = Sources(spark, awkward).replace(build_queue=queue_df)
    assert run_counts(spark, sources).first().persons_queued == 1


@pytest.mark.parametrize(
    "table", ["flat_obs", "flat_obs_changes", "person", "build_queue"]
)
def test_dump_round_trips_and_is_readable_as_source(spark, awkward, tmp_path, table):
    original_df = Sources(spark, awkward)[table]
    write_dump(original_df, str(tmp_path / "dump"))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    loaded = load_dump(
        small_split_session, str(tmp_path / "dump"), table, str(tmp_path / "loaded")
    )
    assert loaded.quarantine.read().isEmpty()
    assert sorted_rows(Sources(spark, tmp_path / "loaded")[table]) == sorted_rows(
        original_df
    )


def test_refresh_prunes_loaded_table_to_cohort_buckets(spark, awkward, tmp_path):
    original = Sources(spark, awkward)
    write_dump(original["flat_obs"], str(tmp_path / "dump"))
    load_dump(spark, str(tmp_path / "dump"), "flat_obs", str(tmp_path / "loaded"))
    other_tables = ("flat_lab_obs", "person", "person_attribute", "locations")
    loaded = Sources(spark, tmp_path / "loaded").replace(
        **{name: original[name] for name in other_tables}
    )
    cohort_df = spark.range(WALK_IN_PERSON_ID, WALK_IN_PERSON_ID + 1).toDF("person_id")
    expected_df, actual_df = (
        build_report_rows(sources, CURRENT, RUN_DATE, cohort=cohort_df)
        for sources in (original, loaded)
    )
    assert (
        len(
            {
                path.split("/")[-2]
                for path in actual_df.inputFiles()
                if "/loaded/" in path
            }
        )
        == 1
    )
    assert (
        sorted_rows(visit_view(actual_df)) == sorted_rows(visit_view(expected_df)) != []
    )


@pytest.mark.parametrize("dump", ["", "nonsense\n"])
def test_dump_without_valid_records_loads_as_empty_table(spark, tmp_path, dump):
    (tmp_path / "dump.txt").write_text(dump)
    loaded = load_dump(
        spark, str(tmp_path / "dump.txt"), "sync_queue", str(tmp_path / "loaded")
    )
    assert (loaded.table.read().count(), loaded.quarantine.read().count()) == (
        0,
        bool(dump),
    )


def test_malformed_records_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic records; all but the first are intentionally malformed.
    expected_errors = {
        "1\t2\ta\\\\n\\tb\t2024-01-01 10:00:00.25": None,
        "1\t2\tcut off": "expected 4 fields",
        "": "expected 4 fields",
        "\\N\t2\t856\t\\N": "encounter_id is null",
        "1\t2.0\t856\t\\N": "person_id is no valid bigint",
        "99999999999999999999\t2\t856\t\\N": "encounter_id is no valid bigint",
        "1\t2\tlone \\ slash\t\\N": "orders is no valid string",
        "1\t2\t856\t2024": "max_date_created is no valid timestamp_ntz",
        "1\t2\t856\t0000-00-00 00:00:00": "max_date_created is no valid timestamp_ntz",
    }
    (tmp_path / "dump.txt").write_text("\n".join(expected_errors) + "\n")
    loaded = load_dump(
        spark, str(tmp_path / "dump.txt"), "flat_orders", str(tmp_path / "loaded")
    )
    assert sorted_rows(loaded.table.read()) == [
        (1, 2, "a\\n\tb", at("2024-01-01 10:00:00.25"))
    ]
    quarantined = dict(
        sorted_rows(loaded.quarantine.read().select("record", "problem"))
    )
    assert quarantined == {
        record: error for record, error in expected_errors.items() if error
    }
