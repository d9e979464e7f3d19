"""End-to-end CLI tests, from loading a dump to exporting the report table."""

import json

import pytest

from screenline.cli import main
from screenline.jobs import discover_batch_jobs
from screenline.streaming import STREAM_JOBS
from tests.clinic import at, pack_answers, write_rows
from tests.comparing import sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def one_visit(clinic):
    clinic.location(10)
    clinic.person(1, birthdate=at("1990-01-01").date())
    clinic.encounter(1, 1, at("2023-01-01"), pack_answers("9434=703"))
    return clinic


def test_rebuild_sync_build_and_export(spark, run, one_visit, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "warehouse", "--profile", "by_form")
    run("rebuild", "--input", one_visit.save(), *warehouse_args)
    one_visit.encounter(2, 1, at("2024-01-01"))
    input_dir = one_visit.save()
    sync_stats = json.loads(
        run("refresh", "sync", "--input", input_dir, *warehouse_args)
    )
    assert (sync_stats["persons"], sync_stats["rows_written"]) == (1, 2)

    one_visit.rows["flat_obs"][0]["obs"] = pack_answers("5624=3")
    assert json.loads(run("audit", "--input", one_visit.save(), *warehouse_args)) == {
        "own_values": 1
    }
    run("enqueue", f"{input_dir}/person.parquet", *warehouse_args)
    run(
        "refresh",
        "build",
        "--input",
        input_dir,
        *warehouse_args,
        "--run-date",
        "2030-01-01",
    )
    assert run("compact", *warehouse_args).count("/parts/") == 3
    run("export", *warehouse_args, "--output", tmp_path / "export")
    exported_df = spark.read.parquet(str(tmp_path / "export")).select(
        "encounter_year", "age"
    )
    assert sorted_rows(exported_df) == [(2023, 40), (2024, 40)]


def test_run_passes_run_date_to_job(spark, run, one_visit, tmp_path):
    path_args = ("--input", one_visit.save(), "--output", tmp_path / "ages")
    run("run", "derive_age", *path_args, "--run-date", "2030-01-01")
    assert sorted_rows(spark.read.parquet(str(tmp_path / "ages"))) == [(1, 1, 40, 33)]


def test_stream_processes_available_data_and_stops(run, one_visit, warehouse, tmp_path):
    write_rows(
        "flat_obs", one_visit.rows["flat_obs"], tmp_path / "feeds/flat_obs/1.parquet"
    )
    path_args = ("--input", one_visit.save(), "--warehouse", warehouse.folder)
    run("stream", "daily_counts", *path_args, "--feeds", tmp_path / "feeds")
    counts_df = STREAM_JOBS["daily_counts"](None, warehouse).read()
    assert sorted_rows(counts_df) == [(10, at("2023-01-01").date(), 1, 0, 0, 1)]


def test_load_reports_loaded_and_quarantined_counts(run, tmp_path):
    (tmp_path / "dump.txt").write_text("1\n2\nthree\n")
    stdout = run(
        "load", "sync_queue", tmp_path / "dump.txt", "--output", tmp_path / "input"
    )
    assert json.loads(stdout) == {"loaded": 2, "quarantined": 1}


def test_jobs_prints_one_line_per_job(run):
    assert len(run("jobs").splitlines()) == len(discover_batch_jobs()) + len(
        STREAM_JOBS
    )
