"""Tests that streams match their SQL definitions regardless of ordering, batching, or restarts."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from screenline import streaming
from screenline.catalog import CURRENT, UNGATED
from screenline.plans.report import visit_view
from screenline.sources import Sources
from screenline.storage import StoredTable
from tests.clinic import at, pack_answers, write_rows
from tests.comparing import sorted_rows


class StreamHarness:
    """Feed rows to a streaming job, restarting it from its checkpoint for each batch."""

    def __init__(self, job_type, spark, data_dir, warehouse, input_dir):
        self.inbox, self.deliveries = input_dir, 0
        for table in job_type.feeds:
            (input_dir / table).mkdir(parents=True)
        feeds = {
            name: streaming.read_feed(spark, str(input_dir / name), name)
            for name in job_type.feeds
        }
        self.job = job_type(
            Sources(spark, data_dir).replace(**feeds),
            warehouse.at(spark, warehouse.folder),
        )

    def deliver(self, **tables):
        self.deliveries += 1
        for table, rows in tables.items():
            write_rows(table, rows, self.inbox / table / f"{self.deliveries}.parquet")
        self.job.catch_up()

    def result(self):
        df = self.job.read()
        return visit_view(df) if isinstance(self.job, streaming.ReportSync) else df


def test_profiles_sharing_a_feed_each_log_their_batches(
    spark, clinic, warehouse, tmp_path
):
    change = {"change_id": 1, "changed_at": at("2024-06-02"), "deleted": True}
    change |= clinic.encounter(1, 1, at("2024-01-01"))
    harness = StreamHarness(
        streaming.ReportSync, spark, clinic.save(), warehouse, tmp_path / "inbox"
    )
    for profile in (CURRENT, UNGATED):
        warehouse.report(profile).clear()
    harness.deliver(flat_obs_changes=[change])
    replace(harness.job, profile=UNGATED).catch_up()
    logged_tables = sorted_rows(warehouse.log().read().select("table_name"))
    assert logged_tables == [("flat_current",), ("flat_ungated",)]


def test_patient_registered_between_batches_is_counted(
    spark, clinic, warehouse, tmp_path
):
    clinic.location(10)
    data_dir = clinic.save()
    harness = StreamHarness(
        streaming.DailyCounts, spark, data_dir, warehouse, tmp_path / "inbox"
    )
    for person_id in (1, 2):
        clinic.person(person_id)
        write_rows("person", clinic.rows["person"], Path(data_dir, "person.parquet"))
        harness.deliver(
            flat_obs=[clinic.encounter(person_id, person_id, at("2024-01-01"))]
        )
    assert harness.result().first().screenings == 2


@pytest.mark.parametrize(
    "job_type",
    [streaming.UntreatedAlerts, streaming.OrderMatches],
    ids=lambda job: job.name,
)
def test_single_patient_batch_scans_only_one_bucket(
    spark, clinic, warehouse, tmp_path, monkeypatch, job_type
):
    clinic.location(10)
    for person_id in range(1, 30):
        clinic.person(person_id)
        clinic.encounter(
            person_id, person_id, at("2023-01-01"), pack_answers("9434=703")
        )
        clinic.lab(100 + person_id, person_id, at("2023-01-01"), pack_answers("856=40"))
    harness = StreamHarness(
        job_type, spark, clinic.save(), warehouse, tmp_path / "inbox"
    )
    harness.deliver(**{table: clinic.rows[table] for table in job_type.feeds})

    scanned_paths = []
    original_scan = StoredTable._scan
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda self, paths: scanned_paths.extend(paths) or original_scan(self, paths),
    )
    next_batch = {
        "flat_obs": [clinic.encounter(99, 1, at("2023-02-01"), form=70)],
        "flat_lab_obs": [clinic.lab(199, 1, at("2023-02-01"), pack_answers("856=50"))],
    }
    harness.deliver(**{table: next_batch.get(table, []) for table in job_type.feeds})
    assert (
        len({path.rpartition("/")[2] for path in scanned_paths if "bucket=" in path})
        == 1
    )


def test_late_arriving_encounter_retracts_alert_only_if_care_was_timely(
    spark, clinic, warehouse, tmp_path
):
    clinic.location(10)
    clinic.person(1)
    abnormal_screening = clinic.encounter(
        1, 1, at("2023-01-01"), pack_answers("9434=703")
    )
    overdue_follow_up = clinic.encounter(2, 1, at("2023-04-02"), form=70)
    timely_follow_up = clinic.encounter(3, 1, at("2023-04-01 23:00"), form=147)
    harness = StreamHarness(
        streaming.UntreatedAlerts, spark, clinic.save(), warehouse, tmp_path / "inbox"
    )
    alerts_per_batch = []
    for encounter in (abnormal_screening, overdue_follow_up, timely_follow_up):
        harness.deliver(flat_obs=[encounter])
        alerts_per_batch.append(sorted_rows(harness.result()))
    expected_alert = (1, 1, 10, 2, at("2023-04-01").date())
    assert alerts_per_batch == [[expected_alert], [expected_alert], []]
