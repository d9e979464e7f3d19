"""Tests for builds and syncs: patient selection, run logging, and failure recovery."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from screenline.catalog import BY_FORM, PROFILES
from screenline.indicators.periods import yearly_report
from screenline.plans.build import Build
from screenline.plans.maintenance import purge_voided_persons, upsert_encounters
from screenline.plans.monitoring import (
    build_outcomes,
    changed_patients,
    refresh_watermarks,
)
from screenline.plans.refresh import (
    enqueue,
    queue_drifted,
    rebuild_all,
    refresh,
    repair_drift,
)
from screenline.plans.report import build_report_rows, visit_view
from screenline.plans.runs import RunResult
from screenline.plans.sync import Sync
from screenline.plans.upgrade import upgrade_report
from screenline.plans.warehouse import Warehouse
from screenline.programme import RUN_DATE
from screenline.sources import Sources
from screenline.storage import CommitId
from screenline.streaming import ReportSync
from tests.clinic import Clinic, at, pack_answers
from tests.comparing import sorted_rows
from tests.crashes import SimulatedCrash, crash_before_commit

WATERMARK = at("2024-02-01")
LATER = at("2024-03-01")

# Refresh logic is independent of the decoded fields, so use only two to speed up query planning.
_FIELDS = map(
    PROFILES["current"].field, ("via_or_via_vili_test_result", "screening_rtc_date")
)
CURRENT = replace(PROFILES["current"], fields=tuple(_FIELDS))


@pytest.fixture(autouse=True)
def narrow_profile(monkeypatch):
    monkeypatch.setitem(PROFILES, CURRENT.name, CURRENT)


def make_nine_patient_clinic(base_dir) -> Clinic:
    """Create nine patients, where patient n has encounter IDs 10n + 1 and 10n + 2."""
    clinic = Clinic(base_dir)
    clinic.location(10)
    for person_id in range(1, 10):
        clinic.person(person_id)
        clinic.encounter(
            person_id * 10 + 1, person_id, at("2024-01-01"), pack_answers("9434=664")
        )
        clinic.encounter(
            person_id * 10 + 2, person_id, WATERMARK, pack_answers("9434=664")
        )
    return clinic


@pytest.fixture
def clinic(tmp_path):
    return make_nine_patient_clinic(tmp_path)


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("first-build")
    warehouse = Warehouse.at(spark, base_dir / "warehouse")
    rebuild_all(
        Sources(spark, make_nine_patient_clinic(base_dir).save()),
        warehouse,
        CURRENT,
        RUN_DATE,
    )
    return warehouse


@pytest.fixture
def built(first_build, warehouse):
    shutil.copytree(first_build.folder, warehouse.folder)
    return warehouse


def update_encounter(clinic, encounter_id, **columns):
    [row] = [
        row for row in clinic.rows["flat_obs"] if row["encounter_id"] == encounter_id
    ]
    row.update(columns)


def delete_encounters(clinic, *encounter_ids):
    remaining = [
        row
        for row in clinic.rows["flat_obs"]
        if row["encounter_id"] not in encounter_ids
    ]
    clinic.rows["flat_obs"] = remaining


def run(mode, data_dir, warehouse, profile="current", **options) -> RunResult:
    return refresh(
        warehouse.spark, mode, profile, data_dir, warehouse.folder, RUN_DATE, **options
    )


def stored(warehouse):
    return sorted_rows(visit_view(warehouse.report(CURRENT).read()))


def fresh(spark, data_dir):
    return sorted_rows(
        visit_view(build_report_rows(Sources(spark, data_dir), CURRENT, RUN_DATE))
    )


def logged_watermarks(warehouse):
    return sorted_rows(warehouse.log().read().select("table_name", "date_updated"))


def test_sync_selects_patients_from_all_feeds_and_queue_with_exclusive_watermark(
    clinic, built
):
    clinic.add("encounter", encounter_id=11, patient_id=1, date_changed=LATER)
    clinic.encounter(23, 2, at("2020-01-01"), form=2, max_date_created=LATER)
    clinic.lab(900, 3, LATER)
    clinic.add("flat_orders", encounter_id=41, person_id=4, max_date_created=LATER)
    clinic.rows["person"][4]["date_voided"] = LATER
    clinic.rows["person"][5]["date_changed"] = LATER
    clinic.rows["person"][7]["date_changed"] = WATERMARK
    clinic.queue("sync_queue", 7)
    data_dir = clinic.save()

    assert run("sync", data_dir, built) == RunResult(7, 7, 14, WATERMARK)
    created_at = dict(
        sorted_rows(built.report(CURRENT).read().select("person_id", "date_created"))
    )
    assert [pid for pid in created_at if created_at[pid] > created_at[9]] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    first_sync_rows = stored(built)
    assert run("sync", data_dir, built) == RunResult(0, 0, 0, LATER)
    assert stored(built) == first_sync_rows == fresh(built.spark, data_dir)


def test_sync_handles_backdated_deleted_and_reassigned_encounters(clinic, built):
    clinic.encounter(10, 1, at("2023-01-01"), max_date_created=LATER)
    delete_encounters(clinic, 21, 22)
    update_encounter(clinic, 31, person_id=4, max_date_created=LATER)
    clinic.queue("sync_queue", 2, 3)
    data_dir = clinic.save()
    run("sync", data_dir, built)
    assert stored(built) == fresh(built.spark, data_dir)


def test_untimestamped_changes_are_detected_as_drift_and_repaired_by_build(
    spark, clinic, built
):
    update_encounter(clinic, 11, obs=pack_answers("9434=703"))
    delete_encounters(clinic, 22)
    update_encounter(clinic, 31, person_id=4, max_date_created=LATER)
    clinic.person(10)
    clinic.encounter(101, 10, at("2020-01-01"))
    data_dir = clinic.save()
    run("sync", data_dir, built)

    drift_df = queue_drifted(Sources(spark, data_dir), built, CURRENT, RUN_DATE)
    assert sorted_rows(drift_df) == [
        (11, "own_values", 1, 1),
        (21, "neighbours", 2, 2),
        (22, "ghost", 2, None),
        (32, "neighbours", 3, 3),
        (101, "missing", None, 10),
    ]
    run("build", data_dir, built)
    assert stored(built) == fresh(spark, data_dir)


def test_build_skips_test_and_unqueued_patients_and_preserves_watermark(clinic, built):
    for encounter_id in (11, 21, 31):
        update_encounter(
            clinic, encounter_id, obs=pack_answers("9434=703"), max_date_created=LATER
        )
    clinic.attribute(2, 28, "TRUE")
    clinic.queue("build_queue", 1, 1, 2, None, 77)
    assert run("build", clinic.save(), built) == RunResult(3, 2, 2)
    results = {row[0]: row[4] for row in stored(built)}
    assert (results[11], results[21], results[31], len(results)) == (2, 1, 1, 18)
    assert logged_watermarks(built) == [("flat_current", WATERMARK)] * 2


def test_batched_builds_match_full_build(spark, clinic, warehouse):
    clinic.queue("build_queue", *range(1, 10))
    data_dir = clinic.save()
    assert run("build", data_dir, warehouse, size=6, cycle_size=3) == RunResult(
        6, 6, 12
    )
    assert sorted_rows(warehouse.queue(CURRENT, "build_queue").read()) == [
        (7,),
        (8,),
        (9,),
    ]
    assert run("build", data_dir, warehouse, size=6) == RunResult(3, 3, 6)
    assert stored(warehouse) == fresh(spark, data_dir)


def test_person_enqueued_during_build_dequeue_stays_queued(
    spark, clinic, warehouse, monkeypatch
):
    def enqueue_during_lookup(log, profile):
        enqueue(warehouse, CURRENT, spark.range(2, 3).toDF("person_id"))

    enqueue(warehouse, CURRENT, spark.range(1, 2).toDF("person_id"))
    monkeypatch.setattr("screenline.plans.build.last_watermark", enqueue_during_lookup)
    build = Build(Sources(spark, clinic.save()), warehouse, CURRENT)
    build.take()
    assert sorted_rows(build.queue.read()) == [(2,)]


def test_resumed_build_reuses_staged_rows(spark, clinic, warehouse):
    clinic.queue("build_queue", 1, 2)
    original_sources = Sources(spark, clinic.save())
    interrupted_build = Build(original_sources, warehouse, CURRENT)
    interrupted_build.queue.create(original_sources["build_queue"])
    interrupted_build.take()
    assert interrupted_build.stage(cycle_size=1)
    with pytest.raises(RuntimeError, match="staged"):
        interrupted_build.publish()
    assert not stored(warehouse) and not logged_watermarks(warehouse)

    delete_encounters(clinic, 11, 21)
    Build(Sources(spark, clinic.save()), warehouse, CURRENT).run()
    assert [row[0] for row in stored(warehouse)] == [11, 12, 22] and len(
        logged_watermarks(warehouse)
    ) == 1


@pytest.mark.parametrize("overtaken_by", ["sync", "rebuild"])
def test_resumed_build_preserves_intervening_writes(spark, clinic, built, overtaken_by):
    clinic.queue("build_queue", 1, 2, 3)
    interrupted_build = Build(Sources(spark, clinic.save()), built, CURRENT)
    interrupted_build.admit()
    interrupted_build.take()
    interrupted_build.stage()

    clinic.encounter(13, 1, LATER, pack_answers("9434=703"))
    update_encounter(clinic, 22, person_id=4, max_date_created=LATER)
    data_dir = clinic.save()
    if overtaken_by == "sync":
        run("sync", data_dir, built)
    else:
        rebuild_all(Sources(spark, data_dir), built, CURRENT, RUN_DATE)
    assert run("build", data_dir, built) == RunResult(3, 3, 6)
    assert stored(built) == fresh(spark, data_dir)


def test_source_and_manual_build_requests_are_processed_exactly_once(
    spark, clinic, warehouse
):
    enqueue(warehouse, CURRENT, spark.range(9, 10).toDF("person_id"))
    clinic.queue("build_queue", 1, 2, 77)
    assert run("build", clinic.save(), warehouse).persons == 4
    clinic.queue("build_queue", 2, 3)
    data_dir = clinic.save()
    assert [run("build", data_dir, warehouse).persons for _ in "12"] == [2, 0]
    assert sorted_rows(
        build_outcomes(Build(Sources(spark, data_dir), warehouse, CURRENT))
    ) == [
        (1, 1, 1, 2, "built"),
        (2, 1, 2, 2, "built"),
        (3, 2, 2, 2, "built"),
        (9, 1, 1, 2, "built"),
        (77, 1, 1, 0, "unknown_person"),
    ]


def test_monitoring_reports_pending_patients_and_watermarks_for_next_sync(
    spark, clinic, built
):
    clinic.queue("sync_queue", 1)
    update_encounter(clinic, 21, max_date_created=LATER)
    run("sync", clinic.save(), built)
    clinic.queue("sync_queue", 3)
    clinic.lab(900, 4, at("2024-04-01"))
    data_dir = clinic.save()
    pending_df = changed_patients(spark, data_dir, output_dir=built.folder).select(
        "person_id"
    )
    assert sorted_rows(pending_df) == [(3,), (4,)]
    watermarks = sorted_rows(
        refresh_watermarks(spark, data_dir, output_dir=built.folder)
    )
    assert watermarks == [("flat_current", 2, LATER, LATER, 0, 0)]
    assert run("sync", data_dir, built).persons == 2


def test_streamed_changes_persist_after_sync_build_and_drift_repair(
    spark, clinic, built
):
    encounters = {row["encounter_id"]: row for row in clinic.rows["flat_obs"]}
    cdc_metadata = {"change_id": 1, "changed_at": LATER, "deleted": False}
    changes = {
        12: {"deleted": True},
        21: {"obs": pack_answers("9434=703")},
        31: {"person_id": 4},
    }
    for encounter_id, change in changes.items():
        clinic.add(
            "flat_obs_changes", **encounters[encounter_id] | cdc_metadata | change
        )
    clinic.queue("sync_queue", 1, 2, 3)
    clinic.queue("build_queue", 1, 2, 4)
    data_dir = clinic.save()
    sources = Sources(spark, data_dir)
    ReportSync(sources, built, profile=CURRENT).apply(
        sources["flat_obs_changes"], CommitId("", 0)
    )

    delete_encounters(clinic, 12)
    update_encounter(clinic, 21, **changes[21])
    update_encounter(clinic, 31, **changes[31])
    expected = fresh(spark, clinic.save())
    for mode in ("sync", "build"):
        assert run(mode, data_dir, built).persons == 3
        assert stored(built) == expected
    assert repair_drift(sources, built, CURRENT, RUN_DATE).isEmpty()


def test_sql_view_reflects_refreshed_report(spark, clinic, built):
    built.report(CURRENT).serve_as("served_report")
    clinic.encounter(
        10, 1, at("2023-12-31"), pack_answers("9434=703"), max_date_created=LATER
    )
    run("sync", clinic.save(), built)
    yearly_rows = sorted_rows(
        yearly_report(spark, "served_report").drop("location_uuid")
    )
    assert yearly_rows == [(10, 2023, 1, 1, 1, 1), (10, 2024, 18, 9, 0, 9)]
    assert yearly_report(spark, "served_report", 2023, 2023).count() == 1


def test_upgrade_replaces_report_only_when_encounters_match(spark, clinic, built):
    new_profile = replace(
        CURRENT, fields=(BY_FORM.field("gravida"), *CURRENT.fields[1:])
    )
    original_sources = Sources(spark, clinic.save())
    original_rows = stored(built)
    delete_encounters(clinic, 11)
    with pytest.raises(RuntimeError, match="1 encounters"):
        upgrade_report(
            Sources(spark, clinic.save()), built, CURRENT, new_profile, RUN_DATE
        )
    assert stored(built) == original_rows
    assert sorted_rows(
        upgrade_report(original_sources, built, CURRENT, new_profile, RUN_DATE)
    ) == [
        ("gravida", "added", None, 0, None),
        ("screening_rtc_date", "kept", 0, 0, 0),
        ("via_or_via_vili_test_result", "dropped", 18, None, None),
    ]
    assert (
        "gravida" in built.report(new_profile).read().columns
        and len(logged_watermarks(built)) == 2
    )


@pytest.mark.parametrize(
    ("kind", "commit"),
    [*((Build, n) for n in range(8)), *((Sync, n) for n in range(4))],
)
def test_crash_at_any_commit_causes_no_data_loss_or_duplicates(
    spark, clinic, built, kind, commit
):
    old_rows = stored(built)
    delete_encounters(clinic, 11)
    update_encounter(clinic, 21, obs=pack_answers("9434=703"), max_date_created=LATER)
    data_dir = clinic.save()
    new_rows = fresh(spark, data_dir)
    job = kind(Sources(spark, data_dir), built, CURRENT)
    job.queue.create(spark.range(1, 3 if kind is Build else 2).toDF("person_id"))

    with crash_before_commit(commit), pytest.raises(SimulatedCrash):
        job.run()
    assert stored(built) in (old_rows, new_rows)
    kind(Sources(spark, data_dir), built, CURRENT).run()
    assert stored(built) == new_rows and job.queue.read().isEmpty()
    assert [watermark for _, watermark in logged_watermarks(built)] == [
        WATERMARK,
        LATER if kind is Sync else WATERMARK,
    ]


def test_tables_and_watermarks_are_isolated_per_profile(clinic, built):
    clinic.queue("sync_queue", 1)
    original_rows = stored(built)
    assert run("sync", clinic.save(), built, "by_form") == RunResult(1, 1, 2, None)
    assert built.report(BY_FORM).read().count() == 2 and stored(built) == original_rows


@pytest.mark.parametrize(
    "wrong",
    [
        {"mode": "purge"},
        {"profile": "latest"},
        {"run_date": "today"},
        {"size": 0},
        {"data": ""},
    ],
)
def test_refresh_rejects_invalid_arguments_before_writing(
    spark, clinic, warehouse, wrong
):
    defaults = {
        "mode": "build",
        "profile": "current",
        "data": clinic.save(),
        "run_date": RUN_DATE,
    }
    with pytest.raises(ValueError):
        refresh(spark, output_dir=warehouse.folder, **defaults | wrong)
    assert not Path(warehouse.folder).exists()


def test_purge_voided_persons_is_idempotent(spark, clinic, built):
    clinic.rows["person"][0]["date_voided"] = at("2019-01-01")
    data_dir = clinic.save()
    purge_results = [
        sorted_rows(
            purge_voided_persons(
                spark, data_dir, output_dir=built.folder, profile=CURRENT
            )
        )
        for _ in "12"
    ]
    assert purge_results == [[(10, 18, 2, 1, 16)], [(10, 16, 0, 0, 16)]]


def test_upsert_encounters_is_idempotent(spark, awkward, warehouse):
    first_run = sorted_rows(
        upsert_encounters(spark, awkward, output_dir=warehouse.folder)
    )
    assert (
        sorted_rows(upsert_encounters(spark, awkward, output_dir=warehouse.folder))
        == first_run
    )
