"""Tests for the report table against manually calculated expected values."""

from datetime import UTC, datetime

import pytest

from screenline.catalog import CURRENT, PROFILES
from screenline.operators.timeline import NEIGHBOUR_FACTS, EncounterClasses
from screenline.plans.report import NEIGHBOUR_SUFFIX, build_report_rows, report_schema
from screenline.plans.tables import flat_current
from screenline.programme import RUN_DATE
from screenline.sources import Sources
from tests.clinic import at, pack_answers
from tests.comparing import sorted_rows


@pytest.fixture
def example(clinic):
    clinic.location(10)
    clinic.location(20)
    for person_id, dob in enumerate(
        ["1985-06-16", "2023-11-15", "1990-01-01", "1970-06-15"], 1
    ):
        clinic.person(person_id, birthdate=at(dob).date())
    clinic.attribute(3, 28, "true")
    clinic.attribute(4, 28, "true", voided=1)
    screening = pack_answers(
        *("1839=1246", "9434=703", "9434=664", "10402=9434", "10402=2322"),
        *("5624=3", "7381=664", "5096=2024-02-10"),
    )
    colposcopy = pack_answers(
        "1839=1911", "7428=1066", "7477=7474", "7490=1447", "5096=2024-03-10"
    )
    pathology = pack_answers(
        "7423=7420", "7645=7216", "7645=7424", "9728=2024-03-12", "10207=8276"
    )
    clinic.encounter(
        101,
        1,
        at("2024-01-10 09:00"),
        screening,
        obs_datetimes=pack_answers("7381=2023-01-05"),
    )
    clinic.encounter(
        102, 1, at("2024-02-10 08:00"), colposcopy, form=70, location_id=20
    )
    clinic.lab(9001, 1, at("2024-02-10 17:00"), pack_answers("856=400"))
    clinic.encounter(103, 1, at("2024-02-20 09:00"), pack_answers("1839=1246"), form=2)
    clinic.encounter(
        104, 1, at("2024-03-01 10:00"), pack_answers("5096=2024-09-01"), location_id=99
    )
    clinic.encounter(105, 1, at("2024-03-15 11:00"), pathology, form=147)
    clinic.encounter(201, 2, at("2024-04-01 09:00"))
    clinic.encounter(301, 3, at("2024-04-02 09:00"), pack_answers("9434=703"))
    clinic.encounter(
        401,
        4,
        at("2024-05-01 15:00"),
        pack_answers("9434=703", "10380=7466", "11761=11760"),
    )
    clinic.encounter(
        402,
        4,
        at("2024-05-01 09:00"),
        pack_answers("9434=703"),
        form=70,
        location_id=20,
    )
    clinic.encounter(501, 5, at("2024-05-02 09:00"), pack_answers("9434=664"))
    return clinic


def neighbour_values(row, direction):
    return tuple(row[f"{direction}_{field}"] for field in NEIGHBOUR_FACTS)


def test_decodes_fields_and_calculates_ages(spark, example):
    rows = flat_current(spark, example.save()).collect()
    assert {row.encounter_id: (row.age, row.decoded.split("|")) for row in rows} == {
        101: (
            38,
            [
                "cur_visit_type=1",
                "gravida=3",
                "prior_via_result=1",
                "prior_via_date=2023-01-05 00:00:00",
                "screening_method=9434 ## 2322",
                "via_or_via_vili_test_result=1",
                "hpv_test_result=1",
                "screening_rtc_date=2024-02-10 00:00:00",
            ],
        ),
        102: (
            38,
            [
                "dysp_visit_type=1",
                "dysp_satisfactory_colposcopy=2",
                "dysp_cervical_lesion_size=1",
                "dysp_visual_impression_vagina=2",
                "dysp_visual_impression_vulva=2",
                "dysp_rtc_date=2024-03-10 00:00:00",
            ],
        ),
        105: (
            38,
            [
                "gynp_pap_smear_results=5",
                "gynp_diagnosis_date=2024-03-12 00:00:00",
                "gynp_biopsy_cervix_result=2",
            ],
        ),
        201: (1, [""]),
        401: (
            54,
            [
                "via_or_via_vili_test_result=2",
                "hpv_test_result=2",
                "treatment_method=2",
                "cryotherapy_status=2",
            ],
        ),
        402: (54, [""]),
    }
    assert all(
        row.uuid == row.location_uuid == f"loc-{row.location_id}" for row in rows
    )


def test_prev_and_next_encounters_include_labs_and_visits_at_unknown_locations(
    spark, example
):
    rows = {
        row.encounter_id: row for row in flat_current(spark, example.save()).collect()
    }
    lab = (at("2024-02-10 17:00"), 99999)
    unknown_location = (
        at("2024-03-01 10:00"),
        69,
        at("2024-03-01 10:00"),
        99,
        at("2024-09-01"),
    )
    nulls = (None,) * 5
    morning = at("2024-05-01 09:00")
    afternoon = at("2024-05-01 15:00")
    assert {
        key: (neighbour_values(row, "prev"), neighbour_values(row, "next"))
        for key, row in rows.items()
    } == {
        101: (nulls, (*lab, at("2024-02-10 08:00"), 20, None)),
        102: ((*lab, at("2024-01-10 09:00"), 10, at("2024-02-10")), unknown_location),
        105: (unknown_location, nulls),
        201: (nulls, nulls),
        401: ((morning, 70, morning, 20, None), nulls),
        402: (nulls, (afternoon, 69, afternoon, 10, None)),
    }


def test_other_encounter_classes_are_ordered_but_not_treated_as_clinical_visits(
    spark, clinic
):
    clinic.location(10)
    clinic.person(1)
    clinic.encounter(1, 1, at("2024-01-10 08:00"), form=21)
    clinic.encounter(2, 1, at("2024-01-10 09:00"), form=69)
    clinic.encounter(3, 1, at("2024-01-10 10:00"), form=110)
    classes = EncounterClasses(non_clinical=(21,), other=(110,))
    report_df = build_report_rows(
        Sources(spark, clinic.save()), CURRENT, RUN_DATE, classes=classes
    )
    columns = (
        name + NEIGHBOUR_SUFFIX
        for name in ("prev_encounter_type", "prev_clinical_location_id")
    )
    assert sorted_rows(report_df.select("encounter_id", *columns)) == [
        (1, 69, 10),
        (2, 110, None),
        (3, None, None),
    ]


@pytest.mark.parametrize("profile", PROFILES.values(), ids=PROFILES)
def test_report_matches_declared_schema(spark, empty, profile):
    expected = [
        (field.name, field.dataType.simpleString()) for field in report_schema(profile)
    ]
    assert (
        build_report_rows(Sources(spark, empty), profile, RUN_DATE).dtypes == expected
    )


def test_rerun_adds_no_rows_and_updates_date_created(spark, example, warehouse):
    data_dir = example.save()
    first_run = sorted_rows(flat_current(spark, data_dir, output_dir=warehouse.folder))
    started_at = datetime.now(UTC).replace(tzinfo=None)
    assert (
        sorted_rows(flat_current(spark, data_dir, output_dir=warehouse.folder))
        == first_run
    )
    report_df = warehouse.report(CURRENT).read()
    [(created_at,)] = sorted_rows(report_df.select("date_created").distinct())
    assert len(report_df.columns) == 89 and started_at <= created_at
