"""Hand-computed boundary cases for each day threshold in the follow-up jobs."""

from datetime import date

import pytest

from screenline.indicators.coverage import countable_screenings
from screenline.patients.appointments import appointment_outcomes, month_end_caseload
from screenline.patients.treatment import care_cascade
from tests.clinic import at, pack_answers
from tests.comparing import sorted_rows


@pytest.fixture
def clinic(clinic):
    clinic.location(10)
    for person_id in range(1, 10):
        clinic.person(person_id)
    return clinic


def test_return_visits_are_on_time_within_7_days_and_late_within_90(spark, clinic):
    return_dates = (
        "2023-02-21",
        "2023-02-22",
        "2023-03-08",
        "2023-03-09",
        "2023-05-30",
        "2023-05-31",
    )
    for person_id, day in enumerate(return_dates, start=1):
        clinic.encounter(
            person_id, person_id, at("2023-01-01"), pack_answers("5096=2023-03-01")
        )
        clinic.encounter(10 + person_id, person_id, at(f"{day} 23:59"))
    clinic.encounter(7, 7, at("2024-01-01"), pack_answers("5096=2024-03-17"))
    clinic.encounter(8, 8, at("2024-01-01"), pack_answers("5096=2024-03-16"))
    clinic.encounter(
        9, 9, at("2024-01-01 08:00"), pack_answers("5096=2024-01-01 17:00:00")
    )
    outcomes_df = appointment_outcomes(spark, clinic.save(), as_of=date(2024, 6, 15))
    assert sorted_rows(outcomes_df.select("encounter_id", "days_late", "outcome")) == [
        (1, -8, "early"),
        (2, -7, "on_time"),
        (3, 7, "on_time"),
        (4, 8, "late"),
        (5, 90, "late"),
        (6, 91, "very_late"),
        (7, None, "pending"),
        (8, None, "lost"),
    ]


def test_caseload_counts_lapse_from_day_91_and_death_from_death_date(spark, clinic):
    clinic.encounter(1, 1, at("2023-01-31 23:59"), pack_answers("5096=2023-03-02"))
    clinic.encounter(2, 2, at("2023-02-01"), pack_answers("5096=2023-03-01"))
    clinic.encounter(3, 3, at("2023-02-01"))
    clinic.rows["person"][2]["death_date"] = at("2023-05-31 18:00")
    caseload_df = month_end_caseload(spark, clinic.save()).filter(
        "month_end < DATE'2023-07-01'"
    )
    assert sorted_rows(
        caseload_df.selectExpr("month(month_end)", "active", "lapsed", "dead")
    ) == [
        (1, 1, 0, 0),
        (2, 3, 0, 0),
        (3, 3, 0, 0),
        (4, 3, 0, 0),
        (5, 1, 1, 1),
        (6, 0, 2, 1),
    ]


def test_screening_is_countable_365_days_after_last_counted_screening(spark, clinic):
    screening_dates = (
        "2020-01-01 17:00",
        "2020-12-30",
        "2020-12-31 08:00",
        "2021-12-30",
        "2021-12-31",
    )
    for encounter_id, day in enumerate(screening_dates, start=1):
        clinic.encounter(encounter_id, 1, at(day))
    assert sorted_rows(
        countable_screenings(spark, clinic.save()).drop("person_id")
    ) == [
        (1, True, 1, 1),
        (2, False, 1, 1),
        (3, True, 2, 3),
        (4, False, 2, 3),
        (5, True, 3, 5),
    ]


def test_follow_up_window_spans_index_date_through_day_180(spark, clinic):
    for person_id in range(1, 6):
        clinic.encounter(
            person_id, person_id, at("2023-01-01 12:00"), pack_answers("9434=703")
        )
    clinic.encounter(11, 1, at("2022-12-31 23:59"), form=70)
    clinic.encounter(12, 2, at("2023-01-01 08:00"), form=70)
    clinic.encounter(13, 3, at("2023-06-30 23:59"), form=147)
    clinic.encounter(14, 4, at("2023-07-01"), form=147)
    clinic.encounter(15, 5, at("2023-06-30"), pack_answers("11761=10756"))
    assert sorted_rows(care_cascade(spark, clinic.save())) == [
        (date(2023, 1, 1), 2, 5, 1, 1, 1, 2)
    ]
