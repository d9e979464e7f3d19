"""Test models using holdout accuracy or brute force, and approximations against exact results."""

import math
import re

import numpy as np
import pytest

from screenline.definitions import expand_sql_template
from screenline.indicators.estimates import approx_entry_delay, approx_patients_screened
from screenline.models.findings import frequent_finding_sets
from screenline.models.forecast import screening_volume_forecast
from screenline.models.risk import abnormal_via_model, missed_return_model
from screenline.models.segments import FEATURES, patient_segments
from screenline.network.locations import referral_hub_rank
from tests.clinic import at, make_edge_case_clinic, pack_answers
from tests.comparing import run_sql, sorted_rows

SCORED_CASES = {
    abnormal_via_model: """
        SELECT encounter_id, person_id, abnormal FROM $screenings
        WHERE via_result IS NOT NULL AND year(day) >= 2023
    """,
    missed_return_model: """
        SELECT encounter_id, person_id, NOT EXISTS (
            FROM $visits v
            WHERE v.person_id = f.person_id AND v.day BETWEEN f.day + 1 AND f.return_date + 90
        ) AS missed
        FROM (SELECT DISTINCT ON (person_id) * FROM $screenings ORDER BY turn) f
        WHERE return_date > day AND DATE '2024-06-15' - return_date > 90 AND year(day) >= 2022
    """,
}


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def query_expected_rows(sql, input_dir):
    return sorted_rows(run_sql(expand_sql_template(sql), input_dir))


def test_future_data_does_not_leak_into_risk_scores_or_forecast(spark, tmp_path):
    clinic = make_edge_case_clinic(tmp_path)
    baseline_dir = clinic.save()
    for row in clinic.rows["flat_obs"]:
        if row["obs"] and row["encounter_datetime"].year >= 2023:
            row["obs"] = row["obs"].replace("9434=664", "9434=703")
    relabelled_dir = clinic.save()
    clinic.rows["flat_obs"] = [
        row for row in clinic.rows["flat_obs"] if row["encounter_datetime"].year < 2024
    ]
    for job, modified_dir in (
        (abnormal_via_model, relabelled_dir),
        (screening_volume_forecast, clinic.save()),
    ):
        expected, actual = (
            [row[-1] for row in sorted_rows(job(spark, path))]
            for path in (baseline_dir, modified_dir)
        )
        assert expected and actual == pytest.approx(expected)


def test_model_returns_probabilities_without_training_data(spark, clinic):
    clinic.location(10)
    clinic.person(1)
    clinic.encounter(1, 1, at("2024-01-01"), pack_answers("9434=703"))
    assert sorted_rows(abnormal_via_model(spark, clinic.save())) == [
        (1, 1, True, pytest.approx(0.5))
    ]


def test_segments_explain_most_of_the_variance(spark, data_root):
    patients = patient_segments(spark, str(data_root / "sf0.01")).toPandas()
    features = patients[list(FEATURES)].astype(float)
    scaled = (features - features.mean()) / features.std(ddof=0)
    residual = scaled - scaled.groupby(patients.segment).transform("mean")
    assert set(patients.segment) == set(range(5))
    assert (residual**2).values.sum() < 0.45 * (scaled**2).values.sum()
    assert patients.groupby(list(FEATURES)).segment.nunique().max() == 1


@pytest.mark.parametrize("tables", ["awkward", "large"])
def test_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    delays_sql = """
        SELECT location_id,
            list_sort(list((epoch_us(max_date_created) - epoch_us(encounter_datetime)) // 1000000))
        FROM flat_obs WHERE location_id IS NOT NULL AND max_date_created IS NOT NULL GROUP BY ALL
    """
    estimates = sorted_rows(approx_entry_delay(spark, input_dir))
    for (location_id, n, *quantiles), (expected_location_id, sorted_delays) in zip(
        estimates, query_expected_rows(delays_sql, input_dir), strict=True
    ):
        assert (location_id, n) == (expected_location_id, len(sorted_delays))
        for q, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                quantile
                in sorted_delays[
                    max(math.floor((q - 0.002) * n) - 1, 0) : math.ceil((q + 0.002) * n)
                ]
            )
