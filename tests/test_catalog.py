"""Test that profiles reproduce their revisions, bugs included, and corrected profiles fix them."""

from datetime import datetime

import pytest

from screenline.catalog import BY_FORM, CURRENT, DRAFT, UNGATED, profile_named
from screenline.catalog.fields import CodedField
from screenline.operators.decode import decode_fields
from screenline.plans.report import report_schema
from tests.clinic import pack_answers

FORMS_SCHEMA = "encounter_type int, obs string, obs_datetimes string"
OBSERVED_AT = datetime(2023, 1, 5)


def decode(spark, profile_name, field_name, form, *answers):
    df = spark.createDataFrame(
        [(form, pack_answers(*answers), pack_answers("7381=2023-01-05"))], FORMS_SCHEMA
    )
    return decode_fields(df, [profile_named(profile_name).field(field_name)]).collect()[
        0
    ][field_name]


def test_profiles_have_expected_column_counts(spark):
    column_counts = [
        len(report_schema(profile)) for profile in (CURRENT, DRAFT, BY_FORM, UNGATED)
    ]
    assert column_counts == [89, 89, 88, 74]
    assert [len(CURRENT.fields_on(form)) for form in (69, 70, 147)] == [32, 20, 17]


@pytest.mark.parametrize(
    "profile", [CURRENT, DRAFT, BY_FORM, UNGATED], ids=lambda p: p.name
)
def test_rules_respect_precedence_and_form_restrictions(spark, profile):
    cases = []
    for field in profile.fields:
        if not isinstance(field, CodedField):
            continue
        for index, (answer, code) in enumerate(field.rules):
            lowest_priority_first = pack_answers(
                *(
                    f"{field.concept}={value}"
                    for value in reversed(field.answers[index:])
                )
            )
            matching_form = field.forms[0] if field.forms else 69
            off_form_code = (
                code
                if not field.forms or answer in field.on_any_form
                else field.off_form
            )
            cases.append((matching_form, lowest_priority_first, None, field.name, code))
            cases.append(
                (
                    2,
                    pack_answers(f"{field.concept}={answer}"),
                    None,
                    field.name,
                    off_form_code,
                )
            )
    df = spark.createDataFrame(cases, f"{FORMS_SCHEMA}, name string, code int")
    for row in decode_fields(df, profile.fields).collect():
        assert str(row[row.name]) == str(row.code), (row.name, row.obs)


@pytest.mark.parametrize(
    ("profile", "name", "form", "answers", "kept", "corrected"),
    [
        ("current", "visual_impression_vulva", 69, ["7490=1447", "7487=9177"], 2, 3),
        ("current", "dysp_visual_impression_vulva", 70, ["7490=1115"], 1, None),
        ("current", "gynp_endometrium_result", 147, ["10207=8276"], None, 4),
        ("current", "hpv_test_result", 69, ["9434=703"], 2, 2),
        ("current", "dysp_cervical_lesion_size", 70, ["7477=9619"], 4, 4),
        ("current", "gynp_pathology_management_plan", 147, ["7500=7498"], "2", "2"),
        ("current", "prior_via_date", 69, ["7381=664"], OBSERVED_AT, OBSERVED_AT),
        ("current", "prior_via_date", 69, ["9434=664"], None, None),
        ("draft", "prior_via_date", 69, ["7381=664"], None, None),
        ("draft", "screening_method", 69, ["10402=2322", "10402=885"], "3", "3"),
        ("by_form", "pregnancy_status", 70, ["8351=1065", "8351=1066"], 0, None),
        ("by_form", "pathology_vulval_exam_findings", 69, [], 0, None),
        ("by_form", "pathology_vulval_exam_findings", 147, [], None, None),
        ("by_form", "prior_via_result_date", 69, ["9589=1065"], None, OBSERVED_AT),
        ("by_form", "diagnosis_date", 147, ["9728=2023-01-05"], None, OBSERVED_AT),
        ("by_form", "gyn_path_pap_smear_results", 147, ["7423=7420"], None, 5),
        ("by_form", "dysplasia_cervix_impression", 70, ["7484=11150"], 1, 1),
        ("by_form", "satisfactory_colposcopy", 70, ["7428=1066"], 0, 0),
        ("ungated", "visual_impression_vulva", 147, ["7487=1116"], None, 4),
        ("ungated", "viral_load", 70, ["856=1,200"], 1.0, 1.0),
        ("ungated", "viral_load_date", 69, ["0=2023-01-05"], None, None),
        ("ungated", "via_assessment_notes", 69, ["7222=a=b", "7222=c"], "a=b", "a=b"),
    ],
)
def test_known_quirks_in_original_and_corrected_profiles(
    spark, profile, name, form, answers, kept, corrected
):
    assert decode(spark, profile, name, form, *answers) == kept
    assert decode(spark, f"{profile}_corrected", name, form, *answers) == corrected


def test_unknown_profile_or_field_raises():
    with pytest.raises(ValueError, match="by_form"):
        profile_named("latest")
    with pytest.raises(KeyError):
        CURRENT.revised("typo", UNGATED.field("cancer_staging"))
