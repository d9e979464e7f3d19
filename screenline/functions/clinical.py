"""Named clinical columns derived from ``encounter_type`` and ``obs``.

These are the programme's working definitions. Every indicator and follow-up list is built from
them, so that "abnormal" or "treated" means the same thing in every report.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenline import concepts
from screenline.functions import packed
from screenline.functions.calendar import age_on
from screenline.functions.values import as_date, as_number
from screenline.programme import DYSPLASIA, PATHOLOGY, SCREENING

NEGATIVE, POSITIVE, SUSPICIOUS = 1, 2, 3

# Answer ids from the clinic's concept dictionary, in priority order for forms that have several.
VIA_RESULTS = {664: NEGATIVE, 703: POSITIVE, 6971: SUSPICIOUS}
TEST_RESULTS = {664: "negative", 703: "positive"}
HIV_STATUSES = (664, 703, 1067)
VISIT_REASONS = {
    7850: "initial",
    9651: "routine",
    11755: "post_treatment",
    1185: "treatment",
    11758: "complications",
}
SCREENING_METHODS = {9434: "via", 10420: "vili", 885: "pap", 2322: "hpv"}
TREATMENT_METHODS = {
    1107: "none",
    7466: "cryotherapy",
    7147: "leep",
    11757: "thermocoagulation",
    1667: "other",
}
LEEP_STATUSES = {11760: "single_visit", 11759: "postponed", 10115: "referred"}
ABLATION_STATUSES = {10756: "done", **LEEP_STATUSES}
TREATMENT_STATUSES = {
    "cryotherapy": (concepts.CRYOTHERAPY_STATUS, ABLATION_STATUSES),
    "leep": (concepts.LEEP_STATUS, LEEP_STATUSES),
    "thermocoagulation": (concepts.THERMOCOAGULATION_STATUS, ABLATION_STATUSES),
}
COMPLETED_STATUSES = ("done", "single_visit")
BIOPSY_GRADES = {
    "cancer": (8276, 9617, 7421, 7422, 9618),
    "high": (7425, 7216, 9621),
    "low": (7424, 1447, 9620),
    "benign": (1115, 149, 8282),
}
CANCER_STAGES = (9852, 9856, 9860, 9864)


def is_form(*forms: int) -> Column:
    """Check whether the encounter type is one of ``forms``."""
    return F.expr(
        f"encounter_type IN ({', '.join(map(str, forms))})" if forms else "false"
    )


def count_visits_by_form() -> list[Column]:
    """Return aggregates that count a group's encounters for each of the three form types."""
    forms = {
        "screenings": SCREENING,
        "colposcopies": DYSPLASIA,
        "pathology_reports": PATHOLOGY,
    }
    return [F.count_if(is_form(form)).alias(name) for name, form in forms.items()]


def via_result() -> Column:
    """Decode the visual inspection with acetic acid result: 1 negative, 2 positive, 3 suspicious."""
    return _decode_on_form(SCREENING, concepts.VIA_RESULT, VIA_RESULTS).alias(
        "via_result"
    )


def is_abnormal(result: Column | str = "via_result") -> Column:
    """Check whether a VIA result is positive or suspicious of cancer; false if it is null."""
    return F.coalesce(result, F.lit(NEGATIVE)) > NEGATIVE


def hiv_status() -> Column:
    """Decode the HIV status on a screening form: 1 negative, 2 positive, 3 unknown."""
    return _decode_on_form(SCREENING, concepts.HIV_STATUS, HIV_STATUSES).alias(
        "hiv_status"
    )


def hiv_group() -> Column:
    """Label the HIV status ``negative`` or ``positive``; ``unknown`` for other or no answers."""
    status = packed.decode_answer(concepts.HIV_STATUS, TEST_RESULTS)
    return F.coalesce(status, F.lit("unknown")).alias("hiv_group")


def age_band(day: str = "day") -> Column:
    """Return the reporting age band on ``day``. Requires a ``birthdate`` column."""
    age = age_on(day)
    band = (
        F.when(age < 25, "under_25")
        .when(age < 50, "25_to_49")
        .when(age >= 50, "50_plus")
    )
    return band.otherwise("unknown").alias("age_band")


def screening_methods() -> Column:
    """Return an array of the screening methods used; empty if none is recorded."""
    method_exprs = (
        F.when(packed.has_answer(concepts.SCREENING_METHOD, answer), method)
        for answer, method in SCREENING_METHODS.items()
    )
    return F.array_compact(F.array(*method_exprs)).alias("methods")


def treatment_method() -> Column:
    """Decode the treatment chosen at a screening, including ``none``; null if not recorded."""
    return packed.decode_answer(concepts.TREATMENT_METHOD, TREATMENT_METHODS).alias(
        "treatment_method"
    )


def treatment_status() -> Column:
    """Decode the chosen treatment's status, using only that method's status concept."""
    method = treatment_method()
    status_exprs = (
        F.when(method == name, packed.decode_answer(concept, statuses))
        for name, (concept, statuses) in TREATMENT_STATUSES.items()
    )
    return F.coalesce(*status_exprs, F.lit("no_status")).alias("treatment_status")


def treated() -> Column:
    """Check whether a screening records any completed treatment, regardless of the chosen method."""
    completed_answers = {
        concept: [
            answer
            for answer, status in statuses.items()
            if status in COMPLETED_STATUSES
        ]
        for concept, statuses in TREATMENT_STATUSES.values()
    }
    return (is_form(SCREENING) & packed.has_any_answer(completed_answers)).alias(
        "treated"
    )


def return_date() -> Column:
    """Extract the date of the next appointment."""
    return as_date(packed.first_value(concepts.RETURN_DATE)).alias("return_date")


def gravida() -> Column:
    """Extract the number of pregnancies."""
    return as_number(packed.first_value(concepts.PREGNANCIES), "tinyint").alias(
        "gravida"
    )


def parity() -> Column:
    """Extract the number of births."""
    return as_number(packed.first_value(concepts.BIRTHS), "tinyint").alias("parity")


def biopsy_grade() -> Column:
    """Return the most severe grade among the cervical biopsy results on a pathology form."""
    grade_by_answer = {
        answer: grade for grade, answers in BIOPSY_GRADES.items() for answer in answers
    }
    grade = packed.decode_answer(concepts.CERVICAL_BIOPSY, grade_by_answer)
    return F.when(is_form(PATHOLOGY), grade).alias("biopsy_grade")


def cancer_stage() -> Column:
    """Decode the cancer stage (1 to 4) on a pathology form."""
    return _decode_on_form(PATHOLOGY, concepts.CANCER_STAGE, CANCER_STAGES).alias(
        "stage"
    )


def _decode_on_form(form: int, concept: int, codes: packed.Codes) -> Column:
    return F.when(is_form(form), packed.decode_answer(concept, codes)).cast("tinyint")
