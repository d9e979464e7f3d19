"""Original revision, which decodes every field on every form and keeps only first values.

Each entry defines a report column, its source concept and, for coded fields, its answer ids.
"""

from dataclasses import replace
from functools import partial

from screenline.catalog import answers, fields
from screenline.catalog.fields import TEXT, TIME, Field, Profile, first, unsigned_field

coded = partial(fields.coded, sql_type="int")

# Five date fields were never assigned a concept id and are always null in practice.
_PLACEHOLDER = "000"

_FIELDS = (
    coded("reasons_for_current_visit", 1834, [9651, 1154, 1246, 5622]),
    coded("cur_visit_type", 1839, [1838, 1837, 1246, 7850, 9569]),
    first("actual_scheduled_date", 7029, TIME),
    unsigned_field("gravida", 5624, "int"),
    unsigned_field("parity", 1053, "int"),
    coded("menstruation_status", 2061, answers.MENSTRUATING_OR_MENOPAUSAL),
    first("last_menstrual_period_date", 1836, TIME),
    coded("pregnancy_status", 8351, answers.YES_NO),
    first("estimated_delivery_date", 5596, TIME),
    coded("reason_not_pregnant", 9733, answers.REASONS_NOT_PREGNANT),
    coded("hiv_status", 6709, answers.NEGATIVE_POSITIVE_UNKNOWN),
    unsigned_field("viral_load", 856, "float"),
    first("viral_load_date", _PLACEHOLDER, TIME),
    coded("prior_via_done", 9589, answers.YES_NO),
    coded("prior_via_result", 7381, answers.NEGATIVE_POSITIVE),
    first("prior_via_date", _PLACEHOLDER, TIME),
    coded(
        "cur_via_result",
        9590,
        [1115, 7469, 9593, 7472, 7293, 7470, 6497, 5245, 9591, 9592],
    ),
    coded(
        "visual_impression_cervix",
        7484,
        [1115, 7507, 7508, 7424, 7425, 7216, 6537, 7421, 5622],
    ),
    coded(
        "visual_impression_vagina",
        7490,
        [1115, 1447, 9181, 1116, 9177, 7492, 7491, 7435, 5622],
    ),
    coded(
        "visual_impression_vulva",
        7490,
        [1115, 1447, 9177, 1116, 7489, 7488, 7483, 5622],
    ),
    coded(
        "via_procedure_done",
        7479,
        [
            1107,
            6511,
            7466,
            7147,
            9724,
            6510,
            885,
            7478,
            7553,
            1907,
            441,
            2062,
            7648,
            9434,
            5275,
            6220,
            5622,
        ],
    ),
    first("other_via_procedure_done", 1915, TEXT),
    coded(
        "via_management_plan",
        7500,
        [
            9725,
            9178,
            7497,
            7383,
            7499,
            7496,
            7498,
            7465,
            7466,
            1496,
            1107,
            6102,
            7478,
            6511,
            5276,
            10200,
            5622,
        ],
    ),
    first("other_via_management_plan", 1915, TEXT),
    first("via_assessment_notes", 7222, TEXT),
    first("via_rtc_date", 5096, TIME),
    coded("history_of_dysplasia", 7379, answers.YES_NO),
    coded("previous_via_result", 7381, answers.NEGATIVE_POSITIVE),
    first("previous_via_result_date", _PLACEHOLDER, TIME),
    coded("most_recent_pap_smear_result", 7423, answers.PAP_HISTORY),
    coded("most_recent_biopsy_result", 7426, answers.CIN_GRADES_OR_CARCINOMA),
    first("prior_biopsy_result_date", _PLACEHOLDER, TIME),
    first("most_recent_biopsy_result_other", 7400, TEXT),
    first("prior_biopsy_result_date_other", _PLACEHOLDER, TIME),
    first("date_patient_informed_referred", 9706, TIME),
    coded("past_dysplasia_treatment", 7467, [7466, 7147, 7465, 5622]),
    coded("treatment_specimen_pathology", 7579, answers.SPECIMEN_RESULTS),
    coded("satisfactory_colposcopy", 7428, answers.YES_NO_NOT_DONE),
    coded("colposcopy_findings", 7383, [1115, 7469, 7473, 7470, 7471, 7472]),
    coded("cervical_lesion_size", 7477, answers.LESION_SIZES),
    first("other_dysplasia_procedure_done", 1915, TEXT),
    coded("dysplasia_mgmt_plan", 7500, [9725, 9178, 7497, 7383, 7499, 5622]),
    first("other_dysplasia_mgmt_plan", 1915, TEXT),
    first("dysplasia_assesment_notes", 7222, TEXT),
    first("dysplasia_rtc_date", 5096, TIME),
    coded("leep_location", 8268, answers.SUPERFICIAL_OR_DEEP),
    coded("pathology_cervical_exam_findings", 7645, answers.CERVIX_HISTOLOGY),
    coded("pathology_vaginal_exam_findings", 7647, answers.VAGINA_HISTOLOGY),
    coded("pathology_vulval_exam_findings", 7646, answers.VULVA_HISTOLOGY),
    coded("endometrium_biopsy_exam_findings", 10207, answers.ENDOMETRIUM_HISTOLOGY),
    coded("endocervical_curettage_exam_findings", 10204, answers.CURETTAGE_HISTOLOGY),
    coded("biopsy_results_mgmt_plan", 7500, answers.BIOPSY_PLANS),
    coded("cancer_staging", 9868, answers.CANCER_STAGES),
    Field(name="next_app_date", sql_type=TIME),
)

UNGATED = Profile(name="ungated", return_field="next_app_date", fields=_FIELDS)

# Fix the vulva impression field, which reads the vagina concept.
CORRECTIONS = (replace(UNGATED.field("visual_impression_vulva"), concept=7487),)
