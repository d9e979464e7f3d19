"""Current revision and its earlier draft. Includes HPV, Pap and treatment status fields.

Each entry defines a report column, its source concept and, for coded fields, its answer ids.
"""

from dataclasses import replace
from functools import partial

from screenline.catalog import answers, fields
from screenline.catalog.fields import (
    TEXT,
    TIME,
    Field,
    Profile,
    first,
    concatenated_field,
    obs_time_field,
    assign_forms,
)
from screenline.programme import DYSPLASIA, PATHOLOGY, SCREENING

coded = partial(fields.coded, sql_type="tinyint")

_SCREENING_FIELDS = assign_forms(
    [SCREENING],
    coded("cur_visit_type", 1839, [1246, 1837, 1838], sql_type="int"),
    coded("reasons_for_current_visit", 1834, [7850, 9651, 11755, 1185, 11758]),
    first("actual_scheduled_visit_date", 7029, TIME),
    first("gravida", 5624, "tinyint"),
    first("parity", 1053, "tinyint"),
    coded("menstruation_status", 2061, answers.MENSTRUATING_OR_MENOPAUSAL),
    first("last_menstrual_period_date", 1836, TIME),
    coded("pregnancy_status", 8351, answers.YES_NO),
    first("estimated_delivery_date", 5596, TIME),
    coded("reason_not_pregnant", 9733, answers.REASONS_NOT_PREGNANT),
    coded("hiv_status", 6709, answers.NEGATIVE_POSITIVE_UNKNOWN),
    coded("prior_via_done", 9589, answers.YES_NO),
    coded("prior_via_result", 7381, answers.NEGATIVE_POSITIVE),
    obs_time_field("prior_via_date", 7381),
    concatenated_field("screening_method", 10402),
    coded("via_or_via_vili_test_result", 9434, [664, 703, 6971]),
    concatenated_field("observations_from_positive_via_or_via_vili_test", 9590),
    coded("visual_impression_cervix", 7484, [1115, 7507, 7508]),
    coded("visual_impression_vagina", 7490, answers.VAGINA_IMPRESSIONS),
    coded("visual_impression_vulva", 7490, answers.VULVA_IMPRESSIONS),
    # Known bug: this reads the VIA concept, so a positive VIA appears as a positive HPV test. The
    # correct concept id is unknown; do not use this column for HPV metrics.
    coded("hpv_test_result", 9434, [664, 703, 1138]),
    coded("hpv_type", 11776, [11773, 11774, 11775]),
    coded("pap_smear_test_result", 7423, [1115, 7417, 7419, 7420, 7418, 10055]),
    coded("procedures_done_this_visit", 7479, [1107, 11769, 10202, 9724]),
    coded("treatment_method", 10380, [1107, 7466, 7147, 11757, 1667]),
    concatenated_field("other_treatment_method_non_coded", 10039),
    coded("leep_status", 11762, [11760, 11759, 10115]),
    coded("cryotherapy_status", 11761, [10756, 11760, 11759, 10115]),
    coded("thermocoagulation_status", 11763, [10756, 11760, 11759, 10115]),
    concatenated_field("screening_assessment_notes", 7222),
    coded("follow_up_plan", 7500, [9725, 7498, 7496, 7497, 7383, 7499]),
    first("screening_rtc_date", 5096, TIME),
)

_DYSPLASIA_FIELDS = assign_forms(
    [DYSPLASIA],
    coded("dysp_visit_type", 1839, {1911: 1, 1246: 1, 1837: 2, 1838: 3}),
    coded("dysp_history", 7379, answers.YES_NO),
    coded("dysp_past_via_result", 7381, answers.NEGATIVE_POSITIVE),
    obs_time_field("dysp_past_via_result_date", 7381),
    concatenated_field("dysp_past_pap_smear_result", 7423),
    coded("dysp_past_biopsy_result", 7426, answers.CIN_GRADES_OR_CARCINOMA),
    obs_time_field("dysp_past_biopsy_result_date", 7426),
    concatenated_field("dysp_past_biopsy_result_non_coded", 7400),
    concatenated_field("dysp_past_treatment", 7467),
    concatenated_field("dysp_past_treatment_specimen_pathology", 7579),
    coded("dysp_satisfactory_colposcopy", 7428, [1065, 1066, 1118]),
    concatenated_field("dysp_colposcopy_findings", 7383),
    # No answer id is known for code 2.
    coded("dysp_cervical_lesion_size", 7477, {7474: 1, 7476: 3, 9619: 4}),
    coded("dysp_visual_impression_cervix", 7484, answers.CIN_GRADES_OR_CARCINOMA),
    coded("dysp_visual_impression_vagina", 7490, answers.VAGINA_IMPRESSIONS),
    coded("dysp_visual_impression_vulva", 7490, answers.VULVA_IMPRESSIONS),
    concatenated_field("dysp_procedure_done", 7479),
    concatenated_field("dysp_management_plan", 7500),
    concatenated_field("dysp_assessment_notes", 7222),
    first("dysp_rtc_date", 5096, TIME),
)

_PATHOLOGY_FIELDS = assign_forms(
    [PATHOLOGY],
    coded("gynp_pap_smear_results", 7423, [1115, 7417, 7418, 7419, 7420, 7422]),
    obs_time_field("gynp_pap_smear_results_date", 7423),
    first("gynp_biopsy_sample_collection_date", 10060, TIME),
    first("gynp_diagnosis_date", 9728, TIME),
    first("gynp_date_patient_notified_of_results", 10061, TIME),
    coded("gynp_procedure_done", 10127, answers.BIOPSY_OR_LEEP),
    coded("gynp_biopsy_cervix_result", 7645, answers.CERVIX_HISTOLOGY),
    coded("gynp_leep_location", 8268, answers.SUPERFICIAL_OR_DEEP),
    coded("gynp_vagina_result", 7647, answers.VAGINA_HISTOLOGY),
    coded("gynp_vulva_result", 7646, answers.VULVA_HISTOLOGY),
    coded(
        "gynp_endometrium_result",
        10207,
        [1115, 9620, 8282, 8726, 9617, 9621, 7421, 7422, 9618, 5622],
    ),
    coded("gynp_ecc_result", 10204, answers.CURETTAGE_HISTOLOGY),
    concatenated_field("gynp_lab_test_non_coded", 9538),
    first("gynp_date_patient_informed_and_referred", 9706, TIME),
    coded("gynp_pathology_management_plan", 7500, answers.BIOPSY_PLANS, sql_type=TEXT),
    concatenated_field("gynp_assessment_notes", 7222),
    first("gynp_rtc_date", 5096, TIME),
)

CURRENT = Profile(
    name="current",
    return_field="screening_rtc_date",
    fields=_SCREENING_FIELDS + _DYSPLASIA_FIELDS + _PATHOLOGY_FIELDS,
)

DRAFT = CURRENT.revised(
    "draft",
    *assign_forms(
        [SCREENING],
        Field(name="prior_via_date", sql_type=TIME),
        coded("screening_method", 10402, [9434, 10420, 885, 2322], sql_type=TEXT),
    ),
)

# Fix the vulva impression fields, which read the vagina concept, and an endometrium answer id
# with transposed digits.
CORRECTIONS = (
    replace(CURRENT.field("visual_impression_vulva"), concept=7487),
    replace(CURRENT.field("dysp_visual_impression_vulva"), concept=7487),
    CURRENT.field("gynp_endometrium_result").with_answer(8276, instead_of=8726),
)
