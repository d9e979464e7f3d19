"""Earlier revision that introduced form-specific fields. Includes viral load and cancer stage.

Each entry defines a report column, its source concept and, for coded fields, its answer ids.
"""

from dataclasses import replace
from functools import partial

from screenline.catalog import answers, fields
from screenline.catalog.fields import (
    TIME,
    Profile,
    first,
    concatenated_field,
    obs_time_field,
    assign_forms,
)
from screenline.functions.packed import head, token
from screenline.programme import DYSPLASIA, PATHOLOGY, SCREENING

coded = partial(fields.coded, sql_type="smallint")

_INTAKE_FIELDS = assign_forms(
    [SCREENING],
    coded("cur_visit_type_via", 1839, [1911, 1246, 1837, 1838], sql_type="int"),
    first("actual_scheduled_date", 7029, TIME),
    first("gravida", 5624, "smallint"),
    first("parity", 1053, "smallint"),
    coded("menstruation_status", 2061, answers.MENSTRUATING_OR_MENOPAUSAL),
    first("last_menstrual_period_date", 1836, TIME),
    coded("pregnancy_status", 8351, answers.YES_NO, on_any_form=(1066,)),
    first("estimated_delivery_date", 5596, TIME),
    coded("reason_not_pregnant", 9733, answers.REASONS_NOT_PREGNANT),
    coded("hiv_status", 6709, answers.NEGATIVE_POSITIVE_UNKNOWN),
)

_VIRAL_LOAD_FIELDS = assign_forms(
    [SCREENING, DYSPLASIA],
    first("viral_load", 856, "int"),
    obs_time_field("viral_load_date", 856),
)

_EXAMINATION_FIELDS = assign_forms(
    [SCREENING],
    coded("prior_via_done", 9589, answers.YES_NO),
    coded("prior_via_result", 7381, answers.NEGATIVE_POSITIVE),
    obs_time_field("prior_via_result_date", 7381, guard=token(9859, 1065)),
    concatenated_field("cur_via_result", 9590),
    concatenated_field("visual_impression_cervix", 7484),
    coded("visual_impression_vagina", 7490, answers.VAGINA_IMPRESSIONS),
    coded("visual_impression_vulva", 7487, answers.VULVA_IMPRESSIONS),
    concatenated_field("via_procedure_done", 7479),
    concatenated_field("other_via_procedure_done", 1915),
    coded("via_management_plan", 7500, [9725, 9178, 7496, 7497, 7383, 7499, 5622]),
    concatenated_field("via_management_plan_freetext", 1915),
    concatenated_field("via_assessment_notes", 7222),
    first("via_rtc_date", 5096, TIME),
)

_DYSPLASIA_FIELDS = assign_forms(
    [DYSPLASIA],
    coded("cur_visit_type_dysplasia", 1839, [1911, 1246, 1837, 1838]),
    coded("prior_dysplasia_history", 7379, answers.YES_NO),
    coded("previous_via_result", 7381, answers.NEGATIVE_POSITIVE),
    obs_time_field("previous_via_result_date", 7381),
    coded("prior_pap_smear_result", 7423, answers.PAP_HISTORY),
    coded("prior_biopsy_result", 7426, answers.CIN_GRADES_OR_CARCINOMA),
    obs_time_field("prior_biopsy_result_date", 7426),
    concatenated_field("other_biopsy_result_freetext", 7400),
    obs_time_field("other_biopsy_result_freetext_date", 7400),
    first("date_patient_informed_and_referred", 9706, TIME),
    concatenated_field("past_treatment_of_dysplasia", 7467),
    concatenated_field("past_treatment_of_dysplasia_freetext", 1915),
    coded("treatment_specimen_pathology", 7579, answers.SPECIMEN_RESULTS),
    coded("satisfactory_colposcopy", 7428, answers.YES_NO_NOT_DONE),
    concatenated_field("colposcopy_findings", 7383),
    coded("cervical_lesion_size", 7477, answers.LESION_SIZES),
    coded(
        "dysplasia_cervix_impression",
        7484,
        answers.CIN_GRADES_OR_CARCINOMA,
        by_prefix=True,
    ),
    coded("dysplasia_vagina_impression", 7490, answers.VAGINA_IMPRESSIONS),
    coded("dysplasia_vulva_impression", 7487, answers.VULVA_IMPRESSIONS),
    first("dysplasia_procedure_done", 7479, "smallint"),
    concatenated_field("dysplasia_procedure_done_freetext", 1915),
    concatenated_field("dysplasia_management_plan", 7500),
    concatenated_field("dysplasia_management_plan_freetext", 1915),
    concatenated_field("dysplasia_assessment_notes", 7222),
    first("dysplasia_rtc_date", 5096, TIME),
)

_PATHOLOGY_FIELDS = assign_forms(
    [PATHOLOGY],
    coded(
        "gyn_path_pap_smear_results",
        7423,
        [1115, 7417, 7418, 7419, 7421, 7422],
        by_prefix=True,
    ),
    obs_time_field("gyn_path_pap_smear_results_date", 7423),
    first("biopsy_workup_date", 10060, TIME),
    first("diagnosis_date", 9278, TIME, guard=head(9728)),
    first("date_patient_notified_of_biopsy_results", 10061, TIME),
    coded("gyn_path_procedure_done", 10127, answers.BIOPSY_OR_LEEP),
    concatenated_field("cervix_biopsy_results", 7645),
    coded("leep_location", 8268, answers.SUPERFICIAL_OR_DEEP),
    coded("pathology_vaginal_exam_findings", 7647, answers.VAGINA_HISTOLOGY),
    coded("pathology_vulval_exam_findings", 7646, answers.VULVA_HISTOLOGY, off_form=0),
    coded("endometrium_biopsy_exam_findings", 10207, answers.ENDOMETRIUM_HISTOLOGY),
    coded("endocervical_curettage_exam_findings", 10204, answers.CURETTAGE_HISTOLOGY),
    concatenated_field("lab_test_freetext", 9538),
    first("date_patient_informed_and_referred_gyn_path", 9706, TIME),
    concatenated_field("biopsy_results_management_plan", 7500),
    concatenated_field("gyn_path_assessment_notes", 7222),
    coded("cancer_staging", 9868, answers.CANCER_STAGES),
    first("gyn_path_rtc_date", 5096, TIME),
)

BY_FORM = Profile(
    name="by_form",
    return_field="via_rtc_date",
    fields=(
        _INTAKE_FIELDS
        + _VIRAL_LOAD_FIELDS
        + _EXAMINATION_FIELDS
        + _DYSPLASIA_FIELDS
        + _PATHOLOGY_FIELDS
    ),
)

# Fix two fields populated outside their own forms, two concept ids with transposed digits, and
# an incorrect HSIL answer id.
CORRECTIONS = (
    replace(BY_FORM.field("pregnancy_status"), on_any_form=()),
    replace(BY_FORM.field("pathology_vulval_exam_findings"), off_form=None),
    replace(BY_FORM.field("prior_via_result_date"), guard=token(9589, 1065)),
    replace(BY_FORM.field("diagnosis_date"), concept=9728),
    BY_FORM.field("gyn_path_pap_smear_results").with_answer(7420, instead_of=7421),
)
