"""Narrow, typed tables for each form type, decoded using the current profile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.catalog import CURRENT
from screenline.functions import packed
from screenline.operators.decode import decode_fields
from screenline.operators.encounters import read_encounters
from screenline.programme import DYSPLASIA, PATHOLOGY, SCREENING
from screenline.sources import Input, Sources, open_sources

SCREENING_RESULTS = (
    "reasons_for_current_visit",
    "hiv_status",
    "via_or_via_vili_test_result",
    "hpv_type",
    "pap_smear_test_result",
    "treatment_method",
    "follow_up_plan",
    "screening_method",
    "gravida",
    "parity",
    "screening_rtc_date",
)
COLPOSCOPY = (
    "dysp_visit_type",
    "dysp_history",
    "dysp_satisfactory_colposcopy",
    "dysp_cervical_lesion_size",
    "dysp_past_biopsy_result",
    "dysp_visual_impression_cervix",
    "dysp_colposcopy_findings",
    "dysp_procedure_done",
    "dysp_management_plan",
    "dysp_rtc_date",
)
PATHOLOGY_SITES = {
    "cervix": "gynp_biopsy_cervix_result",
    "vagina": "gynp_vagina_result",
    "vulva": "gynp_vulva_result",
    "ecc": "gynp_ecc_result",
    "endometrium": "gynp_endometrium_result",
}


def decode_screening_results(spark: SparkSession, data: Input) -> DataFrame:
    """Decode the results, treatment and follow-up plan of each screening form."""
    return _decode_form_fields(open_sources(spark, data), SCREENING, SCREENING_RESULTS)


def decode_colposcopy(spark: SparkSession, data: Input) -> DataFrame:
    """Decode the history and colposcopy findings of each dysplasia form."""
    return _decode_form_fields(open_sources(spark, data), DYSPLASIA, COLPOSCOPY)


def decode_pathology_sites(spark: SparkSession, data: Input) -> DataFrame:
    """Return one row per pathology form and sampled site, with its report code and answer id.

    The same finding can have different codes at different sites, so compare on ``answer_id``.
    """

    def build_site_struct(site: str, field_name: str) -> Column:
        field = CURRENT.field(field_name)
        answer = packed.decode_answer(
            field.concept, {answer: answer for answer in field.answers}
        )
        codes = F.expr(
            f"map({', '.join(f'{answer}, {code}Y' for answer, code in field.rules)})"
        )
        return F.struct(
            F.lit(site).alias("site"), answer.alias("answer_id"), codes.alias("codes")
        )

    results = F.array(
        *(build_site_struct(site, name) for site, name in PATHOLOGY_SITES.items())
    )
    return (
        read_encounters(open_sources(spark, data), PATHOLOGY)
        .select("encounter_id", "person_id", F.inline(results))
        .filter("answer_id IS NOT NULL")
        .selectExpr(
            "encounter_id", "site", "person_id", "answer_id", "codes[answer_id] AS code"
        )
    )


def _decode_form_fields(sources: Sources, form: int, names: Sequence[str]) -> DataFrame:
    decoded_df = decode_fields(
        read_encounters(sources, form), [CURRENT.field(name) for name in names]
    )
    return decoded_df.selectExpr("encounter_id", "person_id", *names)
