"""The programme's full periodic indicator report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenline import concepts
from screenline.functions import clinical, packed
from screenline.indicators.screening import HPV_TYPES, PAP_RESULTS
from screenline.operators.encounters import screenings
from screenline.sources import Input, open_sources

PERIODS = ("month", "quarter", "year")
ALL = "all"

# Report breakdowns. Each is computed per method, both by location and for the whole programme.
BREAKDOWNS = (
    (),
    ("visit_reason",),
    ("age_band",),
    ("hiv_group",),
    ("age_band", "hiv_group"),
    ("visit_reason", "age_band", "hiv_group"),
)
DIMENSIONS = ("period_start", "location_id", "method", *BREAKDOWNS[-1])

COUNT_CONDITIONS = {
    "via_results": "via_result IS NOT NULL",
    "via_positive": f"via_result = {clinical.POSITIVE}",
    "via_suspicious": f"via_result = {clinical.SUSPICIOUS}",
    "hpv_type_found": "hpv_type_found",
    "pap_results": "pap IS NOT NULL",
    "pap_abnormal": "pap != 'pap_normal'",
    "treated": "treated",
    "via_positive_treated": f"treated AND via_result = {clinical.POSITIVE}",
    **{
        f"treated_by_{method}": f"treatment_method = '{method}'"
        f" AND treatment_status IN {clinical.COMPLETED_STATUSES}"
        for method in clinical.TREATMENT_STATUSES
    },
    "treatment_postponed": "treatment_status = 'postponed'",
    "treatment_referred": "treatment_status = 'referred'",
}

RATE_EXPRESSIONS = {
    "via_abnormal_share": "try_divide(via_positive + via_suspicious, via_results)",
    "pap_abnormal_share": "try_divide(pap_abnormal, pap_results)",
    "same_visit_treatment_share": "try_divide(via_positive_treated, via_positive)",
}


def programme_indicator_report(
    spark: SparkSession, data: Input, *, period: str = "quarter"
) -> DataFrame:
    """Compute screening, result and treatment indicators per period for every report breakdown.

    Rows are grouped by location, screening method, visit reason, age band and HIV status. ``all``
    marks a subtotal, and a null location means the whole programme. A screening is counted under
    each method used, but only once under ``all``. Patient counts are distinct within each row.
    Results and treatments come only from the screening form itself.
    """
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")
    visit_reason = packed.decode_answer(concepts.VISIT_REASON, clinical.VISIT_REASONS)
    screenings_df = screenings(
        open_sources(spark, data),
        F.coalesce(visit_reason, F.lit("unknown")).alias("visit_reason"),
        clinical.hiv_group(),
        clinical.screening_methods(),
        clinical.via_result(),
        packed.has_any_answer({concepts.HPV_TYPE: HPV_TYPES}).alias("hpv_type_found"),
        packed.decode_answer(concepts.PAP_RESULT, PAP_RESULTS).alias("pap"),
        clinical.treated(),
        clinical.treatment_method(),
        clinical.treatment_status(),
        person=["birthdate"],
    )
    facts_df = screenings_df.withColumns(
        {"period_start": F.trunc("day", period), "age_band": clinical.age_band()}
    )
    exploded_methods = F.expr(
        f"explode(array_append(if(size(methods) = 0, array('none'), methods), '{ALL}'))"
    )
    grouping_sets = [
        ["period_start", *location_keys, "method", *breakdown]
        for location_keys in (["location_id"], [])
        for breakdown in BREAKDOWNS
    ]
    return (
        _pre_aggregate(facts_df)
        .withColumn("method", exploded_methods)
        .groupingSets(grouping_sets, *DIMENSIONS)
        .agg(
            F.expr("sum(screenings) AS screenings"),
            F.expr("sum(own_patients) + count(DISTINCT shared_patient) AS patients"),
            *(F.expr(f"sum({name}) AS {name}") for name in COUNT_CONDITIONS),
        )
        .fillna(ALL, BREAKDOWNS[-1])
        .withColumns({name: F.expr(rate) for name, rate in RATE_EXPRESSIONS.items()})
    )


def _pre_aggregate(facts_df: DataFrame) -> DataFrame:
    """Aggregate to the finest grain, so grouping sets expand groups rather than screenings.

    Most patients fall in one group per period, so their count, ``own_patients``, is additive. Only
    patients in several groups keep their id, as ``shared_patient``, for a later distinct count.
    """
    group_keys = ("period_start", "location_id", "methods", *BREAKDOWNS[-1])
    patient_counts_df = facts_df.groupBy("person_id", *group_keys).agg(
        F.expr("count(*) AS screenings"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in COUNT_CONDITIONS.items()
        ),
    )
    in_multiple_groups = (
        F.count("*").over(Window.partitionBy("person_id", "period_start")) > 1
    )
    return (
        patient_counts_df.withColumn(
            "shared_patient", F.when(in_multiple_groups, F.col("person_id"))
        )
        .groupBy("shared_patient", *group_keys)
        .agg(
            F.expr("count_if(shared_patient IS NULL) AS own_patients"),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("screenings", *COUNT_CONDITIONS)
            ),
        )
    )
