"""Test that decoding reads only what a revision's fields need. The packed strings are synthetic."""

from dataclasses import replace

from screenline.catalog import UNGATED
from screenline.catalog.fields import coded
from screenline.operators.decode import decode_fields
from screenline.plans.report import build_report_rows
from screenline.programme import RUN_DATE
from screenline.sources import Sources
from tests.test_plans import get_executed_plan_nodes


def test_unused_obs_datetimes_column_is_pruned(at_scale, awkward):
    profile = replace(UNGATED, fields=UNGATED.fields[-2:])
    df = build_report_rows(Sources(at_scale, awkward), profile, RUN_DATE)
    scanned_columns = " ".join(
        scan.output().toString() for scan in get_executed_plan_nodes(df, "Scan parquet")
    )
    assert "obs#" in scanned_columns and "obs_datetimes#" not in scanned_columns


def test_skipping_unanswered_questions_preserves_answers(spark):
    expected = {
        "!!5=1!! ## !!5=11!!": 1,
        "!!7=note !!6=2!!5=1!!": 2,
        "!!05=1!! ## !!55=11!!": None,
        "!!5=2!! ## !!5=1": None,
        "": None,
        None: None,
    }
    forms_df = spark.createDataFrame([(obs,) for obs in expected], "obs string")
    decoded_df = decode_fields(forms_df, [coded("result", 5, [11, 1], sql_type="int")])
    assert dict(decoded_df.collect()) == expected
