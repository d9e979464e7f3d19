"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from screenline.catalog import CURRENT
from screenline.forms.observations import extract_all
from screenline.indicators.screening import monthly_screening_indicators
from screenline.operators import skew
from screenline.operators.changes import apply_changes, get_latest_changes
from screenline.patients.histories import encounter_transitions
from screenline.patients.timelines import order_timeline
from screenline.plans.monitoring import changed_patients
from screenline.plans.report import build_report_rows
from screenline.plans.warehouse import Warehouse
from screenline.programme import RUN_DATE
from screenline.sources import Sources
from tests.clinic import at
from tests.comparing import sorted_rows


@pytest.fixture
def nodes(capsys):
    def get_plan_nodes(df, node_type):
        df.explain("formatted")
        plan_sections = capsys.readouterr().out.split("\n\n")
        return [
            node for node in plan_sections if re.match(rf"\s*\(\d+\) {node_type}", node)
        ]

    return get_plan_nodes


def get_executed_plan_nodes(df, node_type):
    """Execute the query and return its plan nodes of the given type. Reused exchanges appear once."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    matches = []
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(n) for n in range(node.children().size())]
        matches += [node] * node.nodeName().startswith(node_type)
    return matches


def line(node):
    return node.simpleString(100)


def count_shuffled_forms(df):
    obs_exchanges = (
        node
        for node in get_executed_plan_nodes(df, "Exchange")
        if "obs#" in node.output().toString()
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in obs_exchanges
    )


@pytest.mark.parametrize("has_cohort", [True, False])
@pytest.mark.parametrize("has_heavy_key", [True, False])
def test_packed_forms_are_shuffled_by_person_only_once(
    at_scale, awkward, clinic, has_heavy_key, has_cohort
):
    clinic.location(10)
    clinic.person(1)
    clinic.encounter(1, 1, at("2024-01-01"))
    sources = Sources(at_scale, awkward if has_heavy_key else clinic.save())
    cohort_df = sources["person"].select("person_id") if has_cohort else None
    df = build_report_rows(sources, CURRENT, RUN_DATE, cohort=cohort_df)
    person_exchanges = [
        node
        for node in get_executed_plan_nodes(df, "Exchange")
        if "partitioning(person_id" in line(node)
    ]
    [obs_exchange] = [
        node for node in person_exchanges if "obs#" in node.output().toString()
    ]
    assert (skew.SLICE_COLUMN in line(obs_exchange)) == has_heavy_key
    assert (
        sum(
            "obs_datetimes#" in line(scan)
            for scan in get_executed_plan_nodes(df, "Scan parquet")
        )
        == 1
    )


def test_small_cohort_shuffles_few_forms_with_broadcast_disabled(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sources = Sources(session, data_root / "sf0.01")
    small_cohort_df = (
        sources["person"].filter("person_id % 100 = 50").select("person_id")
    )
    cohort_shuffle_rows, full_shuffle_rows = (
        count_shuffled_forms(
            build_report_rows(sources, CURRENT, RUN_DATE, cohort=cohort_df)
        )
        for cohort_df in (small_cohort_df, None)
    )
    assert 0 < cohort_shuffle_rows < 0.05 * full_shuffle_rows


def test_streamed_changes_are_applied_without_shuffling_unchanged_forms(
    at_scale, data_root, tmp_path
):
    sources = Sources(at_scale, data_root / "sf0.01")
    warehouse = Warehouse.at(at_scale, tmp_path)
    changes_df = get_latest_changes(sources["flat_obs_changes"])
    warehouse.streamed_changes(CURRENT).overwrite(changes_df)
    merged_df = warehouse.as_streamed(sources, CURRENT)["flat_obs"]
    assert 0 < count_shuffled_forms(merged_df) < 0.1 * sources["flat_obs"].count()
    assert sorted_rows(merged_df) == sorted_rows(
        apply_changes(sources["flat_obs"], changes_df)
    )


def test_transitions_window_does_not_rescan_sources(at_scale, awkward, nodes):
    scans = nodes(encounter_transitions(at_scale, awkward), "Scan")
    assert scans and not any(awkward in scan for scan in scans)


def test_indicators_do_not_shuffle_packed_forms(at_scale, awkward, nodes):
    df = monthly_screening_indicators(at_scale, awkward)
    assert not any("obs#" in node for node in nodes(df, "Exchange"))
    [scan] = [node for node in nodes(df, "Scan") if "encounter_type" in node]
    assert "EqualTo(encounter_type,69)" in scan and "obs_datetimes" not in scan


def test_order_timeline_prunes_obs_column(spark, awkward, nodes):
    assert not any(
        "obs#" in node for node in nodes(order_timeline(spark, awkward), "Scan")
    )


def test_watermark_filter_is_pushed_down_to_all_six_feed_scans(spark, awkward, nodes):
    scans = nodes(changed_patients(spark, awkward), "Scan")
    assert sum("GreaterThan(" in scan for scan in scans) == 6


def test_extract_all_does_not_shuffle(spark, awkward, nodes):
    assert not nodes(extract_all(spark, awkward), "Exchange")


def test_merge_shuffles_only_keys_of_replaced_rows(at_scale, warehouse, monkeypatch):
    forms_df = at_scale.range(2000).selectExpr("id", "string(id) AS obs")
    table = Warehouse.at(at_scale, warehouse.folder).table(
        "forms", forms_df.schema, ["id"]
    )
    table.overwrite(forms_df)
    staged_part = table.stage(
        forms_df.filter("id < 1000").selectExpr("id", "'new' AS obs")
    )
    shuffle_row_counts = []
    original_write = type(table)._write

    def write_spy(self, df, *args, **kwargs):
        shuffle_row_counts.append(count_shuffled_forms(df))
        return original_write(self, df, *args, **kwargs)

    monkeypatch.setattr(type(table), "_write", write_spy)
    table.commit([staged_part])
    assert len(shuffle_row_counts) == 1 and shuffle_row_counts[0] < 10
    assert sorted_rows(table.read()) == [
        (n, "new" if n < 1000 else str(n)) for n in range(2000)
    ]
