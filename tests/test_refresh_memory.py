"""Tests that per-task memory stays bounded in merges and drift comparisons as tables grow."""

import pytest
from pyspark.sql import functions as F

from screenline.plans import monitoring
from screenline.storage import Layout, StoredTable
from tests.comparing import sorted_rows


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.ui.explainMode", "formatted")
    return session


def merge_half(spark, path) -> list[str]:
    """Upsert half of a table's rows and return the physical plan nodes that copied the rest."""
    df = spark.range(2000).selectExpr("id", "repeat('a', int(id % 3)) AS text")
    table = StoredTable(
        spark, str(path), df.schema, ["id"], Layout("id", {"n": "length(text)"})
    )
    table.overwrite(df)
    table.merge(df.filter("id < 1000").withColumn("text", F.lit("new")))
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    copy_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    expected = [(n, "new" if n < 1000 else "a" * (n % 3)) for n in range(2000)]
    assert sorted_rows(table.read()) == expected
    return copy_execution.physicalPlanDescription().split("\n\n")[1:]


def test_merge_copies_unchanged_rows_without_bucket_sort_and_preserves_conf(
    session, tmp_path
):
    original_conf = session.conf.getAll
    nodes = merge_half(session, tmp_path)
    assert any(") WriteFiles" in node for node in nodes)
    assert not [node for node in nodes if ") Sort" in node and "stored_bucket" in node]
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("size", [500, 2000])
def test_drift_partition_size_stays_bounded_as_table_grows(session, monkeypatch, size):
    monkeypatch.setattr(monitoring, "ROWS_PER_COMPARISON", 100, raising=False)
    synced_df = session.range(size).selectExpr(
        "id AS encounter_id",
        "1L AS person_id",
        "69 AS prev_encounter_type",
        "'a' AS note",
    )
    drift_df = monitoring.drift(synced_df, synced_df.withColumn("note", F.lit("A")))
    assert sorted_rows(drift_df) == [(n, "own_values", 1, 1) for n in range(size)]
    assert (
        max(
            count
            for _, count in drift_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 150
    )
