"""Tests for atomic table writes and scratch directories on shared storage."""

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from types import SimpleNamespace

import pytest

from screenline.storage import CommitId, Layout, StoredTable, scratch_folder
from screenline.storage import table as stored_tables
from screenline.storage.files import ConcurrentWriteError, Manifest
from tests.comparing import sorted_rows


def rows(spark, *pairs):
    return spark.sql(f"VALUES {', '.join(map(str, pairs))} AS rows(id, text)")


@pytest.fixture
def table(spark, tmp_path):
    schema = rows(spark, (0, "")).schema
    layout = Layout("id", {"size": "length(text)"})
    return StoredTable(spark, str(tmp_path / "notes"), schema, ["id"], layout)


def test_missing_table_reads_as_empty_with_declared_schema(table):
    assert not table.exists()
    assert (
        table.read().dtypes == [("id", "int"), ("text", "string")]
        and table.read().isEmpty()
    )


def test_merge_upserts_deletes_and_reinserts_rows(spark, table):
    table.overwrite(rows(spark, (1, "a"), (2, "b"), (3, "c")))
    table.merge(rows(spark, (2, "B"), (4, "d")), deleted=rows(spark, (1, ""), (2, "")))
    assert sorted_rows(table.read()) == [(2, "B"), (3, "c"), (4, "d")]
    table.merge(rows(spark, (1, "A")), deleted=rows(spark, (4, "")))
    assert sorted_rows(table.read()) == [(1, "A"), (2, "B"), (3, "c")]


def test_reads_are_isolated_from_staged_rows_failed_writes_and_later_commits(
    spark, table
):
    table.overwrite(rows(spark, (1, "a")))
    snapshot_df = table.read()
    staged_part = table.stage(rows(spark, (1, "A")))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            spark.range(9).selectExpr(
                "int(id)", "string(raise_error('disk full')) text"
            )
        )
    assert sorted_rows(table.read()) == [(1, "a")]
    table.commit([staged_part])
    assert sorted_rows(snapshot_df) == [(1, "a")] and sorted_rows(table.read()) == [
        (1, "A")
    ]


def test_replayed_commit_is_ignored_after_hundreds_of_later_commits(spark, table):
    table.merge(rows(spark, (1, "first")), commit_id=CommitId("build", 1))
    table.merge(rows(spark, (1, "second")), commit_id=CommitId("stream", 0))
    for batch_id in range(1, 301):
        table.commit([], commit_id=CommitId("stream", batch_id))
    table.merge(rows(spark, (1, "first")), commit_id=CommitId("build", 1))
    table.merge(rows(spark, (1, "again")), commit_id=CommitId("stream", 0))
    assert sorted_rows(table.read()) == [(1, "second")] and table.version() == 302


def buckets(files):
    return {path.split("/")[-3] for path in files}


def test_read_has_no_shuffle_or_join_after_merges_without_broadcast(
    at_scale, table, monkeypatch
):
    spark = at_scale
    table = replace(table, spark=at_scale)
    monkeypatch.setattr(stored_tables, "COMMITS_PER_TIDYING", 2)
    rng, expected = random.Random(1), dict.fromkeys(range(8), "base")
    table.overwrite(rows(spark, *expected.items()))
    for version in "abcdef":
        deletes, upserts = rng.sample(range(10), 2), dict.fromkeys(
            rng.sample(range(10), 2), version
        )
        table.merge(
            rows(spark, *upserts.items()),
            deleted=rows(spark, *((key, "") for key in deletes)),
        )
        expected = {
            key: text for key, text in expected.items() if key not in deletes
        } | upserts
        assert sorted_rows(table.read()) == sorted(expected.items())
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_single_key_merge_and_lookup_access_only_one_bucket(spark, table):
    table.overwrite(rows(spark, *((n, "a") for n in range(64))))
    original_files = set(table.read().inputFiles())
    update_df = rows(spark, (7, "b"))
    table.merge(update_df)
    changed_buckets = buckets(original_files ^ set(table.read().inputFiles()))
    assert len(buckets(original_files)) > 1 and len(changed_buckets) == 1
    assert buckets(table.rows_of(update_df).inputFiles()) == changed_buckets
    assert sorted_rows(table.rows_of(update_df)) == [(7, "b")]


def test_rows_staged_before_rebucketing_are_upserted_by_key(spark, table):
    staged_part = table.stage(rows(spark, *((n, "new") for n in range(9))))
    other_spark = spark.newSession()
    other_spark.conf.set(stored_tables.BUCKETS_SETTING, "3")
    replace(table, spark=other_spark).overwrite(
        rows(other_spark, *((n, "old") for n in range(9)))
    )
    table.commit([staged_part])
    assert sorted_rows(table.read()) == [(n, "new") for n in range(9)]


def test_view_reflects_latest_commit_and_prunes_partitions(spark, table):
    table.serve_as("served_notes")
    assert spark.table("served_notes").columns == ["id", "text", "size"]
    table.merge(rows(spark, (1, "a"), (2, "bb")))
    table.merge(rows(spark, (1, "ccc")))
    reader_session = spark.newSession()
    assert sorted_rows(reader_session.table("served_notes")) == [
        (1, "ccc", 3),
        (2, "bb", 2),
    ]
    filtered_df = reader_session.sql("SELECT id FROM served_notes WHERE size = 3")
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        filtered_df.collect() == [(1,)]
        and scan.metrics().apply("numFiles").value() == 1
    )


def test_concurrent_appends_all_succeed(spark, table):
    log_table = replace(table, key=(), layout=Layout())
    staged_parts = [log_table.stage(rows(spark, (n, "done"))) for n in range(8)]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda part: log_table.commit([part]), staged_parts))
    assert sorted_rows(log_table.read()) == [(n, "done") for n in range(8)]


def test_rewrite_leaves_all_previous_directories_unreferenced(spark, table):
    table.overwrite(rows(spark, (1, "a"), (2, "b")))
    assert table.unused_folders() == []
    old_dirs = {
        path.removeprefix("file://").rsplit("/", 2)[0]
        for path in table.read().inputFiles()
    }
    table.rewrite()
    assert sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert set(table.unused_folders()) == old_dirs


def test_read_rejects_schema_mismatch(spark, table):
    table.overwrite(rows(spark, (1, "a")))
    with pytest.raises(TypeError, match="other columns"):
        replace(table, schema=rows(spark, (1, 2)).schema).read()


def test_overwrite_rejects_column_type_mismatch(spark, table):
    with pytest.raises(TypeError, match="text"):
        table.overwrite(rows(spark, (1, 2)))


def test_stale_manifest_raises_concurrent_write_error(spark, tmp_path):
    stale_manifest, other_manifest = (
        Manifest.latest(spark, str(tmp_path)) for _ in range(2)
    )
    other_manifest.advance({"by": "them"})
    with pytest.raises(ConcurrentWriteError):
        stale_manifest.advance({"by": "me"})
    assert Manifest.latest(spark, str(tmp_path)).content == {"by": "them"}


def make_stub_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_requires_shared_storage_on_cluster():
    cluster_session = make_stub_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(cluster_session, "job").startswith(
        "hdfs:///shared/screenline-job-"
    )
    assert scratch_folder(make_stub_session("local[2]"), "job").startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn"), "job")
