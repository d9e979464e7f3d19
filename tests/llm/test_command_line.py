"""Tests for the corpus job CLI."""

from screenline.llm.__main__ import main


def test_job_writes_one_row_per_document(spark, corpus, documents, tmp_path):
    main(["benchmark_overlap", "--corpus", corpus, "--output", f"{tmp_path}/overlap"])
    assert spark.read.parquet(f"{tmp_path}/overlap").count() == documents.count()
