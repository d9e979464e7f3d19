"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact PII, mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the corpus directory containing the labels and benchmark tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.llm.corpus import STANDARD_MIXTURE, read_table
from screenline.llm.decontamination import drop_contaminated
from screenline.llm.frames import stored
from screenline.llm.personal_data import PiiSanitizer
from screenline.llm.quality_classifier import QualityClassifier
from screenline.llm.similarity_join import JaccardJoin


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and blank texts, using a classifier."""
    return QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Blank texts are not deduplicated."""
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).deduplicated()


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it, then recompute ``n_chars``.

    No rows are dropped. A null text stays null and gets a null length.
    """
    return (
        PiiSanitizer().redact(docs).withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mixture, numbering repeats in ``copy``.

    Null and blank texts are dropped. Rows without a source are treated as a single source.
    """
    return STANDARD_MIXTURE.mix(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal_data", hide_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
