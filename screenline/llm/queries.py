"""Queries that run each operator on a full corpus table and return a compact result per row.

The corpus folder contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``. Texts and lists are returned as SHA-256 digests so that results are cheap to
store and compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.llm.corpus import STANDARD_MIXTURE, assign_fold, read_table
from screenline.llm.decontamination import find_contamination
from screenline.llm.detectors import DETECTORS
from screenline.llm.language import LanguageModel
from screenline.llm.pages import MainTextExtractor
from screenline.llm.personal_data import TERM_KIND, PiiSanitizer
from screenline.llm.quality_classifier import QualityClassifier
from screenline.llm.quality_rules import LabelModel
from screenline.llm.repeated_passages import remove_repeated_passages
from screenline.llm.similarity_join import JaccardJoin


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup."""
    pages = read_table(spark, folder, "pages")
    extracted = MainTextExtractor.fit(pages).extract(pages)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality, holding out a third of the labels to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(3) == 1
    classifier = QualityClassifier.fit(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the spans in each document that contain PII or terms that would reveal it."""

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter("spans", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    def serialize_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    detector_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return (
        PiiSanitizer()
        .sanitize(read_table(spark, folder, "documents"))
        .select(
            "doc_id",
            *(count_spans(detector.kind) for detector in DETECTORS),
            F.sha2(serialize_spans(detector_spans), 256).alias("base_sha256"),
            serialize_spans("spans").alias("spans"),
        )
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the standard mixture."""
    allocations = STANDARD_MIXTURE.allot(read_table(spark, folder, "documents"))
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted quality rules."""
    docs = read_table(spark, folder, "documents")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_docs = LabelModel.fit(docs).judge(docs)
    return scored_docs.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the corpus to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(5) == 0
    return (
        LanguageModel.fit(docs.filter(~held_out))
        .identify(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            F.col("nearest").alias("lang_pred"),
            "score",
            "rejected",
        )
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_table(spark, folder, "documents")
    return JaccardJoin(docs, shingle_words=4, threshold=0.85).classes()


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
