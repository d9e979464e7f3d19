"""Redact PII and the terms that could disclose it, using only built-in Spark expressions.

Based on Sánchez and Batet, "C-sanitized: A privacy model for document redaction and sanitization"
(2016). Masking an address is not enough if a rare word nearby can re-identify it. Every
detected value is a protected *entity* c, and a *term* t discloses the fraction

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

of its information content. Probabilities are relative document frequencies. p(c, t) counts the
documents in which t occurs near c, or all documents containing both if they co-occur in at least
two distinct texts. A disclosure of 1 means that the term is as identifying as the entity itself.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenline.llm.detectors import (
    DETECTORS,
    PiiDetector,
    detect_pii,
    contains_pii,
    find_matches,
)
from screenline.llm.expressions import split_into_blocks, cut, let, prefix_scan
from screenline.llm.frames import temp_column_name, stored, flatten_struct
from screenline.operators.membership import KeyFilter, bloom_semi_join

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{_TERM_CHARACTER}++"
_EDGE_TERM_PATTERN = rf"\A{TERM_PATTERN}|(?<!{_TERM_CHARACTER}){TERM_PATTERN}\z"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
_NUM_BUCKETS = 256


def truncated(term: Column) -> Column:
    """Truncate a term to its first two characters, as for postcodes (the default generalisation)."""
    return F.concat(F.left(term, F.lit(2)), F.lit("…"))


@dataclass(frozen=True)
class PiiSanitizer:
    """Redacts detected PII and terms whose disclosure reaches ``threshold``.

    A term is near an entity if it occurs within ``context`` characters. By default one such text
    is sufficient, as for a surname that occurs nowhere else; raise ``min_support`` to require more
    distinct texts. A term that co-occurs with an entity in two or more distinct texts counts at any
    distance. ``generalize`` maps a term to a broader one, or to null if there is none.

    Revealing terms are matched in every document. In documents with no detected PII, a term is
    redacted only if at least ``clean_support`` distinct texts support it, because any rare word
    may occur next to an address once by chance.
    """

    detectors: Sequence[PiiDetector] = DETECTORS
    threshold: float = 0.9
    context: int = 100
    min_support: int = 1
    generalize: Callable[[Column], Column] = truncated
    clean_support: int = 2

    def revealing_terms(self, docs: DataFrame) -> DataFrame:
        """Return each lowercase ``term`` whose ``disclosure`` is at or above the threshold.

        ``replacement`` is the term's generalisation if that is guaranteed to stay below the
        threshold, and the redaction placeholder otherwise. A generalisation is at least as frequent
        as the most frequent term it covers. ``support`` is the maximum number of distinct texts
        linking the term to any one entity it discloses.
        """
        n_docs = docs.count()
        terms = docs.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
        vocabulary = stored(
            terms.groupBy("term").agg(F.count("*").alias("n_term")), "vocabulary"
        )
        vocabulary = vocabulary.withColumn("general", self.generalize(F.col("term")))
        generalized_counts = vocabulary.groupBy("general").agg(
            F.max("n_term").alias("n_general")
        )

        contexts = self._contexts(docs)
        entity_counts = stored(
            contexts.groupBy("entity").agg(F.count("*").alias("n_entity")), "entities"
        )
        pairs = (
            contexts.select("entity", "content", F.explode("terms").alias("term"))
            .groupBy("entity", "term")
            .agg(
                F.count("*").alias("n_both"),
                F.count_distinct("content").alias("support"),
            )
            .unionByName(_find_cooccurring_pairs(docs, contexts))
            .filter(F.col("support") >= self.min_support)
        )

        def compute_disclosure(joint_count_col: str, term_count_col: str) -> Column:
            # Add one to the document count so an entity found in every document still has IC > 0.
            information_content = F.log((n_docs + 1) / F.col("n_entity"))
            return (
                1
                + F.log(F.col(joint_count_col) / F.col(term_count_col))
                / information_content
            )

        is_safe = F.max(compute_disclosure("n_entity", "n_general")) < self.threshold
        revealing_terms = (
            pairs.join(entity_counts, "entity")
            .join(vocabulary, "term")
            .filter(compute_disclosure("n_both", "n_term") >= self.threshold)
            .join(stored(generalized_counts, "generalisations"), "general", "left")
            .groupBy("term", "general")
            .agg(
                F.max(compute_disclosure("n_both", "n_term")).alias("disclosure"),
                F.when(is_safe, F.col("general"))
                .otherwise(REDACTION_PLACEHOLDER)
                .alias("replacement"),
                F.max("support").alias("support"),
            )
        )
        return stored(revealing_terms.drop("general"), "revealing")

    def sanitize(
        self, docs: DataFrame, revealing_terms: DataFrame | None = None
    ) -> DataFrame:
        """Find the spans to redact in each full ``text`` and add two columns:

        - ``spans``: ``(kind, start, end)`` structs with code point offsets, sorted by start, then
          kind. Spans of kind ``term`` come from ``revealing_terms``, which defaults to the result
          of :meth:`revealing_terms` on ``docs``.
        - ``sanitized``: the text with each span replaced.

        A null text has no spans and stays null. Spans of different kinds may overlap, and each is
        fully redacted. Duplicate rows are preserved but do not increase a term's support.
        """
        findings_col = temp_column_name()
        return flatten_struct(
            self._with_findings(docs, revealing_terms, findings_col), findings_col
        )

    def redact(
        self, docs: DataFrame, revealing_terms: DataFrame | None = None
    ) -> DataFrame:
        """Replace ``text`` with its sanitized version, preserving all rows and other columns."""
        findings_col = temp_column_name()
        findings_df = self._with_findings(docs, revealing_terms, findings_col)
        return findings_df.withColumn("text", F.col(findings_col)["sanitized"]).drop(
            findings_col
        )

    def _with_findings(
        self, docs: DataFrame, revealing_terms: DataFrame | None, findings_col: str
    ) -> DataFrame:
        """Add the findings struct. Nearly all texts with no term to redact skip the join and its shuffle."""
        revealing_terms = (
            self.revealing_terms(docs) if revealing_terms is None else revealing_terms
        )
        text = F.col("text")
        join_key = temp_column_name()
        replacements_col = temp_column_name()
        required_support = F.when(contains_pii(text, self.detectors), 1).otherwise(
            self.clean_support
        )
        replacements_df = _build_replacements(
            docs, revealing_terms, required_support
        ).toDF(join_key, replacements_col)
        keyed_df = docs.select(_content_hash().alias(join_key), "*")
        key_filter = KeyFilter.of(replacements_df, join_key)
        joined_df = key_filter.narrow(keyed_df).join(replacements_df, join_key, "left")
        combined_df = joined_df.union(
            key_filter.rest(keyed_df).withColumn(replacements_col, F.lit(None))
        )
        findings = let(
            self._spans(text, F.col(replacements_col)),
            lambda spans: self._findings(text, spans),
        )
        return combined_df.withColumn(findings_col, findings).drop(
            join_key, replacements_col
        )

    def _contexts(self, docs: DataFrame) -> DataFrame:
        """Return one row per document and ``entity``, with the ``content`` hash and nearby ``terms``."""
        text = F.col("text")
        padding = " " * (self.context + 1)

        def extract_mentions(blocks: Column) -> Column:
            def build_mention(span: Column) -> Column:
                # Padding shifts the window's offsets. Drop terms at its edges, which may be truncated.
                window = cut(blocks, span["start"], span["end"] + 2 * len(padding))
                terms = _extract_terms(F.regexp_replace(window, _EDGE_TERM_PATTERN, ""))
                return F.struct(
                    F.lower(span["value"]).alias("entity"), terms.alias("terms")
                )

            return F.transform(detect_pii(text, self.detectors), build_mention)

        padded = F.concat(F.lit(padding), text, F.lit(padding))
        mentions = docs.filter(contains_pii(text, self.detectors)).select(
            F.monotonically_increasing_id().alias("row"),
            _content_hash().alias("content"),
            let(split_into_blocks(padded), extract_mentions).alias("mentions"),
        )
        mentions = stored(mentions, "mentions").select(
            "row", "content", F.inline("mentions")
        )
        terms = F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")
        return stored(
            mentions.groupBy("row", "content", "entity").agg(terms), "contexts"
        )

    def _spans(self, text: Column, replacements: Column) -> Column:
        """Return the sorted PII and revealing-term spans, each with its replacement as ``value``."""
        labels = F.lit([f"[{detector.kind.upper()}]" for detector in self.detectors])
        term_rank = len(self.detectors)

        def with_label(span: Column) -> Column:
            return span.withField("value", labels[span["rank"]])

        def with_replacement(span: Column) -> Column:
            term = F.lower(span["value"])
            bucket = F.try_element_at(replacements, _slot(term))
            return span.withField("value", F.try_element_at(bucket, term))

        def drop_covered_terms(spans: Column) -> Column:
            def filter_spans(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, i: (span["rank"] < term_rank)
                    | (span["end"] > max_ends[i]),
                )

            return let(_preceding_max_ends(spans), filter_spans)

        term_spans = F.transform(
            find_matches(text, TERM_PATTERN, term_rank), with_replacement
        )
        term_spans = F.when(
            replacements.isNotNull(),
            F.filter(term_spans, lambda span: span["value"].isNotNull()),
        )
        pii_spans = F.transform(detect_pii(text, self.detectors), with_label)
        spans = F.sort_array(F.concat(pii_spans, term_spans.otherwise(F.array())))
        return let(spans, drop_covered_terms)

    def _findings(self, text: Column, spans: Column) -> Column:
        kinds = F.lit([*(detector.kind for detector in self.detectors), TERM_KIND])

        def to_output_span(span: Column) -> Column:
            offsets = (span[field].alias(field) for field in ("start", "end"))
            return F.struct(kinds[span["rank"]].alias("kind"), *offsets)

        sanitized = F.when(F.size(spans) > 0, _replace_spans(text, spans)).otherwise(
            text
        )
        return F.struct(
            F.transform(spans, to_output_span).alias("spans"),
            sanitized.alias("sanitized"),
        )


def _find_cooccurring_pairs(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return ``(entity, term)`` pairs found in multiple distinct texts, with ``n_both`` and ``support``.

    Entities that occur in exactly the same texts have the same counts, so only one representative
    is kept. Otherwise, two editions of a directory would pair every address with every name.
    """
    entity_texts = contexts.groupBy("entity", "content").agg(
        F.count("*").alias("copies")
    )
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "content")) for seed in range(2))
    )
    recurring_entities = (
        entity_texts.groupBy("entity")
        .agg(F.count("*").alias("texts"), digest.alias("digest"))
        .filter(F.col("texts") > 1)
        .groupBy("texts", "digest")
        .agg(F.min("entity").alias("entity"))
    )
    recurring_entities = stored(recurring_entities.select("entity"), "recurring")
    entity_texts = stored(
        bloom_semi_join(entity_texts, recurring_entities, "entity"), "holders"
    )

    texts = KeyFilter.of(entity_texts, "content").narrow(
        docs.select(_content_hash().alias("content"), "text")
    )
    terms = texts.select("content", _extract_terms(F.col("text")).alias("terms"))
    return (
        entity_texts.join(terms.dropDuplicates(["content"]), "content")
        .select("entity", "copies", F.explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("support"))
        .filter(F.col("support") > 1)
    )


def _build_replacements(
    docs: DataFrame, revealing_terms: DataFrame, required_support: Column
) -> DataFrame:
    """Build a bucket -> term -> replacement map for each ``content`` hash with revealing terms.

    A term is included only if it meets the ``required_support`` for that text.
    Spark map lookups are linear scans, so bucketing keeps them fast for texts with many addresses.
    """

    def collect_map(key_col: str) -> Column:
        return F.map_from_entries(
            F.collect_list(F.struct(key_col, "replacement"))
        ).alias("replacement")

    hash_columns = {"hash": F.xxhash64("term")}
    terms = docs.select(
        _content_hash(), required_support, _extract_terms(F.col("text"))
    ).toDF("content", "needed", "term")
    terms = terms.withColumn("term", F.explode_outer("term")).withColumns(hash_columns)
    candidates = (
        KeyFilter.of(revealing_terms.withColumns(hash_columns), "hash")
        .narrow(terms)
        .distinct()
    )
    matches = candidates.join(revealing_terms, "term").filter(
        F.col("support") >= F.col("needed")
    )
    matches = matches.withColumn("slot", _slot(F.col("term")))
    buckets = (
        matches.repartition("content")
        .groupBy("content", "slot")
        .agg(collect_map("term"))
    )
    return stored(buckets.groupBy("content").agg(collect_map("slot")), "replacements")


def _slot(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(_NUM_BUCKETS))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``value``. Spans must be sorted and may overlap."""

    def rewrite(blocks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(cut(blocks, max_ends[i], span["start"]), span["value"])
            return F.when(span["end"] > max_ends[i], segment)

        suffix = cut(blocks, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    max_ends = _preceding_max_ends(spans)
    return let(
        split_into_blocks(text), lambda blocks: let(max_ends, partial(rewrite, blocks))
    )


def _preceding_max_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def _content_hash() -> Column:
    return F.unhex(F.sha2("text", 256))
