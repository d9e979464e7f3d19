"""Nearest-centroid language identification with multiple centroids per language."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.llm.arrays import (
    to_struct_array,
    owners,
    run_offsets,
    flatten_list_array,
)
from screenline.llm.expressions import hash_uniform
from screenline.llm.frames import per_text, with_struct_fields
from screenline.llm.texts import iter_text_chunks

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
FEATURE_BITS = 15
FEATURES = 2**FEATURE_BITS
# The model is sent to every task, so its size is capped. At this limit it takes 128 MB.
MAX_CENTROIDS = 1024
_MIN_CLUSTER_SIZE = 20


class Vectors(NamedTuple):
    """A batch of sparse vectors in compressed sparse row (CSR) format."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalized TF-IDF vectors with log-scaled term frequencies."""
        values = (1 + np.log(self.values)) * idf[self.features]
        row_idx = owners(self.bounds)
        norms = np.sqrt(np.bincount(row_idx, values * values)).astype(np.float32)
        return self._replace(values=values / norms[row_idx])

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        products = np.empty((len(self.bounds) - 1, matrix.shape[1]))
        for row, row_slice in enumerate(map(slice, self.bounds, self.bounds[1:])):
            products[row] = self.values[row_slice] @ matrix.take(
                self.features[row_slice], axis=0
            )
        return products


def ngram_counts(column: pa.Array) -> Vectors:
    """Count hashed character n-grams in each full text. Texts without letters get empty vectors.

    Texts are lowercased, and separators between and around words are collapsed to a single space.
    """
    texts = pc.utf8_lower(column.fill_null("")).to_pylist()
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) + 2 for text in texts]
    )
    category_lookup = np.zeros(code_points.max(initial=0) + 1, "S1")
    unique_points = np.flatnonzero(np.bincount(code_points))
    category_lookup[unique_points] = [
        unicodedata.category(chr(cp))[0] for cp in unique_points
    ]
    category = category_lookup.view(np.uint8).take(code_points)
    has_letter = np.zeros(len(texts), bool)
    has_letter[text_idx[category == ord("L")]] = True
    in_word = (category == ord("L")) | (category == ord("M"))
    selected = (
        in_word
        | np.roll(in_word, 1)
        | (np.diff(text_idx, prepend=np.uint32(len(texts))) != 0)
    )
    selected = np.flatnonzero(selected & has_letter.take(text_idx))
    code_points = (code_points * in_word).take(selected)
    text_idx = text_idx.take(selected)

    key_type = np.uint32 if len(texts) < 2 ** (32 - FEATURE_BITS) else np.uint64
    keys = []
    hashes = np.zeros(len(code_points), np.uint32)
    key_prefix = text_idx.astype(key_type) << FEATURE_BITS
    for order in NGRAM_ORDERS:
        last_chars = code_points[order - 1 :]
        hashes = hashes[: len(last_chars)]
        hashes = ((hashes ^ (hashes >> 15)) + last_chars + 1) * np.uint32(0x9E3779B1)
        in_same_text = text_idx[: len(last_chars)] == text_idx[order - 1 :]
        keys.append(
            (key_prefix[: len(last_chars)] | hashes >> (32 - FEATURE_BITS))[
                in_same_text
            ]
        )
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    )
    features = (keys & (FEATURES - 1)).astype(np.int32)
    return Vectors(offsets, features, np.diff(runs).astype(np.float32))


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one centroid column, language and cosine-distance radius per cluster."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        clusters: int = 4,
        max_documents: int = 1000,
        slack: float = 0.5,
    ) -> "LanguageModel":
        """Fit the model on rows where ``text`` and ``lang`` are both non-null.

        Document frequencies use all such rows that contain a letter. Each language's centroids are
        fitted in a separate task on a sample of at most ``max_documents`` distinct texts. A
        cluster's radius covers 99% of its members, plus a ``slack`` fraction of the remaining gap
        to distance 1.
        """
        labelled_df = docs.select("lang", "text").filter("lang IS NOT NULL")
        train_df = labelled_df.filter(F.col("text").rlike(r"\p{L}"))
        hashed_df = train_df.withColumn("draw", hash_uniform("text"))
        # Duplicates hash to the same value, so this counts the distinct texts per language.
        sizes = (
            hashed_df.groupBy("lang")
            .agg(F.count_distinct("draw"))
            .take(MAX_CENTROIDS + 1)
        )
        if len(sizes) * clusters > MAX_CENTROIDS:
            raise ValueError(
                f"languages times clusters must not exceed {MAX_CENTROIDS}"
            )
        # Downsample each language during the scan so little more than the sample is shuffled.
        # A margin of about eight standard deviations leaves enough rows even for tiny samples.
        expected_size = max_documents + 8 * max_documents**0.5 + 32
        rates = [
            F.when(F.col("lang") == lang, expected_size / size) for lang, size in sizes
        ]
        sample_df = hashed_df.filter(
            F.col("draw") < F.coalesce(*rates, F.lit(0.0))
        ).distinct()
        idf = _inverse_document_frequencies(train_df.select("text"))

        def fit_clusters(rows: pa.Table) -> pa.Table:
            texts = rows.sort_by("draw")["text"][:max_documents].combine_chunks()
            batches = [
                ngram_counts(texts[chunk]).weighted(idf)
                for chunk in iter_text_chunks(texts)
            ]
            n_clusters = min(clusters, len(texts) // _MIN_CLUSTER_SIZE + 1)
            centroids, cosines = _spherical_k_means(batches, n_clusters)
            labels = cosines.argmax(axis=1)
            similarities = cosines.max(axis=1)
            cluster_ids = np.unique(labels)
            thresholds = np.array(
                [np.quantile(similarities[labels == k], 0.01) for k in cluster_ids]
            )
            return pa.table(
                {
                    "lang": rows["lang"][: len(cluster_ids)],
                    "radius": 1 - (1 - slack) * thresholds,
                    "centroid": list(centroids.T[cluster_ids]),
                }
            )

        result_schema = "lang string, radius double, centroid array<float>"
        fitted = sample_df.groupBy("lang").applyInArrow(fit_clusters, result_schema)
        fitted = fitted.toArrow().sort_by(
            [("lang", "ascending"), ("radius", "ascending")]
        )
        centroids = (
            flatten_list_array(fitted["centroid"])[1]
            .to_numpy()
            .reshape(-1, FEATURES)
            .T.copy()
        )
        return cls(
            idf, centroids, fitted["lang"].to_pylist(), fitted["radius"].to_numpy()
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language by comparing each full ``text`` with every centroid. Added columns:

        - ``nearest``: the language of the nearest centroid, with ties broken by name;
        - ``score``: the cosine similarity to that centroid, from 0 to 1;
        - ``rejected``: whether the text is outside that cluster's radius, as for unknown languages;
        - ``language``: the nearest language, or ``und`` if rejected.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        has no languages.
        """
        idf, radii = self.idf, np.append(self.radii, 0)
        centroids = self.centroids
        languages = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(column: pa.Array) -> pa.StructArray:
            vectors = ngram_counts(column).weighted(idf)
            undetermined_score = np.where(np.diff(vectors.bounds) == 0, np.inf, -1)
            cosines = vectors.dot(centroids)
            nearest = np.column_stack((cosines, undetermined_score)).argmax(axis=1)
            score = np.round(np.minimum(cosines.max(axis=1, initial=0), 1), 5)
            rejected = 1 - score > radii[nearest]
            return to_struct_array(
                language=languages.take(
                    np.where(rejected, len(languages) - 1, nearest)
                ),
                nearest=languages.take(nearest),
                score=score,
                rejected=rejected,
            )

        result_schema = (
            "language string, nearest string, score double, rejected boolean"
        )
        return with_struct_fields(
            docs, per_text(predict_batch, result_schema, 2**16)("text")
        )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition counts, with the text count in the last slot."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for chunk in iter_text_chunks(batch["text"], 2**16):
                features = ngram_counts(batch["text"][chunk]).features
                counts += np.bincount(features, minlength=len(counts))
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"feature": nonzero_idx, "texts": counts[nonzero_idx]})

    partial_counts_df = texts.mapInArrow(count_partition, "feature long, texts long")
    table = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    counts = np.zeros(FEATURES + 1)
    counts[table["feature"].to_numpy()] = table["texts"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _spherical_k_means(
    batches: list[Vectors], n_clusters: int, tolerance: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit-norm centroids (as columns) and the vector-to-centroid cosine similarities."""
    sizes = [len(batch.bounds) - 1 for batch in batches]
    labels = np.arange(sum(sizes)) % n_clusters
    score = -1.0
    while True:
        totals = np.zeros(FEATURES * n_clusters)
        for batch, batch_labels in zip(batches, np.split(labels, np.cumsum(sizes))):
            flat_idx = batch.features * n_clusters + np.repeat(
                batch_labels, np.diff(batch.bounds)
            )
            totals += np.bincount(flat_idx, batch.values, len(totals))
        totals = totals.reshape(FEATURES, n_clusters)
        centroids = (totals / np.maximum(np.linalg.norm(totals, axis=0), 1e-12)).astype(
            np.float32
        )
        cosines = np.vstack([batch.dot(centroids) for batch in batches])
        labels = cosines.argmax(axis=1)
        prev_score = score
        score = cosines.max(axis=1).mean()
        if score - prev_score < tolerance:
            return centroids, cosines
