"""Extract main text by scoring DOM nodes with boosted trees and decoding the best consistent labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix,
    owners,
    concat_ranges,
    flatten_list_array,
)
from screenline.llm.frames import per_text
from screenline.llm.pages import markup
from screenline.llm.pages.boosting import BoostedTrees
from screenline.llm.pages.dom import Forest
from screenline.llm.pages.features import NodeFeatures
from screenline.llm.pages.layouts import Layout


@dataclass(frozen=True)
class MainTextExtractor:
    """A classifier that predicts whether a node's subtree contains any of its page's main text."""

    model: BoostedTrees

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        examples: Sequence[tuple[str, str]] = (),
        *,
        layouts: int = 800,
        max_pages: int = 300,
        max_nodes: int = 64,
    ) -> "MainTextExtractor":
        """Train on ``html`` sampled from ``pages``, synthetic layouts and optional ``examples``.

        Each example is an ``(html, main_text)`` pair. The sample is limited to the ``max_pages``
        pages with the lowest hashes among those with an article element, and to ``max_nodes``
        nodes per page. If a page has exactly one article element, its text is labelled as main text.
        """

        def featurize_batch(batch: pa.Array) -> pa.ListArray:
            features = NodeFeatures(Forest(batch.to_pylist()))
            offsets, samples = _build_training_examples(
                features, _single_article_mask(features), max_nodes
            )
            return to_list_array(offsets * samples.shape[1], samples.ravel())

        article_pages = pages.filter(F.col("html").rlike("(?i)<article"))
        article_pages = article_pages.select("html", F.xxhash64("html").alias("draw"))
        sampled_hashes = (
            article_pages.select("draw").distinct().orderBy("draw").limit(max_pages)
        )
        sampled_pages = article_pages.join(
            F.broadcast(sampled_hashes), "draw"
        ).distinct()
        samples_df = sampled_pages.select(
            "draw", per_text(featurize_batch, "array<float>")("html").alias("cases")
        )
        crawl_samples = flatten_list_array(
            samples_df.toArrow().sort_by("draw")["cases"]
        )[1].to_numpy()

        labelled_pages = [
            *examples,
            *((page.html, page.main_text) for page in map(Layout, range(layouts))),
        ]
        forest = Forest(html for html, _ in labelled_pages)
        _, samples = _build_training_examples(
            NodeFeatures(forest),
            _main_text_mask(forest, [t for _, t in labelled_pages]),
            max_nodes,
        )
        samples = np.vstack(
            (samples, crawl_samples.reshape(-1, samples.shape[1]))
        ).T.copy()
        return cls(BoostedTrees.fit(samples[1:], samples[0]))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main text of each full ``html`` page, one block per line.

        Character references are decoded and whitespace within a block is collapsed. A ``<br>``
        starts a new block. Null, empty and boilerplate-only pages produce an empty string.
        Duplicate rows are preserved.
        """

        def extract_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.main_texts(batch.to_pylist()), pa.string())

        return pages.withColumn("text", per_text(extract_batch, "string")("html"))

    def main_texts(self, pages: Sequence[str | None]) -> list[str]:
        """Return the main text of each page in a small in-memory batch."""
        forest = Forest(pages)
        features = NodeFeatures(forest)
        logits = np.where(features.chars > 0, self.model.log_odds(features.matrix()), 0)
        return forest.texts(decode_node_labels(forest.parents, logits.tolist()))


def decode_node_labels(parents: Sequence[int], logits: Sequence[float]) -> list[bool]:
    """Return the most likely node mask in which every selected node's parent is also selected.

    A bottom-up pass computes the best subtree score for selecting each node. High-scoring
    descendants can therefore outweigh an uncertain ancestor, while a strongly negative ancestor
    excludes its whole subtree. On a tie, the node is excluded.
    """
    scores = list(logits)
    for node in reversed(range(len(scores))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    node_mask = [score > 0 for score in scores]
    for node, parent in enumerate(parents):
        node_mask[node] &= node_mask[parent]
    return node_mask


def _main_text_mask(forest: Forest, main_texts: Sequence[str]) -> np.ndarray:
    """Return a mask of the text nodes whose block matches a line of their page's main text."""
    lines = [set(text.split("\n")) for text in main_texts]
    page_idx = owners(np.array(forest.bounds))
    is_main = np.zeros(len(page_idx), bool)
    for nodes, text in forest.blocks([True] * len(page_idx)):
        is_main[nodes] = text in lines[page_idx[nodes[0]]]
    return is_main


def _single_article_mask(features: NodeFeatures) -> np.ndarray:
    """Return a mask of the non-boilerplate text nodes inside a page's only article element."""
    is_article = features.is_a["article"]
    nearest_boilerplate = features.nearest(
        features.roles & markup.BOILERPLATE_MASK & ~markup.ROLE_BITS["header"] > 0
    )
    has_single_article = features.forest.subtree_sums(is_article)[features.root] == 1
    return (
        features.is_a["text"]
        & has_single_article
        & (features.nearest(is_article) > nearest_boilerplate)
    )


def _build_training_examples(
    features: NodeFeatures, is_main: np.ndarray, max_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``max_nodes`` nodes from each page that has main text.

    Return the per-page row offsets and a matrix with one ``(label, *features)`` row per sample.
    """
    labels = features.forest.subtree_sums(is_main) > 0
    nodes = np.flatnonzero(labels[features.root] & (features.chars > 0))
    root = features.root[nodes]
    hashes = mix((nodes - root + features.chars[root]).astype(np.uint64))
    offsets = np.searchsorted(nodes, features.forest.bounds)
    counts = np.minimum(np.diff(offsets), max_nodes)
    sampled_nodes = nodes[np.lexsort((hashes, root))][
        concat_ranges(offsets[:-1], counts)
    ]
    return lengths_to_offsets(counts), np.column_stack(
        (labels[sampled_nodes], features.matrix()[:, sampled_nodes].T)
    )
