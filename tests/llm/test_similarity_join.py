"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from screenline.llm.arrays import lengths_to_offsets
from screenline.llm.divide_skip import InvertedIndex
from screenline.llm.queries import near_duplicate_classes
from screenline.llm.similarity_join import JaccardJoin
from tests.llm import samples
from tests.llm.samples import normalise_rows, random_text, table


def shingles(text, size):
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold_pct):
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (
                union_size := len(left) + len(right) - overlap
            ):
                yield a, b, overlap / union_size


def brute_force(docs, shingle_size, threshold_pct):
    sets, labels = [shingles(text, shingle_size) for _, text in docs], list(
        range(len(docs))
    )
    for a, b, _ in find_similar_pairs(sets, threshold_pct):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), doc_shingles, doc_label in zip(docs, sets, labels):
        member_ids = {
            other_id for (other_id, _), label in zip(docs, labels) if label == doc_label
        } - {None}
        yield doc_id, len(doc_shingles), min(member_ids, default=None)


def edited(text, rng):
    words = text.split()
    start = rng.randrange(len(words))
    words[start : start + rng.randrange(3)] = random_text(
        rng.random(), rng.randrange(1, 4)
    ).split()
    return " ".join(words)


def make_near_duplicates(seed, count):
    """Generate texts through small edits so that many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [random_text(n, 20 + 15 * n) for n in range(5)]
    while len(texts) < count:
        texts.append(edited(rng.choice(texts), rng))
    return texts


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2), st.integers(1, 8))
def test_divide_skip_finds_all_sets_meeting_overlap_threshold(sets, threshold):
    tokens = np.array([token for members in sets for token in members])
    index = InvertedIndex(lengths_to_offsets(list(map(len, sets))), tokens)
    query_id = len(sets) - 1
    overlaps = enumerate(len(members & sets[query_id]) for members in sets[:query_id])
    expected = [(n, overlap) for n, overlap in overlaps if overlap >= threshold]
    assert list(index.divide_skip(query_id, threshold, query_id)) == expected


def test_classes_match_brute_force_with_small_tiles_and_edge_cases(at_scale):
    texts = [
        *make_near_duplicates(1, 160),
        "Two words",
        "two\tWORDS",
        "two",
        "É",
        "é",
        "and again " * 5,
    ]
    docs = samples.with_edge_case_rows(texts)
    input_df = samples.with_conflicting_columns(
        table(at_scale, docs).repartition(3), "row", "digest", "node"
    )
    join = JaccardJoin(input_df, shingle_words=4, threshold=0.85, tile_shingles=400)
    expected = list(brute_force(docs, 4, 85))
    assert normalise_rows(join.classes()) == normalise_rows(expected)

    deduplicated_df = join.deduplicated()
    canonical_docs = {
        doc
        for doc, (doc_id, _, component_id) in zip(docs, expected)
        if doc_id == component_id
    }
    assert normalise_rows(deduplicated_df.select("doc_id", "text")) == normalise_rows(
        canonical_docs
    )
    samples.assert_columns_preserved(deduplicated_df, "row", "digest", "node")


def test_pairs_and_exact_duplicates_cover_all_links(spark):
    words = random_text("exactly at the threshold", 14).split()
    texts = [
        *dict.fromkeys(make_near_duplicates(2, 80)),
        " ".join(words),
        " ".join(words[:12]),
    ]
    docs = [*texts, texts[7].upper(), None, "", " "]
    join = JaccardJoin(table(spark, enumerate(docs)), tile_shingles=400)
    expected = list(find_similar_pairs([shingles(text, 5) for text in texts], 80))
    assert expected[-1][2] == 0.8 and normalise_rows(join.pairs()) == normalise_rows(
        expected
    )
    assert normalise_rows(join.copies().filter("doc_id != set_id")) == [(len(texts), 7)]

    links = find_similar_pairs([shingles(text, 5) for text in docs], 80)
    degrees = Counter(doc_id for *pair, _ in links for doc_id in pair)
    assert normalise_rows(join.link_counts()) == normalise_rows(
        (n, degrees[n]) for n in range(len(docs))
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_search = JaccardJoin._search

    def search_spy(join, cells, spanning):
        row_counts.append(cells.count())
        return original_search(join, cells, spanning)

    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    docs = [(n, f"{random_text('crowd', 100)} number{n}") for n in range(1500)]
    classes_df = JaccardJoin(table(spark, docs)).classes()
    assert normalise_rows(classes_df.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(row_counts) < 1.1 * len(docs)


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(table(spark, []))
    assert join.classes().collect() == join.deduplicated().collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, corpus, documents):
    expected = brute_force(documents["doc_id", "text"].collect(), 4, 85)
    assert normalise_rows(near_duplicate_classes(spark, corpus)) == normalise_rows(
        expected
    )
