"""Tests comparing mixture targets with iterative allocation and sampling with a per-source sort."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from screenline.llm.corpus import STANDARD_MIXTURE
from screenline.llm.expressions import hash_uniform
from screenline.llm.mixing import Mixture, named_weights
from screenline.llm.queries import source_mix
from tests.llm import samples
from tests.llm.samples import normalise_rows, table

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    remaining_weights, targets = {
        name: (5, 2, 1)[n % 3] for n, name in enumerate(names)
    }, {}
    while remaining_weights:
        unit_share = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped = {
            name: 2 * sizes[name]
            for name, w in remaining_weights.items()
            if unit_share * w > 2 * sizes[name]
        }
        targets |= capped or {
            name: unit_share * weight for name, weight in remaining_weights.items()
        }
        remaining_weights = {
            name: w for name, w in remaining_weights.items() if name not in targets
        }
    return targets


def assert_near_targets(rows):
    by_source = {
        row.source: [r for r in rows if r.source == row.source] for row in rows
    }
    targets = expected_targets(
        {name: sum(r.size for r in group) for name, group in by_source.items()}
    )
    for name, group in by_source.items():
        assert [r.target for r in group] == pytest.approx([targets[name]] * len(group))
        error = abs(sum(r.taken for r in group) - targets[name])
        assert error <= max(r.size for r in group) / 2 + 1e-6
        assert all(r.taken in (0, r.size, 2 * r.size) for r in group)


def make_skewed_documents(count):
    rng = random.Random(count)
    sources = ["hot"] * 4 + [None, "", "B", "a", "～", "😀"]
    return [
        (n, "word " * int(rng.paretovariate(1.5) * 5), rng.choice(sources))
        for n in range(count)
    ]


def test_each_source_is_within_half_a_document_of_target(at_scale):
    edge_cases = [(None, text, "odd") for text in samples.EDGE_CASE_TEXTS]
    docs = [
        *make_skewed_documents(600),
        *edge_cases,
        (7, None, "wordless"),
        (8, "one", "tiny"),
    ]
    input_df = samples.with_conflicting_columns(
        table(at_scale, docs, SOURCE_DOCS_SCHEMA), "size", "row", "draw", "whole"
    )
    allocated = STANDARD_MIXTURE.allot(input_df)
    rows = allocated.collect()
    assert [row.size for row in rows] == [
        len((row.text or "").encode().split()) for row in rows
    ]
    assert len(rows) == len(docs)
    assert_near_targets(rows)
    samples.assert_columns_preserved(allocated, "row", "draw", "whole")
    assert normalise_rows(
        STANDARD_MIXTURE.allot(input_df.repartition(5))
    ) == normalise_rows(rows)


def test_fixed_size_sample_selects_lowest_ranks_with_unequal_probabilities(spark):
    mixture = Mixture(named_weights({"hot": 1}), scale=0.2, fixed="documents", seed=3)
    allocated = mixture.allot(
        table(spark, make_skewed_documents(8000), SOURCE_DOCS_SCHEMA)
    )
    rows = allocated.withColumn(
        "draw", hash_uniform(F.lit(3), "doc_id", "text")
    ).toPandas()
    assert not rows[rows.source != "hot"].copies.any()
    hot = rows[rows.source == "hot"]
    ranks = hot.draw / (1 - hot.draw) * (1 - hot.inclusion) / hot.inclusion
    assert set(hot.index[hot.copies == 1]) == set(
        ranks.nsmallest(round(hot.inclusion.sum())).index
    )
    rates = hot.groupby("inclusion").copies.agg(["mean", "size"]).query("size > 200")
    assert len(rates) > 2 and list(rates["mean"]) == pytest.approx(
        list(rates.index), abs=0.06
    )


def test_mix_upsamples_duplicate_rows_equally(spark):
    docs = table(
        spark, [(1, "a b", "s"), (1, "a b", "s"), (2, "", "s")], SOURCE_DOCS_SCHEMA
    )
    mixed = replace(STANDARD_MIXTURE, scale=2).mix(
        samples.with_conflicting_columns(docs, "copy")
    )
    assert normalise_rows(mixed.select("doc_id", "copy")) == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
    ]


def test_handles_empty_input(spark):
    assert STANDARD_MIXTURE.allot(table(spark, [], SOURCE_DOCS_SCHEMA)).collect() == []


def test_query_meets_targets_on_sample_corpus(spark, corpus):
    assert_near_targets(source_mix(spark, corpus).collect())
