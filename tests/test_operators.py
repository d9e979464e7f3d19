"""Test the generic operators against brute force, with and without splitting skewed keys."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenline.operators import membership, skew
from screenline.operators.asof import asof_join
from screenline.operators.graphs import ancestors, connected_components, page_rank
from screenline.operators.ranks import nth_smallest
from screenline.operators.sequences import Sequences
from tests.comparing import sorted_rows


@pytest.fixture(params=["spark", "at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


def make_skewed_events(seed, count=600):
    """Generate events where about a third have key 0, and about half of those share one date."""
    rng = random.Random(seed)
    return [
        (
            rng.choice((0, rng.randrange(40), rng.randrange(40))),
            date(2024, 1, 1) + timedelta(days=rng.choice((5, rng.randrange(30)))),
            row_id,
            rng.randrange(100) if rng.random() < 0.08 else None,
            rng.choice("ab"),
        )
        for row_id in range(count)
    ]


EVENTS_SCHEMA = "key long, day date, encounter_id long, rare int, kind string"


def test_sequences_propagate_values_across_slices(session):
    events = make_skewed_events(1)
    sequences = Sequences.of(
        session.createDataFrame(events, EVENTS_SCHEMA), "key", ["day", "encounter_id"]
    )
    annotated = sequences.annotate(
        before={"earlier": F.col("rare")},
        after={"later": F.col("rare")},
        running={"n": F.lit(1)},
    ).annotate(running={"triangle": F.col("n")})
    rows = annotated.rows.collect()
    assert len(rows) == len(events)
    for row in rows:
        key_events = sorted(event for event in events if event[0] == row.key)
        index = key_events.index(tuple(row[:5]))
        preceding = [event[3] for event in key_events[:index] if event[3] is not None]
        following = [
            event[3] for event in key_events[index + 1 :] if event[3] is not None
        ]
        assert (row.earlier, row.later) == (
            [None, *preceding][-1],
            [*following, None][0],
        )
        assert (row.n, row.triangle) == (index + 1, sum(range(index + 2)))


@pytest.mark.parametrize("max_cuts", [skew.MAX_CUTS, 128])
def test_skewed_key_with_tied_timestamps_is_split_into_small_slices(
    spark, monkeypatch, max_cuts
):
    monkeypatch.setattr(skew, "MAX_CUTS", max_cuts)
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "0 AS instant", "id"
    )
    sequences = Sequences.of(df, "key", ["instant", "id"])
    max_slice_rows = (
        sequences.sliced.groupBy("key", skew.SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert (
        sequences.slicing.heavy_keys == [0] and sequences.slicing.most_cuts <= max_cuts
    )
    assert max_slice_rows < 50_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(session, how):
    events = [*make_skewed_events(2), (None, None, 9000, None, "a")]
    events_df = session.createDataFrame(events, EVENTS_SCHEMA)
    lookup_df = session.range(0, 40, 2).selectExpr("id AS key", "id * 10 AS found")
    assert sorted_rows(
        skew.lookup_join(events_df, lookup_df, "key", how)
    ) == sorted_rows(events_df.join(lookup_df, "key", how))


def test_fits_broadcast_respects_size_threshold(spark):
    assert skew.fits_broadcast(spark.range(1000))
    assert not skew.fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force(session, direction, strict):
    undated = (0, None, 9000, None, "a")
    left = [*make_skewed_events(3, 300), undated]
    right = [*make_skewed_events(4, 300), undated]
    joined = asof_join(
        session.createDataFrame(left, EVENTS_SCHEMA),
        session.createDataFrame(right, EVENTS_SCHEMA),
        by=["key", "kind"],
        on="day",
        direction=direction,
        ties=["encounter_id"],
        within=timedelta(days=6),
        strict=strict,
    ).collect()
    sign, select_nearest = (1, min) if direction == "forward" else (-1, max)
    assert len(joined) == len(left)
    for row in joined:
        key_matches = [
            r for r in right if (r[0], r[4]) == (row.key, row.kind) and r[1] and row.day
        ]
        candidates = [
            r for r in key_matches if int(strict) <= sign * (r[1] - row.day).days <= 6
        ]
        assert row.match == select_nearest(candidates, default=None)


def test_nth_smallest_handles_full_int64_range(spark):
    ids = sorted(
        [-(2**63), -5, -5, 0, *range(10, 5000, 7), 2**40, 2**40 + 1, 2**63 - 1]
    )
    df = spark.createDataFrame([(value,) for value in ids], "id long")
    for n in (1, 3, 400, len(ids) - 1, len(ids)):
        assert nth_smallest(df, "id", n) == ids[n - 1]
    assert nth_smallest(df, "id", len(ids) + 1) is None


def test_connected_components_of_long_chain_star_and_cycle(session):
    chain = random.Random(5).sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 800)),
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    components_df = connected_components(
        session.createDataFrame([*edges, (7, 7)], "a long, b long")
    )
    expected = {2: 1, 3: 1, 999: 500} | dict.fromkeys(range(501, 800), 500)
    assert sorted_rows(components_df) == sorted(
        (expected | dict.fromkeys(range(1001, 1300), 1000)).items()
    )


def test_ancestors_of_deep_chain_and_cycle(spark):
    parents = {n: n + 1 for n in range(40)} | {
        40: None,
        50: 51,
        51: 52,
        52: 50,
        53: 50,
        60: 60,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor is not None and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    ancestors_df = ancestors(
        spark.createDataFrame(parents.items(), "node long, parent long")
    )
    assert sorted_rows(ancestors_df) == sorted(expected)


def test_bloom_filter_false_positives_do_not_affect_join_results(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(membership.FILTER_WORDS_SETTING, "4")
    df = session.range(500)
    keys_df = session.range(0, 500, 7)
    candidates_df = membership.KeyFilter.of(keys_df, "id").narrow(df)
    assert keys_df.count() < candidates_df.count() < df.count()
    assert sorted_rows(membership.bloom_semi_join(df, keys_df, "id")) == sorted_rows(
        keys_df
    )
    unmatched_df = membership.bloom_anti_join(df, keys_df, "id")
    assert sorted_rows(unmatched_df) == [(n,) for n in range(500) if n % 7]


def test_keys_first_anti_join_preserves_false_positives_duplicates_and_nulls(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(membership.FILTER_WORDS_SETTING, "4")
    df = session.range(1000).selectExpr("nullif(id % 500, 0) AS id", "id AS n")
    keys_df = session.range(0, 500, 7).selectExpr("nullif(id, 0) AS id")
    unmatched_df = membership.bloom_anti_join(
        df, keys_df, "id", keys_first=True
    ).select("n")
    assert sorted_rows(unmatched_df) == [
        (n,) for n in range(1000) if n % 500 % 7 or n % 500 == 0
    ]


def test_page_rank_matches_linear_system_solution(session):
    draws = np.random.default_rng(6).integers(0, 9, (2, 60, 60))
    weights = draws[0] * (draws[1] < 3)
    weights[0], weights[5] = 1, 0
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    scores_df = page_rank(
        session.range(60).toDF("node"),
        session.createDataFrame(edges, "source long, target long, weight long"),
    )
    weights[5] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(60) - 0.85 * transition_matrix, np.full(60, 0.15 / 60)
    )
    assert [score for _, score in sorted_rows(scores_df)] == pytest.approx(
        expected, abs=1e-11
    )
