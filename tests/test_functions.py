"""Test packed-string parsing, casting and age calculation. The malformed strings are synthetic."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from screenline.functions import packed
from screenline.functions.calendar import age_on, report_age, wall_clock
from screenline.functions.values import as_number, as_time, as_unsigned
from screenline.operators.observations import observations, group_values_by_concept


def evaluate(spark, column, inputs, schema="obs string"):
    df = spark.createDataFrame([(value,) for value in inputs], schema)
    return {row[0]: row[1] for row in df.select("*", column).collect()}


def expected_tokens(obs):
    matches = (
        re.fullmatch(r"!!([0-9]+)=(.*)", token, re.S) for token in obs.split(" ## ")
    )
    return [(match[1], match[2].replace("!!", "")) for match in matches if match]


@pytest.fixture(scope="module")
def scrambled():
    rng = random.Random(3)
    fragments = (
        "!!",
        "!",
        " ## ",
        " ## ",
        " ##",
        "#",
        " ",
        "!!5=",
        "!!5=1!!",
        "!!05=",
        "5=1",
        "1",
        "\n",
    )
    return {"".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)}


def test_values_from_fuzzed_strings_match_reference_parser(spark, scrambled):
    values_col = F.struct(
        packed.first_value(5), packed.all_values(5), packed.has_numeric(5)
    )
    for obs, actual in evaluate(spark, values_col, scrambled).items():
        values = [value for concept, value in expected_tokens(obs) if concept == "5"]
        expected = (values[0], " ## ".join(values)) if values else (None, None)
        assert tuple(actual) == (
            *expected,
            any(value[:1].isdigit() for value in values),
        ), obs


def test_search_and_lookup_decoding_match_substring_search(spark, scrambled):
    df = spark.createDataFrame([(obs,) for obs in scrambled], "obs string")
    decoded_df = df.withColumn("given", packed.given_answers()).select(
        "obs",
        packed.decode_answer(5, [11, 1]),
        packed.decode_answer(5, [11, 1], given="given"),
    )
    for obs, search_code, lookup_code in decoded_df.collect():
        expected = 1 if "!!5=11!!" in obs else 2 if "!!5=1!!" in obs else None
        assert search_code == lookup_code == expected, obs


def test_long_format_preserves_all_tokens_in_order(spark, scrambled):
    df = spark.createDataFrame([(obs,) for obs in [*scrambled, None]], "obs string")
    tokens = [
        (obs, n, *token)
        for obs in scrambled
        for n, token in enumerate(expected_tokens(obs))
    ]
    assert sorted(map(tuple, observations(df, "obs").collect())) == sorted(tokens)
    grouped = {}
    for obs, _, concept, value in tokens:
        grouped.setdefault((obs, concept), []).append(value)
    actual = group_values_by_concept(df, "obs").collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*key, values) for key, values in grouped.items()
    )


def test_repacked_tokens_round_trip(spark, scrambled):
    df = spark.createDataFrame([(obs,) for obs in scrambled], "obs string")
    repacked_df = df.withColumn(
        "kept", F.array_join(packed.tokens("obs", [5]), packed.SEPARATOR)
    )
    for obs, repacked in repacked_df.collect():
        assert expected_tokens(repacked) == [
            token for token in expected_tokens(obs) if token[0] == "5"
        ]


def test_long_note_is_not_truncated(spark):
    note = "word ! # " * 40_000
    assert (
        evaluate(spark, packed.all_values(7222), [f"!!7222={note}!!"]).popitem()[1]
        == note
    )


def test_predicates_are_false_rather_than_null(spark):
    predicates = F.struct(
        packed.has_answer(7484, 1115),
        packed.has_answer_prefix(7484, 1115),
        packed.has_concept(7484),
    )
    expected = {
        "!!7484=1115!!": (True, True, True),
        "!!7484=11150!!": (False, True, True),
        "!!7484=": (False, False, True),
        "!!17484=1115!!": (False, False, False),
        None: (False, False, False),
    }
    assert evaluate(spark, predicates, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_round_half_away_from_zero_and_never_raise(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = {
        "3": 3,
        "2.5": 3,
        "-2.5": -3,
        "1.49": 1,
        "-0.4": 0,
        "127.4": 127,
        "0" * 50 + "7": 7,
    }
    expected |= dict.fromkeys(
        ["127.5", "300", "9" * 50, "abc", "", " 3", "3\n", "+3", "1e2", "３", None]
    )
    assert evaluate(session, as_number("obs", "tinyint"), expected) == expected


def test_as_unsigned_parses_leading_digits(spark):
    expected = {
        "40 copies": 40,
        "1,200": 1,
        "2.5": 2,
        "<40": None,
        "-1": None,
        "9" * 20: None,
    }
    assert evaluate(spark, as_unsigned("obs"), expected) == expected


def test_as_time_returns_null_for_invalid_or_partial_timestamps(spark):
    expected = {
        "2020-02-29": datetime(2020, 2, 29),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
        "1000-01-01": datetime(1000, 1, 1),
    }
    expected |= dict.fromkeys(
        ["2021-02-29", "0999-01-01", "2021-03", "2021-03-08 24:00:00", ""]
    )
    assert evaluate(spark, as_time("obs"), expected) == expected


def test_wall_clock_literal_preserves_time_in_dst_gap(spark):
    gap_time = datetime(2018, 11, 4, 0, 30, 0, 1)
    assert spark.range(1).select(wall_clock(gap_time), wall_clock(None)).first() == (
        gap_time,
        None,
    )


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(spark):
    age = age_on("day", F.lit(date(2020, 2, 29)))
    expected = {
        date(2020, 2, 28): None,
        date(2021, 2, 28): 0,
        date(2021, 3, 1): 1,
        date(2024, 2, 29): 4,
    }
    assert evaluate(spark, age, expected, "day date") == expected


def test_report_age_rounds_months_for_infants_and_future_birthdates(spark):
    expected = {
        date(1985, 6, 16): 38,
        date(1985, 6, 15): 39,
        date(2022, 7, 1): 1,
        date(2023, 12, 15): 1,
        date(2023, 12, 16): 0,
        date(2024, 12, 14): 0,
        date(2024, 12, 15): -1,
        date(2026, 12, 15): -3,
        None: None,
    }
    assert (
        evaluate(spark, report_age(date(2024, 6, 15)), expected, "birthdate date")
        == expected
    )
