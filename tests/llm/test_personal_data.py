"""Tests for PII detection against reference regexes and disclosure risk on a hand-checkable corpus.

All addresses, numbers and names are synthetic.
"""

import math
import random
import re
from hashlib import sha256

import pytest

from screenline.llm.personal_data import PiiSanitizer
from screenline.llm.queries import personal_data_spans
from tests.llm import samples
from tests.llm.samples import normalise_rows, table


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn_check(match):
    weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(match))))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(digits(match)) <= 19 and passes_luhn_check(match),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def neighbours(spark):
    """Build a corpus where Quillon always and Marlow usually co-occur with Ann's email; "mail" is common."""
    texts = [f"Mail Quillon of Marlow at ann@host.example, note{n}" for n in range(9)]
    texts += ["Marlow is far", *["Zebedee has bo@host.example"] * 2]
    texts += [f"mail of ann at host example {n}" for n in range(87)]
    return table(spark, enumerate(texts))


def test_spans_match_reference_patterns(spark):
    rng = random.Random(5)
    fragments = [
        *"..--  @@+()_a😀\n",
        "0",
        "1",
        "255",
        "256",
        "007",
        "1.2.",
        "b.c",
        "4111",
        "+44 20",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "a@b.c",
        "10.0.0.1",
        "+1 (555) 010-0199",
        "000000000000",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 30))) for _ in range(500)
    ]
    docs = samples.with_edge_case_rows(
        [*texts, "a@b.c_d@e.f", "é " * 700 + "x@y.z 😀" * 700]
    )
    input_df = samples.with_conflicting_columns(
        table(spark, docs), "spans", "term", "hash", "row"
    )
    result = PiiSanitizer(threshold=2).sanitize(input_df)
    expected = [(doc_id, brute_force(text or "")) for doc_id, text in docs]
    assert normalise_rows(result.select("doc_id", "spans")) == normalise_rows(expected)
    for text, spans, sanitized in result.select("text", "spans", "sanitized").collect():
        redacted_positions = {n for _, start, end in spans for n in range(start, end)}
        remaining_text = text and "".join(
            char for n, char in enumerate(text) if n not in redacted_positions
        )
        assert (sanitized and re.sub(r"\[[A-Z]+]", "", sanitized)) == remaining_text
    samples.assert_columns_preserved(result, "term", "hash", "row")


def test_long_repetitive_texts_do_not_hang_or_overflow_stack(spark):
    texts = [
        "7" * 200_000,
        "7 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    result = (
        PiiSanitizer()
        .sanitize(table(spark, enumerate(texts)))
        .select("doc_id", "spans")
    )
    assert normalise_rows(result) == [
        (0, ()),
        (1, ()),
        (2, ()),
        (3, (("email", 0, 200_003),)),
    ]


def test_large_contact_directory_is_fully_redacted(spark):
    directory = "".join(f"Name{n}: user{n}@host.example\n" for n in range(20_000))
    docs = table(spark, [(1, directory), (2, "a host, for example")])
    texts = dict(PiiSanitizer().redact(docs).collect())
    assert texts == {1: "[REMOVED]: [EMAIL]\n" * 20_000, 2: "a host, for example"}


def test_terms_are_removed_or_generalised_by_disclosure_risk(neighbours):
    revealing_terms = PiiSanitizer(min_support=2).revealing_terms(neighbours)
    assert normalise_rows(revealing_terms) == [
        ("marlow", pytest.approx(math.log(100 / 10) / math.log(100 / 9)), "ma…", 9),
        ("quillon", 1.0, "[REMOVED]", 9),
    ]
    texts = dict(PiiSanitizer().redact(neighbours, revealing_terms).collect())
    assert texts[0] == "Mail [REMOVED] of ma… at [EMAIL], note0"
    assert (texts[9], texts[10], len(texts)) == (
        "ma… is far",
        "Zebedee has [EMAIL]",
        99,
    )


def test_query_flags_revealing_term_in_text_without_email(spark, neighbours, tmp_path):
    neighbours.write.parquet(f"{tmp_path}/documents.parquet")
    spans = dict(personal_data_spans(spark, str(tmp_path))["doc_id", "spans"].collect())
    assert spans[9] == "term:0:6"
    assert [spans[n] for n in range(12, 99)] == [""] * 87


def test_duplicate_texts_do_not_add_support_for_redacting_text_without_email(at_scale):
    texts = ["Zebedee sings", *["Zebedee bo@host.example"] * 9, *["other words"] * 89]
    docs = table(at_scale, enumerate(texts))
    revealing_terms = PiiSanitizer().revealing_terms(docs)
    redacted = dict(PiiSanitizer().redact(docs, revealing_terms).collect())
    assert (redacted[0], redacted[1]) == ("Zebedee sings", "[REMOVED] [EMAIL]")
    strictly_redacted = dict(
        PiiSanitizer(clean_support=1).redact(docs, revealing_terms).collect()
    )
    assert strictly_redacted == redacted | {0: "[REMOVED] sings"}


def test_name_occurring_only_near_one_email_is_redacted_by_default(neighbours):
    row = PiiSanitizer().sanitize(neighbours).filter("doc_id = 10").first()
    assert row.spans == [("term", 0, 7), ("term", 8, 11), ("email", 12, 27)]


def test_name_far_from_email_is_redacted_if_they_cooccur_in_two_distinct_texts(
    at_scale,
):
    body = "and so on " * 30
    messages = [f"Quillon {body}{word} ann@host.example" for word in ("so", "on", "on")]
    messages += [f"Zebedee {body}bo@host.example"] * 2
    docs = table(at_scale, enumerate([*messages, *[f"{body}ann bo host example"] * 40]))
    revealing_terms = PiiSanitizer().revealing_terms(docs)
    assert normalise_rows(revealing_terms) == [("quillon", 1.0, "[REMOVED]", 2)]
    texts = dict(PiiSanitizer().redact(docs, revealing_terms).collect())
    assert (texts[0], texts[3]) == (
        f"[REMOVED] {body}so [EMAIL]",
        f"Zebedee {body}[EMAIL]",
    )


def test_heading_shared_by_two_large_directory_versions_is_flagged(spark):
    body = "and so on " * 30
    entries = "".join(f"Name{n}: user{n}@host.example\n" for n in range(5_000))
    versions = [f"Quillon {word} {body}{entries}" for word in ("first", "second")]
    revealing_terms = PiiSanitizer().revealing_terms(
        table(spark, enumerate([*versions, *[body] * 9]))
    )
    result = revealing_terms.filter("term IN ('quillon', 'first', 'second', 'so')")
    assert normalise_rows(result) == [("quillon", 1.0, "[REMOVED]", 2)]


def test_handles_empty_input(spark):
    assert PiiSanitizer().sanitize(table(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus_without_python_udfs(
    spark, corpus, documents
):
    def summarize(doc_id, text):
        spans = brute_force(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        return doc_id, *counts, sha256(serialized.encode()).hexdigest()

    result = personal_data_spans(spark, corpus)
    expected = [summarize(*row) for row in documents["doc_id", "text"].collect()]
    assert normalise_rows(result.drop("spans")) == normalise_rows(expected)
    assert not re.search(
        "Python|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )
