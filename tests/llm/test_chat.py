"""Round-trip tests for chat formatting. All turns and attachments are synthetic."""

from base64 import b64encode
from dataclasses import replace
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screenline.llm.chat import ChatFormatter, parse_turns, summarize_formatted
from screenline.llm.chat_parts import escape, unescape
from tests.llm import samples
from tests.llm.samples import normalise_rows, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = """parts array<struct<type: string, text: string, uri: string, width: int, height: int,
    seconds: double, pages: int>>"""
CONTROL_TOKENS = [
    "<|end|>",
    "<|turn|>",
    "<|image|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
]


@pytest.fixture
def formatter(tmp_path):
    """Create a formatter with a single-byte vocabulary so token counts are easy to verify."""
    path = tmp_path / "bytes.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (b64encode(bytes([n])), n) for n in range(256))
    )
    return ChatFormatter(str(path))


def digest(text):
    return sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([*CONTROL_TOKENS, *"\\<|[>s\né"])).map("".join))
def test_escape_is_reversible_and_leaves_no_control_tokens(text):
    assert unescape(escape(text)) == text
    assert not any(token in escape(text) for token in CONTROL_TOKENS)


def test_edge_case_and_long_conversations_round_trip(spark, formatter):
    roles = ("user", "assistant")
    conversations = {
        1: [
            (0, "user", "".join(CONTROL_TOKENS)),
            (1, "assistant", "\\<|end|>\n<"),
            (2, "<|body|>", "x"),
        ],
        2: [(n, "assistant", text) for n, text in enumerate(samples.EDGE_CASE_TEXTS)],
        3: [(n - 5, roles[n % 2], f"turn {n} " * 9) for n in range(900)],
        None: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, None, "b"),
            (None, "user", "c"),
        ],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    input_df = samples.with_conflicting_columns(
        table(spark, reversed(rows), TURNS_SCHEMA), "segment", "parts", "piece"
    )
    formatted = replace(formatter, segment_turns=100, piece_chars=5000).format(input_df)
    assert formatted.filter("conv_id = 3").agg({"n_turns": "max"}).first()[0] < 100

    def summarize(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        return (
            conv_id,
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )

    result = summarize_formatted(formatted).drop("formatted_chars", "n_tokens")
    assert normalise_rows(result) == normalise_rows(
        summarize(*item) for item in conversations.items()
    )


def test_is_whole_is_true_only_for_unsplit_conversations(spark, formatter):
    turn_numbers = {
        1: [0, 9],
        2: [0, 10],
        3: [-1, 0],
        4: [0, None],
        5: [10, 20],
        None: [3],
    }
    rows = [
        (conv_id, turn, "user", "Hi")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    rows += [(6, turn, "user", "long " * 50) for turn in (0, 1)]
    splitting_formatter = replace(formatter, segment_turns=10, piece_chars=200)
    formatted = splitting_formatter.format(table(spark, rows, TURNS_SCHEMA)).select(
        "conv_id", "n_turns", "is_whole"
    )
    split_rows = [(conv_id, 1, False) for conv_id in (2, 3, 4, 5, 6)] * 2
    assert normalise_rows(formatted) == normalise_rows(
        [(1, 2, True), (None, 1, True), *split_rows]
    )


def test_parts_become_ordered_placeholders_with_token_counts(spark, formatter):
    parts = [
        {"type": "text", "text": "|image|>"},
        {"type": "image", "uri": "a.png", "width": 449, "height": 448},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        {"type": "text", "text": "é"},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "hologram", "uri": "d.bin"},
    ]
    turns = table(
        spark, [(1, 0, "assistant", "<", parts)], f"{TURNS_SCHEMA}, {PARTS_SCHEMA}"
    )
    row = formatter.format(turns).first()
    content = "<\\|image|><|image|><|audio|>é<|document|><|document|>"
    assert row.text == f"<|turn|>assistant<|body|>{content}<|end|>\n"
    assert [(part.uri, part.n_tokens) for part in row.attachments] == [
        ("a.png", 512),
        ("b.wav", 75),
        ("c.pdf", 1536),
        ("d.bin", 512),
    ]
    assert all(
        row.text.startswith(f"<|{part.kind}|>", part.start) for part in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "<\\|image|>",
        "é",
    ]
    assert (
        row.n_tokens
        == 3 + len("assistant<\\|image|>é".encode()) + 512 + 75 + 1536 + 512
    )


def test_loss_on_end_includes_end_of_turn_token(spark, formatter):
    turns = table(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")], TURNS_SCHEMA
    )
    row = replace(formatter, loss_on_end=True).format(turns).first()
    assert (
        "".join(row.text[start:end] for start, end in row.loss_spans)
        == "Hello<|end|>\n"
    )
    assert parse_turns(row.text) == [("user", "Hi"), ("assistant", "Hello")]


def test_handles_empty_input(spark, formatter):
    assert (
        summarize_formatted(formatter.format(table(spark, [], TURNS_SCHEMA))).collect()
        == []
    )
