"""Apply a chat template to conversations for training, and parse the formatted output.

Each turn is rendered as ``<|turn|>role<|body|>content<|end|>`` followed by a newline.
"""

import os
import re
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from screenline.llm.chat_parts import (
    PartFlattener,
    MediaTokenCosts,
    Text,
    escape,
    part_from,
    unescape,
)

TURN = "<|turn|>"
BODY = "<|body|>"
END = "<|end|>\n"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_RUN_PATTERN = re.compile(r"(\S{10000}|\s{10000})")
_FORMATTED_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN, BODY, END))), re.DOTALL
)
_ROWS_PER_BATCH = 64
_CONTENT_SCHEMA = (
    "segment long, piece int, text string, loss_spans array<struct<start: long, end: long>>,"
    " n_tokens long"
)
_ATTACHMENT_SCHEMA = "struct<kind: string, uri: string, start: long, n_tokens: long>"
_SUMMARY_SCHEMA = (
    "summary struct<n_turns: long, turns_sha256: binary, loss_chars: long, loss_sha256: binary,"
    " formatted_chars: long, n_tokens: long>"
)


@dataclass(frozen=True)
class ChatFormatter:
    """Renders conversations with the chat template.

    ``vocabulary`` is the path to a tiktoken rank file on the driver, by default the multilingual
    one in ``TOKENIZER_DIR``. The loss mask covers the text of ``loss_roles`` turns, plus their
    end-of-turn markers if ``loss_on_end`` is set.
    """

    vocabulary: str | None = None
    costs: MediaTokenCosts = MediaTokenCosts()
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False
    segment_turns: int = 256
    piece_chars: int = 2**20

    def format(self, turns_df: DataFrame) -> DataFrame:
        """Format ``(conv_id, turn, role, text)`` rows, with an optional ``parts`` column.

        ``parts`` is an array of structs rendered after the row's text. Each has a ``type`` (text,
        image, audio or document) and whichever of ``text``, ``uri``, ``width``, ``height``,
        ``seconds`` and ``pages`` apply. Other columns are ignored.

        Each conversation produces one row unless it is very long. Turn numbers are bucketed by
        ``segment_turns`` into a ``segment``, within which a new ``piece`` starts at the first turn
        past ``piece_chars``, so no task has to hold a whole conversation. In addition to
        ``conv_id``, ``segment`` and ``piece``, each output row has:

        - ``n_turns`` and the formatted ``text``;
        - ``loss_spans``: ``(start, end)`` code point offsets into the text;
        - ``attachments``: the ``kind``, ``uri``, ``start`` and ``n_tokens`` of each placeholder;
        - ``n_tokens``: the token count, with one token per marker and placeholders expanded;
        - ``is_whole``: whether the row is in segment 0 and is its conversation's only row.

        A null role or text is treated as empty, and null parts are skipped. Null turn numbers sort
        last, ties are broken by role and text, and duplicate rows are kept as separate turns. Rows
        with a null ``conv_id`` form one conversation.
        """
        path = self.vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ranks = Path(path).read_bytes()
        segment = F.floor(F.col("turn") / self.segment_turns).alias("segment")
        content_cols = [
            "turn",
            "role",
            "text",
            *(["parts"] if _has_parts(turns_df) else []),
        ]
        segmented_df = turns_df.select("conv_id", segment, *content_cols)
        # A sentinel row with a null turn in segment 0 flags conversations that have other segments.
        sentinels_df = segmented_df.where("segment IS DISTINCT FROM 0").selectExpr(
            "conv_id", "0L AS segment"
        )
        segmented_df = segmented_df.unionByName(
            sentinels_df.distinct(), allowMissingColumns=True
        )

        def format_partition(rows: Iterable[dict]) -> Iterator[dict]:
            count_tokens = _load_token_counter(ranks)
            for (conv_id, segment), group in groupby(
                rows, itemgetter("conv_id", "segment")
            ):
                for index, piece in enumerate(
                    self._pieces(segment, group, count_tokens)
                ):
                    yield {
                        "conv_id": conv_id,
                        "segment": segment,
                        "piece": index,
                    } | piece.row()

        return _map_partitions(
            _partition_and_sort(segmented_df, "conv_id", "segment"),
            format_partition,
            f"{_CONTENT_SCHEMA}, n_turns long, attachments array<{_ATTACHMENT_SCHEMA}>, is_whole boolean",
        )

    def _pieces(
        self, segment: int | None, rows: Iterable[dict], count_tokens: Callable
    ) -> Iterator["_Piece"]:
        piece, is_whole = _Piece(), segment == 0
        for row in rows:
            if segment == 0 and row["turn"] is None:
                is_whole = False
                continue
            if piece.length >= self.piece_chars:
                yield piece
                piece, is_whole = _Piece(), False
            role = escape(row["role"] or "")
            flattener = PartFlattener(self.costs)
            for part in (
                Text(row["text"]),
                *map(part_from, filter(None, row.get("parts") or ())),
            ):
                part.accept(flattener)
            in_loss_mask = row["role"] in self.loss_roles
            piece.write(TURN + role + BODY, 2 + count_tokens(role))
            for text, attachment in flattener.pieces:
                if attachment:
                    piece.attachments.append(attachment | {"start": piece.length})
                    piece.write(text, attachment["n_tokens"])
                else:
                    piece.write(text, count_tokens(text), in_loss_mask)
            piece.write(END, 1, in_loss_mask and self.loss_on_end)
            piece.n_turns += 1
        if piece.n_turns:
            piece.is_whole = is_whole
            yield piece


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse formatted text into ``(role, content)`` pairs, leaving placeholders unchanged."""
    return [
        (unescape(role), unescape(content))
        for role, content in _FORMATTED_TURN_PATTERN.findall(text)
    ]


def summarize_formatted(formatted_df: DataFrame) -> DataFrame:
    """Summarize formatted training rows as counts and digests per conversation.

    ``turns_sha256`` hashes each turn's role and content, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask.

    Single-row conversations are summarized map-side, so their text is not shuffled. Digests are
    order-dependent, so the rows of a longer conversation are streamed through a single task without
    all being held in memory.
    """

    def summarize_single_row(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            yield (
                _summarize_conversation(row["conv_id"], [row])
                if row["is_whole"]
                else row
            )

    def summarize_remaining(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, summary), group in groupby(
            rows, itemgetter("conv_id", "summary")
        ):
            yield from group if summary else [_summarize_conversation(conv_id, group)]

    content_df = formatted_df.select(
        "conv_id", *StructType.fromDDL(_CONTENT_SCHEMA).names, "is_whole"
    )
    partial_df = _map_partitions(
        content_df, summarize_single_row, f"{_CONTENT_SCHEMA}, {_SUMMARY_SCHEMA}"
    )
    summaries_df = _map_partitions(
        _partition_and_sort(partial_df, "conv_id"), summarize_remaining, _SUMMARY_SCHEMA
    )
    hex_digests = {
        name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")
    }
    return summaries_df.select("conv_id", "summary.*").withColumns(hex_digests)


def _summarize_conversation(conv_id: object, pieces: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for piece in pieces:
        for role, content in parse_turns(piece["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(piece["text"])
        counts["n_tokens"] += piece["n_tokens"]
    digests = {"turns_sha256": turns_hash.digest(), "loss_sha256": loss_hash.digest()}
    return {"conv_id": conv_id, "summary": counts | digests}


@dataclass
class _Piece:
    """Mutable builder for one output row."""

    strings: list[str] = field(default_factory=list)
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0
    n_turns: int = 0
    n_tokens: int = 0
    is_whole: bool = False

    def write(self, text: str, n_tokens: int, in_loss_mask: bool = False) -> None:
        if in_loss_mask:
            self.loss_spans.append(
                {"start": self.length, "end": self.length + len(text)}
            )
        self.strings.append(text)
        self.length += len(text)
        self.n_tokens += n_tokens

    def row(self) -> dict:
        return vars(self) | {"text": "".join(self.strings)}


def _has_parts(turns_df: DataFrame) -> bool:
    return dict(turns_df.dtypes).get("parts", "").startswith("array<struct<")


def _load_token_counter(rank_file: bytes) -> Callable[[str], int]:
    entries = map(bytes.split, rank_file.splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "chat", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        # Split very long unbroken runs to avoid quadratic time or a tokenizer stack overflow.
        return sum(
            len(encoding.encode_ordinary(part)) for part in _MAX_RUN_PATTERN.split(text)
        )

    return count_tokens


def _partition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and sort each partition by all columns, with nulls last."""
    return df.repartition(*keys).sortWithinPartitions(
        *map(F.asc_nulls_last, df.columns)
    )


def _map_partitions(df: DataFrame, func: Callable, output_ddl: str) -> DataFrame:
    """Stream each partition through ``func``, which yields ``conv_id`` and ``output_ddl`` fields."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        for batch_rows in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)
