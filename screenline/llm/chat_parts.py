"""Typed content parts of a chat turn, and a visitor that flattens them into text."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Protocol

# This template's special tokens all start with "<|". The others come from common chat tokenizers.
_NEEDS_ESCAPE_PATTERN = re.compile(r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])")
_ESCAPED_CHAR_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Escape special tokens by inserting a backslash, and double any existing backslashes."""
    return _NEEDS_ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED_CHAR_PATTERN.sub(r"\1", text)


class PartVisitor(Protocol):
    """Visitor interface with one method per part type."""

    def visit_text(self, part: "Text") -> None: ...
    def visit_image(self, part: "Image") -> None: ...
    def visit_audio(self, part: "Audio") -> None: ...
    def visit_document(self, part: "Document") -> None: ...


@dataclass(frozen=True)
class Text:
    """A plain text part."""

    text: str | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment, with its dimensions in pixels."""

    uri: str | None = None
    width: int | None = None
    height: int | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment, with its duration in seconds."""

    uri: str | None = None
    seconds: float | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment that the model encodes page by page."""

    uri: str | None = None
    pages: int | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def part_from(record: Mapping) -> Part:
    """Build a part from a struct. An unknown ``type`` with a ``uri`` is treated as a document."""
    part_cls = _PART_TYPES.get(
        record.get("type"), Document if record.get("uri") else Text
    )
    return part_cls(*(record.get(part_field.name) for part_field in fields(part_cls)))


@dataclass(frozen=True)
class MediaTokenCosts:
    """Token costs of encoding each attachment type.

    A missing or invalid size counts as one tile, second or page.
    """

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512


@dataclass
class PartFlattener:
    """Flattens a turn's parts into ``pieces``: escaped text and one placeholder per attachment.

    Each piece comes with its attachment's ``kind``, ``uri`` and ``n_tokens``, or ``None`` for text.
    """

    costs: MediaTokenCosts
    _pieces: list[tuple[str, dict | None]] = field(default_factory=list)
    _unwritten: list[str] = field(default_factory=list)

    @property
    def pieces(self) -> list[tuple[str, dict | None]]:
        """Flush any buffered text and return all pieces in visit order."""
        self._write_text()
        return self._pieces

    def visit_text(self, part: Text) -> None:
        self._unwritten.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        tiles_x, tiles_y = (
            _units(dim, self.costs.tile_pixels) for dim in (part.width, part.height)
        )
        self._attach("image", part.uri, tiles_x * tiles_y * self.costs.tokens_per_tile)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio", part.uri, _units(part.seconds) * self.costs.tokens_per_second
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, _units(part.pages) * self.costs.tokens_per_page
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self.pieces.append(
            (f"<|{kind}|>", {"kind": kind, "uri": uri, "n_tokens": n_tokens})
        )

    def _write_text(self) -> None:
        """Flush buffered text, escaping it as a whole because a special token may span parts."""
        if text := "".join(self._unwritten):
            self._pieces.append((escape(text), None))
        self._unwritten.clear()


def _units(size: float | None, unit_size: int = 1) -> int:
    return math.ceil(size / unit_size) if size is not None and 0 < size < 2**31 else 1
