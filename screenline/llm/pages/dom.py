"""Parse a batch of HTML pages into flat arrays of block elements and text runs."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from html import unescape
from itertools import groupby

import numpy as np

from screenline.llm.pages import markup

TEXT = "#text"

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?",
    re.DOTALL,
)
_OPAQUE_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in markup.OPAQUE_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Forest:
    """Simplified DOM trees in document order: the subtree of node n is ``range(n, ends[n])``.

    ``bounds`` holds the index of each page's root, which is its own parent. Inline elements
    become nodes only if they have a boilerplate role. Malformed HTML is repaired, never rejected.
    """

    def __init__(self, pages: Iterable[str | None]) -> None:
        self.tags: list[str] = []
        self.parents: list[int] = []
        self.roles: list[int] = []
        self.ends: list[int] = []
        # One (node index, block ID, text, is_link) tuple per text run.
        self.runs: list[tuple[int, int, str, bool]] = []
        self.bounds = [0]
        self._block = 0
        for html in pages:
            self._parse(html or "")
            self.bounds.append(len(self.tags))

    def blocks(self, node_mask: Sequence[bool]) -> Iterator[tuple[list[int], str]]:
        """Yield the nodes and whitespace-normalized text of the selected runs in each block."""
        for _, block in groupby(
            (run for run in self.runs if node_mask[run[0]]), lambda run: run[1]
        ):
            nodes, _, fragments, _ = zip(*block)
            if text := " ".join("".join(fragments).split()):
                yield list(nodes), text

    def texts(self, node_mask: Sequence[bool]) -> list[str]:
        """Return the text of the selected nodes for each page, one block per line."""
        lines: list[list[str]] = [[] for _ in self.bounds[1:]]
        page_idx = 0
        for nodes, text in self.blocks(node_mask):
            while self.bounds[page_idx + 1] <= nodes[0]:
                page_idx += 1
            lines[page_idx].append(text)
        return ["\n".join(page_lines) for page_lines in lines]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def _parse(self, html: str) -> None:
        # Open elements as (tag, node). An element without a node uses its nearest ancestor's.
        self._stack = [("", self._add("", len(self.tags), 0))]
        self._open: Counter[str] = Counter()
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._text(html[pos : match.start()])
            (closing, tag, attributes), pos = match.groups(), match.end()
            if tag is None or (tag := tag.lower()) in markup.TRANSPARENT_TAGS:
                continue
            self._block += tag in markup.BLOCK_TAGS
            if closing:
                self._close(tag)
            elif tag not in markup.OPAQUE_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _OPAQUE_END_PATTERNS[tag].search(html, pos).end()
        if pos < len(html):
            self._text(html[pos:])
        while self._stack:
            self._pop()
        self._block += 1

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in markup.BLOCK_TAGS
        if is_block and tag != "br":
            self._close("p")
            while (
                innermost := self.tags[self._stack[-1][1]]
            ) in markup.IMPLIED_END_TAGS.get(tag, ()):
                self._close(innermost)
        node = self._stack[-1][1]
        roles = markup.ROLE_OF_WORD.get(tag, 0) | markup.attribute_roles(attributes)
        if tag in markup.VOID_TAGS:
            if tag in markup.CONTROL_TAGS:
                self._add(tag, node, roles)
            return
        if is_block or roles & markup.BOILERPLATE_MASK:
            node = self._add(tag, node, roles)
        elif tag == "a" and self._stack[-1][0] == "a":
            self._pop()
        self._stack.append((tag, node))
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, node = self._stack.pop()
        self._open[tag] -= 1
        self.ends[node] = len(self.tags)
        return tag

    def _text(self, text: str) -> None:
        parent = self._stack[-1][1]
        node, prev_block = self.runs[-1][:2] if self.runs else (0, None)
        if prev_block != self._block and text.isspace():
            return
        if prev_block != self._block or (
            self.parents[node] != parent and not text.isspace()
        ):
            node = self._add(TEXT, parent, 0)
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        self.runs.append((node, self._block, text, self._open["a"] > 0))

    def _add(self, tag: str, parent: int, roles: int) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.roles.append(roles)
        self.ends.append(len(self.tags))
        return len(self.tags) - 1
