"""DOM node features for main text extraction."""

import numpy as np

from screenline.llm.arrays import owners
from screenline.llm.pages import markup
from screenline.llm.pages.dom import TEXT, Forest

_TAG_GROUPS = {
    "text": {TEXT},
    "paragraph": {"p", "pre", "blockquote"},
    "title": {"h1"},
    "heading": markup.HEADING_TAGS - {"h1"},
    "item": {"li", "dt", "dd", "td", "th", "tr"},
    "listing": {"ul", "ol", "dl", "table", "tbody", "thead"},
    "article": {"article"},
    "main": {"main"},
    "control": markup.CONTROL_TAGS,
}
_GROUP_OF_TAG = {tag: n for n, tags in enumerate(_TAG_GROUPS.values()) for tag in tags}


class NodeFeatures:
    """Text and structural features for every node in a forest."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.parent = np.array(forest.parents, int)
        self.roles = np.array(forest.roles, int)
        bounds = np.array(forest.bounds)
        self.root = bounds[owners(bounds)]
        self.nodes = np.arange(bounds[-1])
        groups = np.array([_GROUP_OF_TAG.get(tag, -1) for tag in forest.tags])
        self.is_a = {name: groups == n for n, name in enumerate(_TAG_GROUPS)}
        run_stats = [
            (node, len(text.strip()), is_link, text.count(".") + text.count(","))
            for node, _, text, is_link in forest.runs
        ]
        node, chars, is_link, punctuation = np.array(run_stats, int).reshape(-1, 4).T
        node_totals = [
            np.bincount(node, v, len(self.nodes))
            for v in (chars, chars * is_link, punctuation)
        ]
        self.own_chars = node_totals[0]
        self.chars, self.link_chars, self.marks = map(forest.subtree_sums, node_totals)

    def nearest(self, node_mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``node_mask``, falling back to its root."""
        pointer = np.where(node_mask, self.nodes, self.parent)
        while not np.array_equal(next_pointer := pointer[pointer], pointer):
            pointer = next_pointer
        return pointer

    def matrix(self) -> np.ndarray:
        """Build the feature matrix, with shape (n_features, n_nodes)."""
        # Text nodes use their parent element's tag and sibling features alongside their own stats.
        element = np.where(self.is_a["text"], self.parent, self.nodes)
        subtree = self._subtree()
        features = [
            self.is_a["text"],
            *subtree.values(),
            *(flag[element] for name, flag in self.is_a.items() if name != "text"),
            *(feature[element] for feature in self._siblings(subtree["links"])),
            *self._position(),
            *self._surroundings(subtree, self.parent[element]),
            *self._bearings(),
        ]
        return np.array(features, np.float32)

    def _subtree(self) -> dict[str, np.ndarray]:
        count = self.forest.subtree_sums
        subtree_sizes = np.array(self.forest.ends) - self.nodes
        return {
            "length": self.chars,
            "share": self.chars / (self.chars[self.root] + 1),
            "density": self.chars / subtree_sizes,
            "links": self.link_chars / (self.chars + 1),
            "punctuation": self.marks / (self.chars + 1),
            "paragraphs": count(self.is_a["paragraph"]),
            "titles": count(self.is_a["title"]),
            "landmarks": count(self.is_a["article"] | self.is_a["main"]),
            "controls": count(self.is_a["control"]),
        }

    def _siblings(self, link_density: np.ndarray) -> list[np.ndarray]:
        n_nodes = len(self.nodes)
        ends = np.array(self.forest.ends, int)
        has_next = ends < ends[self.parent]
        next_sibling = np.where(has_next, ends, -1)
        prev_sibling = np.full(n_nodes, -1)
        prev_sibling[ends[has_next]] = self.nodes[has_next]
        n_siblings = np.bincount(self.parent, minlength=n_nodes)[self.parent]
        paragraph_chars = np.bincount(
            self.parent, self.chars * self.is_a["paragraph"], n_nodes
        )[self.parent]
        return [
            n_siblings,
            self.chars / (self.chars[self.parent] + 1),
            self.chars[self.parent] / n_siblings,
            paragraph_chars / (self.chars[self.root] + 1),
            *(
                np.append(self.chars, -1)[sibling]
                for sibling in (prev_sibling, next_sibling)
            ),
            *(
                np.append(link_density, -1)[sibling]
                for sibling in (prev_sibling, next_sibling)
            ),
        ]

    def _position(self) -> list[np.ndarray]:
        n_nodes = len(self.nodes)
        depth = (
            self.nodes
            - np.cumsum(np.bincount(self.forest.ends, minlength=n_nodes + 1))[:n_nodes]
        )
        char_offsets = np.cumsum(self.own_chars) - self.own_chars
        title_counts = np.cumsum(self.is_a["title"])
        relative_position = (char_offsets - char_offsets[self.root]) / (
            self.chars[self.root] + 1
        )
        return [depth, relative_position, title_counts - title_counts[self.root]]

    def _surroundings(
        self, subtree: dict[str, np.ndarray], parent: np.ndarray
    ) -> list[np.ndarray]:
        """Compute features of the nearest boilerplate, content, article and title-containing ancestors."""
        is_boilerplate = self.roles & markup.BOILERPLATE_MASK > 0
        is_content = (self.roles > 0) & ~is_boilerplate
        boilerplate = self.nearest(is_boilerplate)
        content = self.nearest(is_content)
        article = self.nearest(self.is_a["article"])
        title_container = self.nearest(subtree["titles"] > 0)
        non_boilerplate_chars = self.own_chars * (boilerplate == self.root)
        non_boilerplate_totals = self.forest.subtree_sums(non_boilerplate_chars)
        ancestors = (parent, boilerplate, content, article, title_container)
        return [
            *(self.roles[boilerplate] & role > 0 for role in markup.ROLE_BITS.values()),
            *(ancestor != self.root for ancestor in ancestors),
            np.sign(content - boilerplate),
            np.sign(article - boilerplate),
            subtree["landmarks"][boilerplate],
            subtree["titles"] * (article != self.root),
            *(
                subtree[name][ancestor]
                for name in ("share", "links", "titles")
                for ancestor in ancestors
            ),
            *(
                non_boilerplate_totals[ancestor]
                / (non_boilerplate_totals[self.root] + 1)
                for ancestor in (self.nodes, parent)
            ),
            *(
                self.forest.subtree_sums(
                    non_boilerplate_chars * (container != self.root)
                )[self.root]
                / (non_boilerplate_totals[self.root] + 1)
                for container in (content, article)
            ),
        ]

    def _bearings(self) -> list[np.ndarray]:
        """Compute each node's position relative to candidate article containers.

        A node's score is the length of the non-link text directly in it or in its child elements.
        The candidates, which need no semantic tags or class names, are the highest-scoring node,
        the first node above 30% of that score, and the parent of the page's last title.
        """
        n_nodes = len(self.nodes)
        ends = np.array(self.forest.ends, int)
        non_link_chars = np.where(self.is_a["text"], self.chars - self.link_chars, 0)
        direct_chars = np.bincount(self.parent, non_link_chars, n_nodes)
        scores = direct_chars + np.bincount(self.parent, direct_chars, n_nodes)
        top_node = self._best(scores)
        relative_scores = scores / (scores[top_node] + 1)
        last_title = self._best(self.nodes * self.is_a["title"])
        features = [
            relative_scores,
            relative_scores[self.parent],
            relative_scores[self.parent[self.parent]],
        ]
        for candidate in (
            top_node,
            self._best(relative_scores > 0.3),
            self.parent[last_title],
        ):
            common_ancestor = self.nearest(
                (self.nodes <= candidate) & (candidate < ends)
            )
            features += [
                (self.nodes >= ends[candidate]).astype(int) - (ends <= candidate),
                (self.chars[candidate] + 1) / (self.chars[common_ancestor] + 1),
                relative_scores[candidate],
            ]
        return features

    def _best(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of ``values`` within each node's page, taking the first node on ties."""
        return np.lexsort((-values.astype(float), self.root))[self.root]
