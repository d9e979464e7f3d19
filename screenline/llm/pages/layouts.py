"""Generate synthetic training pages with known main text.

Crawled pages are unlabelled, and those with good semantic markup rarely cover the hard cases.
These layouts combine common page components, marked with semantic tags, class names or neither.
No feature depends on the wording, so the pages use placeholder text.
"""

from random import Random

from screenline.llm.pages.markup import ROLE_WORDS

_SEMANTIC_TAGS = {
    "content": "article",
    "header": "header",
    "navigation": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


class Layout:
    """A synthetic page whose ``html`` and ``main_text`` are deterministic for a given seed."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._uses_tags = self._chance(0.5)
        self._naming = self._random.choice([0, 0.6, 0.9, 1, 1])
        self._lines: list[str] = []
        self.html = self._page()
        self.main_text = "\n".join(self._lines)

    def _page(self) -> str:
        if self._chance(0.08):
            return self._wrapped(self._article())
        content = (
            self._some(self._advert, 0.3)
            + self._some(self._menu, 0.2)
            + self._article()
        )
        content += self._shuffled(
            0.4, self._comments, self._teasers, self._form, self._advert
        )
        if self._chance(0.5):
            content = (
                f"<main>{content}</main>"
                if self._uses_tags
                else self._part("content", content)
            )
        middle = (
            self._some(self._sidebar, 0.25) + content + self._some(self._sidebar, 0.45)
        )
        top = self._some(self._notice, 0.35) + self._some(self._header, 0.7)
        top += self._some(self._menu, 0.6) + self._some(self._notice, 0.15)
        bottom = self._some(self._footer, 0.9) + self._some(self._notice, 0.25)
        return self._wrapped(top + self._wrapped(middle) + bottom)

    def _wrapped(self, inner: str) -> str:
        """Wrap ``inner`` in up to two divs, whose class names may misleadingly suggest boilerplate."""
        for _ in range(self._random.choice([0, 0, 1, 2])):
            class_name = self._random.choice(
                [""] * 5 + ["page", "has-sidebar", "form", "content"]
            )
            inner = f'<div class="{class_name}">{inner}</div>'
        return inner

    def _article(self) -> str:
        heading_tag = self._random.choice(["h1", "h1", "h1", "h2", ""])
        title = self._main(heading_tag, 2, 14) if heading_tag else ""
        if title and self._chance(0.4):
            title = (
                f"<header>{title}</header>"
                if self._uses_tags
                else self._part("header", title)
            )
        tag = self._random.choice(["p", "p", "p", "p", "div", "br"])
        max_words = self._random.choice([15, 40, 100, 250])
        blocks = [self._main(tag, 5, max_words)]
        for _ in range(self._random.choice([0, 1, 2, 3, 5, 8, 14, 25])):
            blocks += [self._some(self._insert, 0.2), self._some(self._intruder, 0.08)]
            blocks.append(self._main(tag, 1, max_words))
        body = "".join(blocks)
        if self._chance(0.2):
            sections = ("".join(blocks[i : i + 9]) for i in range(0, len(blocks), 9))
            body = "".join(f"<section>{section}</section>" for section in sections)
        elif self._chance(0.3):
            body = f'<div class="{self._name("content")}">{body}</div>'
        tail = self._some(self._insert, 0.15) + self._some(self._intruder, 0.35)
        return self._part(
            "content", self._some(self._intruder, 0.1) + title + body + tail
        )

    def _insert(self) -> str:
        """Generate non-paragraph main text, such as a heading, list or table."""
        template, tag, max_count, max_words = self._random.choice(
            [
                ("{}", "h2", 1, 10),
                ("{}", "h3", 1, 10),
                ("{}", "pre", 1, 40),
                ("<blockquote>{}</blockquote>", "p", 2, 60),
                ("<figure><img>{}</figure>", "figcaption", 1, 15),
                ("<ul>{}</ul>", "li", 5, 30),
                ("<table><tr>{}</tr></table>", "td", 4, 12),
            ]
        )
        return template.format(
            self._repeat(lambda: self._main(tag, 1, max_words), 1, max_count)
        )

    def _intruder(self) -> str:
        """Generate in-article boilerplate, identifiable only by its class name or links."""
        if self._chance(0.2):
            return self._part("teasers", self._links(14))
        role = self._random.choice(sorted(ROLE_WORDS.keys() - {"content", "header"}))
        class_name = self._random.choice(ROLE_WORDS[role].split())
        inner = (
            self._repeat(self._comment, 1, 4) if role == "comments" else self._blurb(60)
        )
        tag = "span" if "<" not in inner and self._chance(0.2) else "div"
        return f'<hr><{tag} class="{class_name}">{inner}</{tag}><hr>'

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._filler("m", min_words, max_words)
        self._lines.append(text)
        words = text.split(" ")
        if len(words) > 3 and self._chance(0.25):
            n_link_words = self._random.randint(1, min(len(words) // 2, 8))
            text = f"<a>{' '.join(words[:n_link_words])}</a> {' '.join(words[n_link_words:])}"
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _header(self) -> str:
        tag = self._random.choice(["h1", "h2", "div", "a"])
        site_name = f"<{tag}>{self._filler('x', 1, 5)}</{tag}>"
        return self._part(
            "header", site_name + self._shuffled(0.45, self._blurb, self._menu)
        )

    def _menu(self) -> str:
        return self._part("navigation", self._links(3))

    def _teasers(self) -> str:
        inner = (
            self._repeat(self._teaser, 1, 3) if self._chance(0.3) else self._links(14)
        )
        return self._part("teasers", self._some(self._caption, 0.6) + inner)

    def _teaser(self) -> str:
        tag = self._random.choice(["article", "div"])
        return f"<{tag}><h2><a>{self._filler('x', 2, 10)}</a></h2>{self._blurb(30)}</{tag}>"

    def _sidebar(self) -> str:
        inner = self._shuffled(
            0.4, self._teaser, self._teasers, self._advert, self._form
        )
        return self._part(
            "sidebar", self._some(self._caption, 0.5) + self._blurb(90) + inner
        )

    def _footer(self) -> str:
        return self._part("footer", self._blurb(50) + self._some(self._menu, 0.4))

    def _notice(self) -> str:
        return self._part("notice", self._blurb(50) + self._some(self._button, 0.6))

    def _advert(self) -> str:
        return self._part(
            "advert", self._blurb(40) if self._chance(0.7) else self._links(10)
        )

    def _form(self) -> str:
        field = f"<label>{self._filler('x', 1, 4)}</label><input>"
        return self._part("form", self._some(self._blurb, 0.5) + field + self._button())

    def _comments(self) -> str:
        thread = self._some(self._caption, 0.7) + self._repeat(self._comment, 1, 7)
        return self._part("comments", thread + self._some(self._form, 0.3))

    def _comment(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._uses_tags else "div"]
        )
        author = self._random.choice(["<a>{}</a>", "<b>{}</b>", ""]).format(
            self._filler("x", 1, 3)
        )
        body_template = (
            f'<div class="{self._name("content")}">{{}}</div>'
            if self._chance(0.3)
            else "{}"
        )
        inner = author + body_template.format(self._blurb(150))
        return f'<{tag} class="{self._name("comments")}">{inner}</{tag}>'

    def _links(self, max_words: int) -> str:
        styles = [("<ul>{}</ul>", "<li><a>{}</a></li>"), ("{}", "<a>{}</a> | ")]
        list_template, item_template = self._random.choice(styles)
        return list_template.format(
            self._repeat(
                lambda: item_template.format(self._filler("x", 1, max_words)), 1, 6
            )
        )

    def _caption(self) -> str:
        return f"<h3>{self._filler('x', 1, 4)}</h3>"

    def _button(self) -> str:
        return f"<button>{self._filler('x', 1, 2)}</button>"

    def _blurb(self, max_words: int = 15) -> str:
        if self._chance(0.4):
            return self._filler("x", 2, max_words)
        return self._repeat(lambda: f"<p>{self._filler('x', 2, max_words)}</p>", 1, 2)

    def _part(self, role: str, inner: str) -> str:
        if self._uses_tags and role in _SEMANTIC_TAGS and self._chance(0.85):
            return f"<{_SEMANTIC_TAGS[role]}>{inner}</{_SEMANTIC_TAGS[role]}>"
        return f'<div class="{self._name(role)}">{inner}</div>'

    def _name(self, role: str) -> str:
        return (
            self._random.choice(ROLE_WORDS[role].split())
            if self._chance(self._naming)
            else ""
        )

    def _filler(self, letter: str, min_words: int, max_words: int) -> str:
        n_words = round(self._random.triangular(min_words, max_words, min_words))
        words = [letter * length for length in range(2, 10)] * 2 + [
            f"{letter * 5}.",
            f"{letter * 4},",
        ]
        return " ".join(self._random.choices(words, k=n_words)) + "." * self._chance(
            0.6
        )

    def _shuffled(self, probability: float, *builders) -> str:
        return "".join(
            self._some(builder, probability)
            for builder in self._random.sample(builders, len(builders))
        )

    def _repeat(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, builder, probability: float) -> str:
        return builder() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
