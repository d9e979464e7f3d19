"""Classify HTML elements by their tags and attributes."""

import re

# HTML tag names, grouped by how the parser handles them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
OPAQUE_TAGS = frozenset(
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
TRANSPARENT_TAGS = frozenset("body head html".split())
CONTROL_TAGS = frozenset("button input label select textarea".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol option p pre"
    " section summary table tbody td tfoot th thead tr ul".split()
)
# The open elements that each start tag implicitly closes. Block elements also close an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Keywords for each page role, matched against tag names and words in IDs, classes and ARIA roles.
ROLE_WORDS = {
    "content": "article articlebody blog body content entry main maincontent post prose story text",
    "header": "banner head header logo masthead top topbar",
    "navigation": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager"
    " pagination skip tabs tags toc toolbar topnav",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary rail secondary side sidebar widget widgets",
    "notice": "alert announcement consent cookie cookies dialog disclaimer gdpr modal notice"
    " notification overlay paywall popup privacy",
    "advert": "ad adbox ads adsbygoogle adslot adv advert advertisement advertising adverts promo"
    " promoted promotion sponsor sponsored",
    "form": "button form label login newsletter search select signin signup subscribe",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond"
    " responses reviews thread",
    "teasers": "more popular recommended related share sharing social teaser teasers trending",
    "hidden": "hidden",
}
ROLE_BITS = {role: 1 << bit for bit, role in enumerate(ROLE_WORDS)}
BOILERPLATE_MASK = sum(ROLE_BITS.values()) - ROLE_BITS["content"]
ROLE_OF_WORD = {
    word: ROLE_BITS[role]
    for role, words in ROLE_WORDS.items()
    for word in words.split()
}

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def attribute_roles(attributes: str) -> int:
    """Return a bitmask of the ``ROLE_BITS`` inferred from a start tag's attributes."""
    roles = 0
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("id", "class", "role", "itemprop", "aria-label"):
            for word in _WORD_PATTERN.findall(value):
                roles |= ROLE_OF_WORD.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            roles |= ROLE_BITS["hidden"]
    return roles
