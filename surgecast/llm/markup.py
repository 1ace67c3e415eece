"""Tokenize HTML, including malformed HTML, into a sequence of tags and text runs.

Each token is assigned a zone inferred from the markup: a boilerplate type such as ``menu`` or
``advert``; ``article`` or ``outside`` on pages that mark up their article; and ``page`` on pages
that do not.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import chain, groupby
from operator import attrgetter

# Inline elements, elements that structure an article, and void elements (which have no content).
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Boilerplate zone -> (tag names, keywords that identify it in a class, id or role attribute).
_BOILERPLATE_ZONES = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar",
    ),
    "header": ("header", "header masthead banner topbar"),
    "footer": ("footer", "footer contentinfo copyright"),
    "sidebar": ("aside", "sidebar aside complementary widget related share social"),
    "notice": (
        "dialog noscript",
        "cookie cookies consent notice modal popup alert newsletter",
    ),
    "advert": ("iframe object", "ad ads advert advertisement sponsor sponsored promo"),
    "form": ("form button select label", "search login signup subscribe"),
    "comment": ("", "comment comments reply replies discussion"),
    "hidden": ("svg template canvas audio video", "hidden"),
}
_ZONE_BY_ELEMENT = {
    name: zone
    for zone, (names, _) in _BOILERPLATE_ZONES.items()
    for name in names.split()
}
_ZONE_BY_KEYWORD = {
    word: zone
    for zone, (_, words) in _BOILERPLATE_ZONES.items()
    for word in words.split()
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LAYOUT_STATE = re.compile(r"\b(?:has|with|no|tag|category|overflow)[-_]\S*")
_ARTICLE_HEADER = re.compile(r"\b(?:article|entry|post|story)[-_]{1,2}header\b")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MENU_TERMINATOR_TAGS = frozenset("article h1 h2 main".split())
_MIN_MENU_LINKS = 3
_MIN_ARTICLE_SHARE = 0.1


@dataclass(slots=True)
class Token:
    """A tag with its ``name``, or a run of ``text`` with its word count.

    For text inside a link, ``link`` is the token index of the link's start tag.
    """

    zone: str | None
    name: str = ""
    text: str = ""
    n_words: int = 0
    link: int | None = None

    @property
    def flows(self) -> bool:
        """Whether the token is inline content (text or an inline tag), not a block boundary."""
        return not self.name or self.name in INLINE_TAGS


@dataclass(slots=True)
class _Element:
    name: str
    zone: str | None
    start: int
    in_main: bool
    stop: int | None = None
    holds_heading: bool = False
    holds_main: bool = False


def tokenize_html(html: str) -> list[Token]:
    """Return a page's tags and text runs, excluding comments, scripts, styles and the title."""
    tokens, elements = _scan(html)
    covered_until = 0
    for element in elements:
        if element.start >= covered_until and _is_boilerplate(element):
            for token in tokens[element.start + 1 : element.stop]:
                token.zone = element.zone
            covered_until = element.stop
    _mark_implicit_menus(tokens)

    article = _article_span(tokens, elements)
    for i, token in enumerate(tokens):
        if token.zone is None:
            token.zone = (
                "page" if article is None else "article" if i in article else "outside"
            )
    return tokens


def _scan(html: str) -> tuple[list[Token], list[_Element]]:
    """Parse HTML into tokens and elements.

    An end tag closes the nearest open element with the same name and all its open descendants.
    """
    tokens = []
    elements = []
    stack = []
    open_counts = Counter()
    pos = 0
    link_start = None

    def add_text(raw: str) -> None:
        if raw:
            text = _unescape_html(raw)
            tokens.append(Token(None, text=text, n_words=len(text.split())))

    def close_element() -> str:
        element = stack.pop()
        element.stop = len(tokens)
        open_counts[element.name] -= 1
        if stack:
            stack[-1].holds_heading |= element.holds_heading or element.name == "h1"
            stack[-1].holds_main |= element.holds_main or element.name == "main"
        return element.name

    for match in _MARKUP.finditer(html):
        add_text(html[pos : match.start()])
        pos = match.end()
        if not match["name"]:
            continue
        name = match["name"].lower()
        attributes = match["attributes"]
        if name == "a":
            if match["closes"] and link_start is not None:
                for token in tokens[link_start + 1 :]:
                    token.link = link_start
            link_start = None if match["closes"] else len(tokens)
        if match["closes"]:
            while open_counts[name] and close_element() != name:
                pass
        elif name not in _VOID_TAGS and not (
            attributes.endswith("/") and name not in INLINE_TAGS
        ):
            parent_tag = stack[-1].name if stack else None
            if (
                parent_tag == "p"
                and name not in INLINE_TAGS
                or parent_tag == name == "li"
            ):
                close_element()
            zone = _classify_zone(name, attributes.lower(), open_counts["article"])
            stack.append(_Element(name, zone, len(tokens), open_counts["main"] > 0))
            elements.append(stack[-1])
            open_counts[name] += 1
        tokens.append(Token(None, name))
    add_text(html[pos:])
    while stack:
        close_element()
    return tokens, elements


def _unescape_html(raw: str) -> str:
    """Decode character references, replacing overlong decimal references with U+FFFD."""
    return unescape(re.sub(r"&#[0-9]{32,};?", "\ufffd", raw)) if "&" in raw else raw


def _classify_zone(name: str, attributes: str, article_depth: int) -> str | None:
    if name in ("html", "body", "main"):
        return None
    if name == "article" and article_depth:
        return "comment"
    zone = _ZONE_BY_ELEMENT.get(name)
    for key, value in _ATTRIBUTE.findall(attributes):
        if (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        ):
            return "hidden"
        # Skip heading ids: they are anchors generated from the heading text, e.g. "related-work".
        if not zone and (
            key in ("class", "role") or key == "id" and name not in _HEADING_TAGS
        ):
            words = re.findall("[a-z]+", _LAYOUT_STATE.sub("", value))
            zone = next(
                (_ZONE_BY_KEYWORD[word] for word in words if word in _ZONE_BY_KEYWORD),
                None,
            )
    return (
        None
        if zone == "header" and (article_depth or _ARTICLE_HEADER.search(attributes))
        else zone
    )


def _is_boilerplate(element: _Element) -> bool:
    """Return whether the element has a boilerplate zone and does not wrap the main content.

    Some pages wrap everything in a form or a ``sidebar-layout``. These wrappers are detected by
    the ``h1`` or ``main`` element they contain.
    """
    is_site_header = element.zone == "header" and not element.in_main
    wraps_content = element.holds_main or element.holds_heading and not is_site_header
    return element.zone is not None and not wraps_content


def _mark_implicit_menus(tokens: list[Token]) -> None:
    """Mark runs of several links in link-only blocks as menus, even without menu markup."""

    def has_only_links(block: list[Token]) -> bool:
        return not any(
            t.zone
            or t.name in _MENU_TERMINATOR_TAGS
            or t.link is None
            and any(map(str.isalnum, t.text))
            for t in block
        )

    blocks = (list(block) for _, block in groupby(tokens, attrgetter("flows")))
    for is_link_only, group in groupby(blocks, has_only_links):
        runs = (
            [token for token in chain.from_iterable(group) if token.n_words]
            if is_link_only
            else []
        )
        if len({token.link for token in runs} - {None}) >= _MIN_MENU_LINKS:
            for token in runs:
                token.zone = "menu"


def _article_span(tokens: list[Token], elements: list[_Element]) -> range | None:
    """Return the token range of the ``article`` with the most words, falling back to ``main``.

    Elements with too small a share of the non-boilerplate words, such as teasers, are ignored.
    """
    word_offsets = [0]
    for token in tokens:
        word_offsets.append(word_offsets[-1] + (0 if token.zone else token.n_words))
    for name in ("article", "main"):
        spans = [(e.start, e.stop) for e in elements if e.name == name]
        candidates = [
            (word_offsets[stop] - word_offsets[start], start, stop)
            for start, stop in spans
        ]
        n_words, start, stop = max(candidates, default=(0, 0, 0))
        if n_words > _MIN_ARTICLE_SHARE * word_offsets[-1]:
            return range(start, stop)
    return None
