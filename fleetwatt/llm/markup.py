"""Lenient HTML tokenizer that annotates tags and text with context from their ancestors."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

WORD_KINDS = TEXT, LINK_TEXT, STRAY_TEXT, DISTANT_TEXT = (
    "#text",
    "#link",
    "#stray",
    "#distant",
)
BOILERPLATE = "#furniture"

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark q "
    "rp rt ruby s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_LIST_TAGS = frozenset("dd dl dt li ol ul".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe template".split()
_ARTICLE_TAGS = frozenset(["article", "main"])
# Tags, ARIA roles and class or id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_DISCUSSION_WORDS = frozenset(
    "aside comment comments disqus related replies sidebar".split()
)
# Keywords indicating that a class describes a layout or topic, e.g. "has-sidebar" or "tag-social".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}\b[^>]*+>?|\Z") for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")


class Token(NamedTuple):
    """A tag (``p``, ``/p``), a text node, or an entire ``BOILERPLATE`` element.

    Text is ``STRAY_TEXT`` if it is outside prose and list tags on a page where those hold most
    words, and ``DISTANT_TEXT`` if it is outside the container whose own blocks have the most words.
    ``articles`` holds the IDs of the enclosing ``<article>`` and ``<main>`` elements.
    """

    kind: str
    text: str
    n_words: int
    ends_block: bool
    articles: tuple[int, ...]


class _Element(NamedTuple):
    """An open element. ``box`` and ``outer_box`` identify block containers by first token index."""

    tag: str
    start: int = -1
    box: int = -1
    outer_box: int = -1
    words: str = STRAY_TEXT
    furniture: frozenset[str] = frozenset()
    articles: tuple[int, ...] = ()


def tokenize(page: str) -> list[Token]:
    """Tokenize a page in document order, tolerating unclosed, unmatched and truncated tags.

    Comments, scripts, styles and titles are skipped. Boilerplate elements such as menus, ads and
    forms collapse to a single token regardless of their content.
    """
    tokens: list[Token] = []
    stack, depths = [_Element("")], Counter()
    element_ends: dict[int, int] = {}
    container_word_counts: dict[str, Counter[int]] = {
        kind: Counter() for kind in WORD_KINDS
    }

    def close_element(tag: str) -> None:
        depth = depths[tag]
        while depths[tag] == depth:
            closed = stack.pop()
            depths[closed.tag] -= 1
            if not closed.furniture:
                element_ends[closed.start] = len(tokens)

    for text, slash, tag, attributes in _scan(page):
        current = stack[-1]
        if text and not current.furniture:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            tokens.append(
                Token(current.words, text, len(text.split()), False, current.articles)
            )
            # Text outside prose tags forms its own block, so it counts toward the outer container.
            container = current.box if current.words == TEXT else current.outer_box
            container_word_counts[current.words][container] += tokens[-1].n_words
        if not tag:
            continue
        if (
            slash
            and depths[tag]
            or not slash
            and tag == current.tag
            and tag in _IMPLICITLY_CLOSED_TAGS
        ):
            close_element(tag)
        kind, parent = slash + tag, stack[-1]
        if (
            not slash
            and tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
        ):
            stack.append(_open_element(parent, tag, attributes, start=len(tokens)))
            depths[tag] += 1
            kind = BOILERPLATE if stack[-1].furniture else kind
        if not parent.furniture or not stack[-1].furniture:
            tokens.append(Token(kind, "", 0, tag not in INLINE_TAGS, parent.articles))
    return _reclassify_text_tokens(tokens, container_word_counts, element_ends)


def _reclassify_text_tokens(
    tokens: list[Token],
    container_word_counts: dict[str, Counter[int]],
    element_ends: dict[int, int],
) -> list[Token]:
    """Reclassify text relative to the container with the most words. An h1 may be outside it."""
    dominant_kind = max(
        STRAY_TEXT, TEXT, key=lambda kind: container_word_counts[kind].total()
    )
    start = max(
        container_word_counts[dominant_kind],
        key=container_word_counts[dominant_kind].get,
        default=-1,
    )
    stop = element_ends.get(start, len(tokens))
    in_title = False
    for index, token in enumerate(tokens):
        if token.ends_block:
            in_title = token.kind == "h1"
        elif token.kind in (TEXT, dominant_kind):
            kind = TEXT if start < index < stop or in_title else DISTANT_TEXT
            tokens[index] = token if kind == token.kind else token._replace(kind=kind)
    return tokens


def _scan(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield ``(text, slash, tag, attributes)`` for each text node and the following tag, if any."""
    position = 0
    while match := _MARKUP.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS and not slash and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
        yield text, slash, "" if tag in _RAW_TEXT_END_PATTERNS else tag, attributes
    yield page[position:], "", "", ""


def _open_element(parent: _Element, tag: str, attributes: str, start: int) -> _Element:
    markers = (
        _boilerplate_markers(tag, attributes)
        if attributes
        else _BOILERPLATE_TAGS & {tag}
    )
    boilerplate = parent.furniture | markers
    articles = parent.articles
    if tag in _ARTICLE_TAGS:
        # Don't let an unclosed menu or a page-wide form mark the article as boilerplate.
        boilerplate = (
            boilerplate & _DISCUSSION_WORDS if tag == "article" else frozenset()
        )
        articles = (*articles[-3:], start)
    elif tag == "header" and articles:
        boilerplate = parent.furniture
    text_kind = LINK_TEXT if tag == "a" else parent.words
    is_prose = tag in PROSE_TAGS or tag in _LIST_TAGS
    if text_kind == STRAY_TEXT and is_prose:
        text_kind = TEXT
    is_container = not is_prose and tag not in INLINE_TAGS
    containers = (start, parent.box) if is_container else (parent.box, parent.outer_box)
    return _Element(tag, start, *containers, text_kind, boilerplate, articles)


@lru_cache(maxsize=4096)
def _boilerplate_markers(tag: str, attributes: str) -> frozenset[str]:
    """Return the tag and attribute keywords that mark an element as boilerplate."""
    if tag in ("html", "body"):
        return frozenset()
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    markers = _BOILERPLATE_TAGS & {tag}
    if (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    ):
        markers |= {"hidden"}
    for name in " ".join(
        values.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if not words & _MODIFIER_WORDS:
            markers |= (
                words - {"header"} if words & _ARTICLE_WORDS else words
            ) & _BOILERPLATE_WORDS
    return markers
