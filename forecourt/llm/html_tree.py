"""A lenient HTML parser that reduces a web page to nested containers and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role on a page.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
CONTAINER_TAGS = set("article center div form main section td".split())
TEXT_BLOCK_TAGS = set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup hr legend li ol p pre summary table tbody tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
CONTROL_TAGS = set("audio button canvas label object select svg template video".split())
PROSE_TAGS = set("h1 h2 h3 h4 h5 h6 p".split())
BLOCK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS | BOILERPLATE_TAGS

# Keywords in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply respond responses search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_NAMES = set("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_NAME = re.compile(
    r"^(is|tag|category)-|(^|[-_])(has|no|with|without|layout)[-_]"
)

# Start tag -> (open tags that it implicitly closes, tags that act as scope boundaries).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

# Minimum link density at which text outside paragraphs and headings is treated as a menu.
MENU_LINK_DENSITY = 0.6

# Past this length, containers reuse their ancestor's path to keep memory linear in the page size.
MAX_PATH_LENGTH = 2_000

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)(?:>|\Z)
        |!--(?:-?>|.*?(?:--!?>|\Z))
        |[!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")
_LONG_REFERENCE = re.compile(r"&#(\d{8,})")


@dataclass(eq=False, slots=True)
class Container:
    """A candidate article element, with its normalised path and its range of blocks."""

    path: str
    parent: Container | None
    first_block: int
    end_block: int = 0
    tag: str = "body"
    named: bool = False
    claims_article: bool = False
    has_headline: bool = False

    def overlaps(self, other: Container) -> bool:
        return self.first_block < other.end_block and other.first_block < self.end_block


class Block(NamedTuple):
    """A text block, such as a paragraph, heading or list item, and its innermost container."""

    text: str
    link_chars: int
    container: Container
    in_form: bool
    like_menu: bool


@dataclass
class Page:
    """Non-boilerplate containers and blocks in document order. The first container is the body."""

    containers: list[Container] = field(
        default_factory=lambda: [Container("", None, 0)]
    )
    blocks: list[Block] = field(default_factory=list)


class _TagTraits(NamedTuple):
    step: str
    furniture: bool
    mentions_furniture: bool
    header: bool
    claims_article: bool


class _Element(NamedTuple):
    """An open element and the flags that its text inherits.

    ``furniture`` marks boilerplate. Inside a header, only the headline is kept.
    """

    tag: str
    container: Container
    furniture: bool = False
    header: bool = False
    link: bool = False
    form: bool = False
    surely_furniture: bool = False
    article: bool = False
    position: int = -1


def parse_page(html: str) -> Page:
    """Parse any string as HTML, recovering from unclosed, unmatched and truncated tags.

    A name such as "sidebar-right" can denote a sidebar or a layout that has one. The element is
    treated as boilerplate unless it wraps the page's only marked article, in which case the page is
    parsed again with the element included.
    """
    parser = _read(html, wrappers=set())
    if parser.hiding_article and not parser.saw_article:
        parser = _read(html, parser.hiding_article)
    return parser.finish()


def _read(html: str, wrappers: set[int]) -> _PageParser:
    parser, position = _PageParser(wrappers), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if closing:
            parser.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.open(tag, attributes, position)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
    parser.add_text(html[position:])
    return parser


class _PageParser:
    """Builds a ``Page`` from tag and text events.

    ``wrappers`` holds the positions of elements whose ambiguous boilerplate names are ignored.
    """

    def __init__(self, wrappers: set[int]) -> None:
        self.saw_article = False
        self.hiding_article: set[int] = set()
        self._wrappers = wrappers
        self._page = Page()
        self._stack = [_Element("body", self._page.containers[0])]
        self._depths: defaultdict[str, list[int]] = defaultdict(list, body=[0])
        self._fragments: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.furniture or element.header:
            return
        self._fragments.append(_decode_entities(text) if "&" in text else text)
        if element.link:
            self._link_chars += len(self._fragments[-1].strip())

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag != "br" and self._depths["p"]:
                self.close("p")
        if tag in IMPLIED_END_TAGS:
            self._close_implied(*IMPLIED_END_TAGS[tag])
        if tag in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return

        # In code blocks, classes such as "comment" are syntax highlighting, not boilerplate.
        is_code_span = tag == "span" and (self._depths["pre"] or self._depths["code"])
        parent = self._stack[-1]
        traits = _get_traits(tag, "" if is_code_span else attributes)
        is_definite_boilerplate = parent.surely_furniture or traits.furniture
        has_boilerplate_hint = (
            traits.mentions_furniture and position not in self._wrappers
        )
        container = parent.container
        is_boilerplate = (
            parent.furniture or is_definite_boilerplate or has_boilerplate_hint
        )
        if tag in CONTAINER_TAGS and not (is_boilerplate or traits.header):
            path = container.path
            path = path if len(path) > MAX_PATH_LENGTH else f"{path}/{traits.step}"
            first_block = len(self._page.blocks)
            is_named = traits.step != tag
            container = Container(
                path, container, first_block, 0, tag, is_named, traits.claims_article
            )
            self._page.containers.append(container)
        is_headline = (
            tag == "h1"
            and not is_boilerplate
            and (container.claims_article or not parent.header)
        )
        container.has_headline |= is_headline
        in_header = (parent.header or traits.header) and not is_headline
        in_link = parent.link or tag == "a" and "href" in attributes.lower()
        in_form = parent.form or tag == "form"
        in_article = (
            tag == "article"
            or (parent.article or traits.claims_article)
            and not has_boilerplate_hint
        )
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _Element(
                tag,
                container,
                is_boilerplate,
                in_header,
                in_link,
                in_form,
                is_definite_boilerplate,
                in_article,
                position,
            )
        )
        if (
            tag == "main" or tag == "h1" and in_article
        ) and not is_definite_boilerplate:
            self.saw_article |= not is_boilerplate
            if is_boilerplate and not self.hiding_article:
                self.hiding_article = {element.position for element in self._stack}

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if not self._depths[tag]:
            return
        if (
            tag in (self._stack[-1].tag, "a")
            or tag in BLOCK_TAGS
            or tag in CONTROL_TAGS
            or "-" in tag
        ):
            self._pop_through(tag)
        else:
            self._close_implied({tag}, CONTAINER_TAGS | BOILERPLATE_TAGS)

    def finish(self) -> Page:
        self._end_block()
        self._pop_through("body")
        return self._page

    def _close_implied(self, tags: set[str], boundary_tags: set[str]) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(boundary_tags):
            self._pop_through(self._stack[depth].tag)

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=0
        )

    def _pop_through(self, tag: str) -> None:
        while True:
            if self._stack[-1].tag in BLOCK_TAGS:
                self._end_block()
            element = self._stack.pop()
            element.container.end_block = len(self._page.blocks)
            self._depths[element.tag].pop()
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if not self._fragments:
            return
        if text := " ".join("".join(self._fragments).split()):
            element = self._stack[-1]
            link_chars = min(self._link_chars, len(text))
            is_menu = link_chars >= MENU_LINK_DENSITY * len(
                text
            ) and not self._innermost(PROSE_TAGS)
            self._page.blocks.append(
                Block(text, link_chars, element.container, element.form, is_menu)
            )
        self._fragments, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    """Decode character references, truncating long numeric ones to avoid Python's int digit limit."""
    return unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _get_traits(tag: str, attributes: str) -> _TagTraits:
    return (_parse_traits if len(attributes) > 200 else _cached_traits)(tag, attributes)


def _parse_traits(tag: str, attributes: str) -> _TagTraits:
    """Classify a start tag. Heading ids are ignored because they only repeat the heading text.

    Digits are stripped from the labels in the tag's path segment because they vary between pages.
    """
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if tag in PROSE_TAGS - {"p"}:
        attrs["id"] = ""
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not _MODIFIER_NAME.search(name)
    ]
    labels = sorted(
        {_DIGITS.sub("", name.lower()) for name in classes or [attrs.get("id", "")]}
    )
    names = [
        *classes,
        *(attrs[key] for key in ("id", "role", "itemprop") if key in attrs),
    ]
    word_sets = [{word.lower() for word in _NAME_WORD.findall(name)} for name in names]
    words = set().union(*word_sets)

    is_article = tag == "main" or attrs.get("role") == "main"
    is_article |= any(w and w <= ARTICLE_NAMES - {"main"} for w in word_sets)
    has_boilerplate_name = any(w and w <= BOILERPLATE_NAMES for w in word_sets)
    is_hidden = "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))
    is_boilerplate_tag = (
        tag in CONTROL_TAGS or tag in BOILERPLATE_TAGS and tag != "header"
    )
    return _TagTraits(
        step=".".join(filter(None, [tag, *labels])),
        furniture=is_hidden or has_boilerplate_name or is_boilerplate_tag,
        mentions_furniture=not is_article and not words.isdisjoint(BOILERPLATE_NAMES),
        header=tag == "header" or tag in CONTAINER_TAGS and "header" in words,
        claims_article=tag in ("article", "main")
        or not words.isdisjoint(ARTICLE_NAMES),
    )


_cached_traits = lru_cache(10_000)(_parse_traits)
