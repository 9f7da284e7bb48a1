"""Split HTML into text blocks and tag each block with its page region."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from starsieve.llm.html import vocabulary as tags

BLOCKS_SCHEMA = "array<struct<text string, link_share double, region string, naming string, parent int>>"

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMPOUND_NAMES = {
    first + second: (first, second)
    for first in tags.BOILERPLATE_NAMES
    for second in tags.LAYOUT_NAMES
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate numeric character references: 8 digits already exceed Unicode, and thousands break int().
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_COMPARABLE_SIZE_RATIO = 0.5


@dataclass(slots=True, eq=False)
class _Element:
    """A DOM element, with subtree aggregates that are computed after the page is parsed."""

    number: int
    tag: str
    parent: _Element | None = None
    mark: str | None = None
    naming: str | None = None
    named_inline: bool = False
    hidden: bool = False
    linked: bool = False
    container: _Element | None = None
    chars: float = 0
    holds_title: bool = False
    holds_article: bool = False
    region: str | None = None


@dataclass(slots=True)
class _Block:
    container: _Element
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    all_named: bool = True


def _classify_class_and_id(tag: str, attributes: dict[str, str]) -> str | None:
    """Classify the class and id as a strong (``named``) or weak (``hinted``) boilerplate signal.

    A keyword combined with unknown tokens is a weak signal if it is ambiguous, as in "share-price",
    or appears in an id, since ids are often generated from headings. A plain ``header`` gets its
    own label because it may belong to the article.
    """
    labels = set()
    for attribute in ("class", "id") if tag not in tags.ROOT_TAGS else ():
        for name in attributes.get(attribute, "").split():
            raw_tokens = map(str.lower, _NAME_TOKEN_PATTERN.findall(name))
            tokens = {
                part
                for token in raw_tokens
                for part in _COMPOUND_NAMES.get(token, [token])
            }
            if (
                keywords := tokens & tags.BOILERPLATE_NAMES
            ) and not tokens & tags.QUALIFIERS:
                is_unambiguous = (
                    attribute == "class" and keywords - tags.AMBIGUOUS_NAMES
                )
                is_strong = is_unambiguous or tokens - keywords <= tags.LAYOUT_NAMES
                labels.add(
                    "header"
                    if keywords == {"header"}
                    else "named" if is_strong else "hinted"
                )
    return next(
        (label for label in ("named", "header", "hinted") if label in labels), None
    )


def _get_declared_region(tag: str, attributes: dict[str, str]) -> str | None:
    """Return the region declared by the element's tag, ARIA role or ``itemprop``, if any."""
    role = attributes.get("role", "").lower()
    if tag == "main" or role == "main":
        return "main"
    if tag in tags.BOILERPLATE_TAGS or role in tags.BOILERPLATE_ROLES:
        return "boilerplate"
    if (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        return "article"
    return "header" if tag == "header" else None


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if tag in tags.INVISIBLE_TAGS:
        return True
    hidden_by_style = _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
    return tag not in tags.ROOT_TAGS and ("hidden" in attributes or hidden_by_style)


class _PageParser(HTMLParser):
    """Parse elements and text blocks, with browser-like recovery from unclosed and stray tags."""

    def __init__(self) -> None:
        super().__init__()
        self._current = _Element(0, "")
        self._current.container = self._current
        self._open: Counter[str] = Counter()
        self._block: _Block | None = None
        self.elements = [self._current]
        self.blocks: list[_Block] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in tags.BLOCK_TAGS:
            self._block = None
            open_tag = self._current.container.tag
            if open_tag == "p" or tag in tags.IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in tags.VOID_TAGS:
            return
        parent = self._current
        attributes = {name: value or "" for name, value in attrs}
        element = _Element(len(self.elements), tag, parent, container=parent.container)
        element.hidden = parent.hidden or _is_hidden(tag, attributes)
        # Ignore self-links: titles link to their own page, and headings often to their own anchor.
        container_tag = parent.container.tag
        href = attributes.get("href")
        is_self_link = "h1" in (tag, container_tag) or (
            container_tag in tags.HEADING_TAGS and (href or "")[:1] == "#"
        )
        element.linked = not is_self_link and (
            parent.linked or (tag == "a" and href is not None)
        )
        # Ignore ids on headings and their anchors, since they are generated from the heading text.
        if not tags.HEADING_TAGS.isdisjoint((tag, container_tag)):
            attributes.pop("id", None)
        # Skip code: syntax highlighters use class names such as "comment" for non-boilerplate.
        if not (self._open["pre"] or self._open["code"]):
            element.mark, element.naming = _get_declared_region(
                tag, attributes
            ), _classify_class_and_id(tag, attributes)
            if element.naming == "header":
                element.mark, element.naming = element.mark or "header", None
        if tag in tags.BLOCK_TAGS:
            element.container = element
        else:
            element.hidden |= element.mark == "boilerplate"
            element.named_inline = parent.named_inline or element.naming == "named"
        self._open[tag] += 1
        self._current = element
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in tags.BLOCK_TAGS:
            self._block = None
        if not self._open[tag]:
            return
        to_close = [self._current]
        while to_close[-1].tag != tag:
            if tag in tags.PHRASING_TAGS and to_close[-1].tag in tags.BLOCK_TAGS:
                return
            to_close.append(to_close[-1].parent)
        self._open.subtract(element.tag for element in to_close)
        self._current = to_close[-1].parent

    def handle_data(self, data: str) -> None:
        element = self._current
        if element.hidden:
            return
        if self._block is None or self._block.container is not element.container:
            self._block = _Block(element.container)
            self.blocks.append(self._block)
        self._block.pieces.append(data)
        self._block.all_named &= element.named_inline or data.isspace()
        if element.linked:
            self._block.link_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class fails on unknown ones."""
        return self.parse_bogus_comment(i, report)


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate boilerplate regions and class/id labels down, except from article wrappers."""
    root = elements[0]
    in_article = set()
    in_main = set()
    for element in elements[1:]:
        parent, mark = element.parent, element.mark
        if mark == "article" or parent in in_article:
            in_article.add(element)
        if mark in ("article", "main") or parent in in_main:
            in_main.add(element)
        # A header inside an article contains its title; a nested article is treated as a comment.
        is_boilerplate = (
            mark == "boilerplate"
            or (mark == "header" and parent not in in_main)
            or (
                element.tag == "article"
                and parent in in_article
                and not element.holds_title
            )
        )
        wraps_article = element.chars > root.chars / 2 and (
            element.holds_title or (element.holds_article and not root.holds_title)
        )
        if parent.region or (is_boilerplate and not wraps_article):
            element.region = "boilerplate"
        own_label = None if wraps_article or mark == "main" else element.naming
        element.naming = (
            "named" if parent.naming == "named" else own_label or parent.naming
        )


def _assign_article_regions(
    elements: list[_Element], block_sizes: list[tuple[_Element, float]]
) -> None:
    """Assign the remaining regions from the largest articles, falling back to text density."""
    candidates = [
        el for el in elements if el.chars and not el.region and el.naming != "named"
    ]
    for mark in ("article", "main"):
        if marked := [element for element in candidates if element.mark == mark]:
            min_chars = _COMPARABLE_SIZE_RATIO * max(
                element.chars for element in marked
            )
            content_roots = {
                el for el in marked if el.chars >= min_chars or el.holds_title
            }
            content_region, default_region = "article", "outside"
            break
    else:
        density: Counter[_Element] = Counter()
        for container, chars in block_sizes:
            if not container.region and container.naming != "named":
                density[
                    container.parent if container.tag in tags.PROSE_TAGS else container
                ] += chars
        content_roots = {element for element, _ in density.most_common(1)}
        content_region, default_region = "densest", "unknown"
    for element in elements:
        if element.region:
            continue
        parent = element.parent
        # If the densest text is directly in <body>, don't extend its region to the whole page.
        inherits = parent and parent.region == content_region
        if inherits and content_region == "densest" and parent.tag in tags.ROOT_TAGS:
            inherits = element.tag != "div"
        element.region = (
            content_region if inherits or element in content_roots else default_region
        )
    if not any(element.holds_title for element in content_roots):
        for element in [
            el for el in candidates if el.tag == "h1" and el.region == default_region
        ][-1:]:
            element.region = content_region


def split_blocks(html: str | None) -> list[tuple[str, float, str, str | None, int]]:
    """Return a page's visible text blocks in document order, as tuples matching ``BLOCKS_SCHEMA``.

    Character references are decoded and whitespace is collapsed. ``region`` is derived from tags
    and roles, and is ``boilerplate``, ``article`` or ``outside``. On pages with no article markup,
    the last two are replaced by ``densest`` for the element with the most direct text and
    ``unknown`` for the rest. ``naming`` is the class/id label that applies to the entire block.
    """
    parser = _PageParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html or ""))
    parser.close()
    blocks = []
    for block in parser.blocks:
        if words := "".join(block.pieces).split():
            link_density = block.link_chars / sum(map(len, words))
            blocks.append((block, " ".join(words), link_density))
    block_sizes = [
        (block.container, len(text) * (1 - link_density))
        for block, text, link_density in blocks
    ]
    for container, chars in block_sizes:
        container.chars += chars
        container.holds_title = container.tag == "h1"
    for element in reversed(parser.elements[1:]):
        element.parent.chars += element.chars
        element.parent.holds_title |= element.holds_title
        element.parent.holds_article |= element.holds_article or element.mark in (
            "article",
            "main",
        )
    _propagate_boilerplate(parser.elements)
    _assign_article_regions(parser.elements, block_sizes)
    return [
        (
            text,
            link_density,
            block.container.region,
            "named" if block.all_named else block.container.naming,
            (block.container.parent or block.container).number,
        )
        for block, text, link_density in blocks
    ]
