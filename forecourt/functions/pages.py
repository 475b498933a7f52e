"""Parse an HTML page and extract its cards, next-page link, price and labelled values.

Spark's xpath functions require well-formed XML, so this is the only step that runs row by row in
Python. Parsing is lenient and never fails: names are case-insensitive, entities are decoded, tags in comments
and scripts are skipped, unmatched end tags are ignored and open elements are closed at the end of the page.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

# Matches the markup after a '<': a tag, an entire script or style element, a comment or a declaration.
_MARKUP = re.compile(
    r"""<( /[a-z]+>
         | (?i: script(?=[\s/>]) .*? (?:</script(?=[\s/>])[^>]*>?|\Z)
              | style(?=[\s/>]) .*? (?:</style(?=[\s/>])[^>]*>?|\Z) )
         | /?[a-zA-Z] [^>=]* (?:=\s*(?:"[^"]*"?|'[^']*'?)?[^>=]*)*+ >?
         | !--.*?(?:-->|\Z)
         | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*+)(.*)>", re.ASCII | re.DOTALL)
_RAW_TEXT_ELEMENT = re.compile(
    r"(script|style)(?=[\s/>])[^>]*>?(.*(?=</\1)|.*)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Named entities in attributes require a semicolon, so query strings like '?a=1&copy=2' are preserved.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)")
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")
_CLASS = re.compile(r"\S+", re.ASCII)

# Void elements, and a mapping from start tags to the open element they implicitly close.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {"a": "a", "li": "li", "p": "p", "div": "p"}

# Maps a div's CSS class to the card field it contains.
CARD_FIELDS = {"l": "name", "p": "price", "at": "address"}
# Both the class and the id of the span around an advert's price.
PRICE_MARKER = "xprice"


def _decode_entities(text: str) -> str:
    """Decode HTML entities, capping numeric ones at eight digits (already out of range) to avoid Python's int limit."""
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))


class Tag(NamedTuple):
    """A start or end tag. ``classes`` is set only for divs, and ``code`` only for script and style elements."""

    name: str
    is_end: bool
    is_empty: bool
    attributes: dict[str, str]
    classes: Sequence[str] = ()
    code: str = ""


def _parse_tag(markup: str) -> Tag | None:
    if match := _RAW_TEXT_ELEMENT.match(markup):
        return Tag(match[1].lower(), False, True, {}, code=match[2])
    if not (match := _TAG.fullmatch(markup)):
        return None
    name, attributes = match[2].lower(), {}
    for key, *values in _ATTRIBUTE.findall(match[3]):
        attributes.setdefault(
            key.lower(),
            _ATTRIBUTE_ENTITY.sub(
                lambda entity: _decode_entities(entity[0]), "".join(values)
            ),
        )
    classes = _CLASS.findall(attributes.get("class", "")) if name == "div" else ()
    return Tag(
        name,
        bool(match[1]),
        name in _VOID_TAGS or bool(_SELF_CLOSING.search(match[3])),
        attributes,
        classes,
    )


class _TagCache(dict):
    """Cache of parsed tags, which repeat heavily on a site. Unlike ``lru_cache``, it can be serialized with a task."""

    def __missing__(self, markup: str) -> Tag | None:
        if len(self) > 10_000:
            self.clear()
        return (
            self.setdefault(markup, _parse_tag(markup))
            if len(markup) < 200
            else _parse_tag(markup)
        )


_TAG_CACHE = _TagCache()


class Element:
    """An HTML element with a reference to its parent."""

    __slots__ = ("name", "tag", "parent")

    def __init__(self, name: str, tag: Tag | None, parent: "Element | None"):
        self.name = name
        self.tag = tag
        self.parent = parent


class Page:
    """A parsed page, holding its elements and (parent element, text) pairs in document order."""

    def __init__(self, html: str | None):
        self.elements: list[Element] = []
        self.texts: list[tuple[Element, str]] = []
        current = Element("", None, None)
        tokens = _MARKUP.split(html or "")
        # Count open elements by name to avoid scanning all ancestors for an unmatched end tag.
        open_count = defaultdict(int)
        for tag, text in zip(
            [None, *map(_TAG_CACHE.__getitem__, tokens[1::2])], tokens[::2]
        ):
            if tag and tag.is_end:
                target_count = open_count[tag.name] - 1
                while 0 <= target_count < open_count[tag.name]:
                    open_count[current.name] -= 1
                    current = current.parent
            elif tag:
                if _IMPLIED_END_TAGS.get(tag.name) == current.name:
                    open_count[current.name] -= 1
                    current = current.parent
                element = Element(tag.name, tag, current)
                self.elements.append(element)
                if not tag.is_empty:
                    open_count[tag.name] += 1
                    current = element
                if tag.code:
                    self.texts.append((element, tag.code))
            if text:
                self.texts.append(
                    (current, _decode_entities(text) if "&" in text else text)
                )

    def cards(self) -> list[dict[str, str]]:
        """Return the href and each field's first text node for every link in a 'gl' div within a 'dl' div."""
        in_list, in_grid, cards = set(), set(), {}
        for element in self.elements:
            classes = element.tag.classes
            if element.parent in in_list or "dl" in classes:
                in_list.add(element)
            if element.parent in in_grid or (
                element.parent in in_list and "gl" in classes
            ):
                in_grid.add(element)
                if (
                    element.name == "a"
                    and (href := element.tag.attributes.get("href")) is not None
                ):
                    cards[element] = {"href": href}
        # Walk up from each text node to its cards, skipping visited (element, field) pairs. None means no field.
        visited = set()
        for element, text in self.texts:
            fields = {None}
            while fields and element.parent in in_grid:
                if None in fields:
                    fields.update(
                        CARD_FIELDS[name]
                        for name in element.tag.classes
                        if name in CARD_FIELDS
                    )
                fields = {field for field in fields if (element, field) not in visited}
                visited.update((element, field) for field in fields)
                if element in cards:
                    cards[element] |= dict.fromkeys(fields - {None}, text)
                element = element.parent
        return list(cards.values())

    def link(self, marker: str) -> str | None:
        """Return the href of the first anchor whose first direct text node contains ``marker``."""
        first_text = dict(reversed(self.texts))
        for element in self.elements:
            if element.name == "a" and marker in first_text.get(element, ""):
                return element.tag.attributes.get("href")
        return None

    def price(self) -> str | None:
        """Return the first text node directly inside a child span of the price span."""
        for element, text in self.texts:
            if element.name == "span" == element.parent.name:
                parent_attributes = element.parent.tag.attributes
                if (
                    parent_attributes.get("class")
                    == PRICE_MARKER
                    == parent_attributes.get("id")
                ):
                    return text
        return None

    def labelled_values(self, labels: Sequence[str]) -> dict[str, str]:
        """Map each label found in a div's first text node to the first direct text node of a later sibling div."""
        values, seen, pending_labels = {}, set(), {}
        search_labels = re.compile("|".join(map(re.escape, labels))).search
        for element, text in self.texts:
            if element.name != "div" or element in seen:
                continue
            seen.add(element)
            for label in pending_labels.get(element.parent, ()):
                values.setdefault(label, text)
            pending_labels[element.parent] = (
                [label for label in labels if label in text]
                if search_labels(text)
                else ()
            )
        return values
