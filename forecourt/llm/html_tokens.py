"""Tokenize HTML into a balanced stream of block tags and text, in linear time even for malformed input.

Inline markup is stripped and its content merged into the surrounding text. An opening tag is emitted as a *label*:
the tag name plus its identifying attribute values, without the numbers that vary from page to page.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Elements whose content is never part of the page text.
OPAQUE_TAGS = "script style title textarea noscript template svg iframe object select button audio video canvas".split()
BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table td th tr ul
""".split())
# Tags that end a text block without opening a new element.
BREAK_TAGS = frozenset("br hr html head body thead tbody tfoot".split())
# Elements implicitly closed by each opening tag, innermost first. Any block tag closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
        | ({"|".join(OPAQUE_TAGS)})(?=[\s>]){ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)({ATTRIBUTES})>?
        | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numbers in class names, except grid column widths, which distinguish the article column from a sidebar.
SERIAL_NUMBER = re.compile(r"(?<!col|-xs|-sm|-md|-lg|-xl)[-_]\d++\b|(?<!\d)\d{3,}+\b")
HIDDEN = "hidden"
# Inline elements with one of these names in their label are excluded from the enclosing text block.
IGNORED_NAMES = frozenset(
    [HIDDEN, "ad", "ads", "advert", "advertisement", "sponsored", "sr-only"]
)


class Text(NamedTuple):
    """A text block and the number of its characters that are inside links."""

    text: str
    link_chars: int


# A label opens an element, and None closes the innermost one.
Token = str | Text | None


def _build_label(tag: str, attributes: str) -> str:
    names = []
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "role", "itemprop"):
            names += SERIAL_NUMBER.sub("", value).split()
        elif name == "id":
            names += value.rstrip("0123456789-_").split()
        elif name == HIDDEN or (name == "style" and HIDDEN_STYLE.search(value)):
            names.append(HIDDEN)
    return " ".join([tag, *sorted(set(names))])


def _iter_text_blocks(html: str) -> Iterator[tuple[Text | None, bool, str, str]]:
    """Yield (text or None, is_closing, tag name, attributes) for each tag that ends a text block."""
    fragments = []
    link_chars = 0
    in_link = False
    ignored_tag = None
    position = 0
    for markup in [*MARKUP.finditer(html), None]:
        fragment = html[position : markup and markup.start()]
        if fragment and not ignored_tag:
            fragments.append(unescape(fragment))
            link_chars += in_link and len(fragments[-1].strip())
        _, is_closing, tag, attributes = (
            markup.groups() if markup else (None, "/", "html", "")
        )
        tag = (tag or "").lower()
        position = markup and markup.end()
        if tag in BLOCK_TAGS or tag in BREAK_TAGS:
            text = " ".join("".join(fragments).split())
            yield Text(text, min(link_chars, len(text))) if text else None, bool(
                is_closing
            ), tag, attributes
            fragments = []
            link_chars = 0
            ignored_tag = None
            in_link = in_link and not is_closing
        elif is_closing:
            ignored_tag = None if tag == ignored_tag else ignored_tag
            in_link = in_link and tag != "a"
        else:
            in_link = in_link or tag == "a"
            if tag in ("span", "ins", "small") and not IGNORED_NAMES.isdisjoint(
                _build_label(tag, attributes).split()
            ):
                ignored_tag = ignored_tag or tag


def tokenize(html: str) -> Iterator[Token]:
    """Yield the page's tokens. Missing end tags are inserted, and unmatched ones only end the current text block."""
    open_tags, open_counts = [], Counter()

    def close_element() -> Iterator[None]:
        open_counts[open_tags.pop()] -= 1
        yield None

    for text, is_closing, tag, attributes in _iter_text_blocks(html):
        if text:
            yield text
        if tag in BREAK_TAGS:
            continue
        if is_closing:
            target_count = open_counts[tag] - 1
            while 0 <= target_count < open_counts[tag]:
                yield from close_element()
            continue
        for implied_end_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
            if open_tags and open_tags[-1] == implied_end_tag:
                yield from close_element()
        yield _build_label(tag, attributes) if attributes else tag
        open_tags.append(tag)
        open_counts[tag] += 1
    while open_tags:
        yield from close_element()
