"""Extract a page's article using the per-slot statistics in its site's wrapper.

The article is the region with the most non-link text that varies across the site's pages. Slots that are identical
on every page are treated as template, and repeated records such as comments are down-weighted. Semantic markup is
trusted where present.
"""

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Container, Iterator, Sequence
from typing import NamedTuple

import xxhash

from forecourt.llm.html_tokens import HIDDEN, Text, Token, tokenize
from forecourt.llm.wrappers import (
    GROUP,
    SLOT,
    Evidence,
    Layout,
    Pattern,
    match_slots,
    build_page_pattern,
)

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog search".split())
BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising banner promo sponsor sponsored
    nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar
    footer foot contentinfo copyright sidebar side aside complementary widget related recommended trending
    notice cookie cookies consent gdpr popup modal dialog alert newsletter subscribe signup login search
    comment comments reply replies respond discussion share sharing social tags byline meta
""".split())
HEADER_WORDS = frozenset("header head masthead".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Modifiers such as 'has-sidebar' describe an element's surroundings, not its own role.
MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
NAME_PART = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z]+|\d\w*")
# Elements that are part of the body text rather than containers for it.
PROSE_TAGS = {
    GROUP,
    *"p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption".split(),
}
CONTAINER_TAGS = frozenset("ul ol dl div section table".split())

# A slot is part of the template if it appears on at least this many pages, always with the same text.
TEMPLATE_PAGES = 3
# Score multipliers for text in the template, in a record, in an element labelled as content, and under a headline.
TEMPLATE_WEIGHT = 0.001
RECORD_WEIGHT = 0.2
NAMED_WEIGHT = 2.0
HEADLINE_WEIGHT = 4.0
# Score multiplier for text in the site's usual article slots.
USUAL_WEIGHT = 4.0
LINK_LIST_SHARE = 0.7
# Elements with this many levels above and below (e.g. from unclosed tags) are kept only if they add a semantic label.
EDGE_LEVELS = 64

Path = tuple[Pattern, ...]


class Slot(NamedTuple):
    """A text slot with its index in page order, its ancestors (outermost first) and its site-wide statistics."""

    number: int
    path: Path
    evidence: Evidence
    in_usual_article: bool

    @property
    def is_template(self) -> bool:
        """Whether the slot's text is identical across the site's pages."""
        evidence = self.evidence
        return (
            evidence.pages >= TEMPLATE_PAGES
            and evidence.lowest_fingerprint == evidence.highest_fingerprint
        )

    @property
    def is_headline(self) -> bool:
        """Whether the slot is an ``h1`` heading."""
        return self.path[-1].tag == "h1"

    @property
    def is_running_text(self) -> bool:
        """Whether the slot is body text: repeated paragraphs that vary between pages."""
        return (
            self.path[-1].tag == "p"
            and bool(self.path[-1].repeated)
            and not self.is_template
        )

    @property
    def weight(self) -> float:
        """Mean number of non-link characters per page, down-weighted for template slots."""
        evidence = self.evidence
        return (
            (evidence.chars - evidence.link_chars)
            / evidence.pages
            * (TEMPLATE_WEIGHT if self.is_template else 1)
        )


def observe(texts: list[Text]) -> Evidence:
    """Compute a slot's statistics from its texts on a single page."""
    fingerprint = (
        xxhash.xxh3_64_intdigest("\n".join(block.text for block in texts).encode()) >> 1
    )
    chars = sum(len(block.text) for block in texts)
    link_chars = sum(block.link_chars for block in texts)
    return Evidence(1, chars, link_chars, fingerprint, fingerprint)


def _label_words(element: Pattern) -> set[str]:
    if element.tag in (GROUP, element.label):
        return {element.tag}
    return {
        part.lower().rstrip("0123456789")
        for part in NAME_PART.findall(MODIFIER.sub("", element.label))
    }


def _semantic_labels(label: str) -> set[str]:
    """Return an element's tag and the keywords in its label that indicate its role."""
    element = Pattern(label, [])
    keywords = _label_words(element) & (
        BOILERPLATE_WORDS | HEADER_WORDS | CONTENT_WORDS
    )
    return {f"<{element.tag}>", *keywords, *{HIDDEN}.intersection(label.split())}


def _flatten_redundant_nesting(tokens: list[Token]) -> Iterator[Token]:
    """Unwrap mid-level elements of a deep tree that add no semantic label. Few labels exist, so this limits depth."""
    heights, open_indices = [0] * len(tokens), []
    for index, token in enumerate(tokens):
        if isinstance(token, str):
            open_indices.append(index)
        elif token is None:
            height = heights[open_indices.pop()] + 1
            if open_indices:
                heights[open_indices[-1]] = max(heights[open_indices[-1]], height)
    stack = [(True, frozenset())]
    for token, height in zip(tokens, heights):
        should_emit, seen_labels = True, stack[-1][1]
        if isinstance(token, str):
            if len(stack) > EDGE_LEVELS and height >= EDGE_LEVELS:
                new_labels = _semantic_labels(token) - seen_labels
                should_emit = bool(new_labels)
                seen_labels = seen_labels | new_labels
            stack.append((should_emit, seen_labels))
        elif token is None:
            should_emit, _ = stack.pop()
        if should_emit:
            yield token


def parse_page(html: str) -> tuple[Pattern, list[Text]]:
    """Parse HTML of any nesting depth into a page pattern and the texts that its slots index."""
    tokens = list(tokenize(html))
    return build_page_pattern(
        _flatten_redundant_nesting(tokens) if len(tokens) > 4 * EDGE_LEVELS else tokens
    )


def _group_by_element(slots: list[Slot]) -> dict[Pattern, list[Slot]]:
    slots_by_element = defaultdict(list)
    for slot in slots:
        for element in slot.path:
            slots_by_element[element].append(slot)
    return slots_by_element


def _remove_boilerplate(slots: list[Slot]) -> list[Slot]:
    """Drop slots in boilerplate and header elements, unless the element wraps the article. Headers keep headlines."""
    total_weight = sum(slot.weight for slot in slots)
    boilerplate = set()
    headers = set()
    for element, element_slots in _group_by_element(slots).items():
        words = _label_words(element)
        is_boilerplate = (
            element.tag in BOILERPLATE_TAGS
            or words & BOILERPLATE_WORDS
            or HIDDEN in element.label.split()
        )
        if is_boilerplate or words & HEADER_WORDS:
            has_content = any(
                slot.is_headline
                or any(ancestor.tag == "main" for ancestor in slot.path)
                for slot in element_slots
            )
            has_content |= element.tag == "form" and any(
                slot.is_running_text for slot in element_slots
            )
            if (
                not has_content
                or 2
                * sum(slot.weight for slot in element_slots if not slot.is_headline)
                <= total_weight
            ):
                (boilerplate if is_boilerplate else headers).add(element)
    return [
        s
        for s in slots
        if boilerplate.isdisjoint(s.path)
        and (s.is_headline or headers.isdisjoint(s.path))
    ]


def _is_record(element: Pattern, element_slots: list[Slot]) -> bool:
    """Return whether the element is a repeated multi-field record, such as a comment or teaser, and not a section."""
    if not element.repeated or len(element_slots) < 2:
        return False
    tags = {slot.path[-1].tag for slot in element_slots}
    if element.tag in PROSE_TAGS or element.tag in ("tr", "section"):
        return element.tag == "li" and not tags.isdisjoint(["p", "div"])
    return tags.isdisjoint(["h1"] if element.tag == "article" else ["h1", "h2", "h3"])


def _is_paragraph(element: Pattern) -> bool:
    """Return whether the element is a prose element or a repeated wrapper around a single slot or paragraph."""
    only_child = element.parts[0] if len(element.parts) == 1 else None
    is_wrapper = (
        element.repeated
        and only_child
        and only_child.tag in (SLOT, "p")
        and not only_child.repeated
    )
    return element.tag in PROSE_TAGS or bool(is_wrapper)


def _container_path(slot: Slot) -> Path:
    """Return the path to the slot's nearest non-paragraph ancestor."""
    path = slot.path
    while len(path) > 1 and _is_paragraph(path[-1]):
        path = path[:-1]
    return tuple(element for element in path if element.tag != GROUP)


def _find_headlined_elements(headlines: list[Slot], slots: list[Slot]) -> set[Pattern]:
    """Return each headline's container, its ``article`` ancestors, and the container of the next body text."""
    headlined = set()
    body_slots = [slot for slot in slots if slot.is_running_text]
    for headline in headlines:
        next_index = bisect(body_slots, headline.number, key=lambda slot: slot.number)
        headlined.update(
            _container_path(slot)[-1]
            for slot in (headline, *body_slots[next_index : next_index + 1])
        )
        headlined.update(
            element for element in headline.path if element.tag == "article"
        )
    return headlined or {
        element for slot in slots for element in slot.path if element.tag == "article"
    }


def _container_weight(container: Path, headlined: set[Pattern]) -> float:
    """Return a container's score multiplier, based on content labels and its position relative to headlines."""
    has_content_label = any(
        _label_words(element) & CONTENT_WORDS for element in container[-2:]
    )
    has_headlined_ancestor = not headlined.isdisjoint(container[1:-1])
    return NAMED_WEIGHT**has_content_label * (
        HEADLINE_WEIGHT
        if container[-1] in headlined
        else NAMED_WEIGHT**has_headlined_ancestor
    )


def _is_continuation(
    best: Path, container: Path, container_slots: list[Slot], headlined: set[Pattern]
) -> bool:
    """Return whether ``container`` continues the article in ``best``, as a descendant, similar sibling or parent."""
    articles = [element for element in best if element.tag == "article"]
    if (articles or best)[-1] in container or any(
        slot.in_usual_article and not slot.is_headline for slot in container_slots
    ):
        return True
    under_headline = len(best) > 2 and best[-2] in headlined
    is_content = best[-1].tag == "section" or bool(
        _label_words(best[-1]) & CONTENT_WORDS - {"article"}
    )
    if container == best[:-1]:
        return (under_headline or is_content) and not articles
    if container[:-1] != best[:-1] or container[-1].label != best[-1].label:
        return False
    signals = (
        under_headline,
        best[-1].label != best[-1].tag,
        any(slot.is_running_text for slot in container_slots),
    )
    return is_content or sum(signals) >= 2


def _select_article_slots(slots: list[Slot]) -> list[Slot]:
    """Select the slots of the highest-scoring text container, its continuations and the preceding headline."""
    records = {
        element
        for element, element_slots in _group_by_element(slots).items()
        if _is_record(element, element_slots)
    }
    headlines = [
        slot
        for slot in slots
        if slot.is_headline and not slot.is_template and slot.weight
    ]
    headlined = _find_headlined_elements(headlines, slots)
    slots_by_container = defaultdict(list)
    for slot in slots:
        slots_by_container[_container_path(slot)].append(slot)

    def score_slot(slot: Slot) -> float:
        weight = (
            slot.weight
            * TEMPLATE_WEIGHT**slot.is_headline
            * USUAL_WEIGHT**slot.in_usual_article
        )
        return weight if records.isdisjoint(slot.path) else weight * RECORD_WEIGHT

    def score_container(container: Path) -> float:
        return sum(map(score_slot, slots_by_container[container])) * _container_weight(
            container, headlined
        )

    best = max(slots_by_container, key=score_container)
    body = max(slots_by_container[best], key=score_slot)
    other_records = records.difference(body.path)
    slot_groups = (
        group
        for container, group in slots_by_container.items()
        if _is_continuation(best, container, group, headlined)
    )
    selected = [
        slot
        for group in slot_groups
        for slot in group
        if other_records.isdisjoint(slot.path)
    ]
    if not any(slot.is_headline for slot in selected):
        # Treat a heading in the page header as the site name, unless it is known to vary between pages.
        titles = [
            s
            for s in headlines
            if s.evidence.pages >= TEMPLATE_PAGES
            or not _label_words(s.path[1]) & HEADER_WORDS
        ]
        selected += [
            slot for slot in titles if slot.number < slots_by_container[best][0].number
        ][-1:]
    return _remove_inline_boilerplate(selected, body)


def _remove_inline_boilerplate(slots: list[Slot], body: Slot) -> list[Slot]:
    """Remove link lists, template text and containers that start with template text from an article."""
    boilerplate = set()

    def is_inline_template(slot: Slot) -> bool:
        if not slot.is_template or slot.is_headline or body.is_template:
            return False
        return slot.path[-1].label != body.path[-1].label or _container_path(
            slot
        ) != _container_path(body)

    for element, element_slots in _group_by_element(slots).items():
        if element.tag in CONTAINER_TAGS and (
            element not in body.path or not body.weight
        ):
            link_chars = sum(slot.evidence.link_chars for slot in element_slots)
            chars = sum(s.evidence.chars for s in element_slots)
            if link_chars > LINK_LIST_SHARE * chars or (
                element.tag in ("div", "section")
                and is_inline_template(element_slots[0])
            ):
                boilerplate.add(element)
    return [
        slot
        for slot in slots
        if slot.is_headline
        or (boilerplate.isdisjoint(slot.path) and not is_inline_template(slot))
    ]


def _extract_article(
    pattern: Pattern,
    evidence: list[Evidence],
    article_evidence: Container[Evidence] = (),
) -> list[Slot]:
    """Return the article slots of ``pattern``. ``evidence`` has one entry per slot, in page order."""
    slots = []

    def collect_slots(path: Path) -> None:
        for child in path[-1].parts:
            if child.tag == SLOT:
                slots.append(
                    Slot(
                        len(slots),
                        path,
                        evidence[len(slots)],
                        evidence[len(slots)] in article_evidence,
                    )
                )
            else:
                collect_slots((*path, child))

    collect_slots((pattern,))
    slots = _remove_boilerplate(slots)
    return slots and _select_article_slots(slots)


class Site:
    """Article extractor for one host. Stores the usual article slots for each of its ``layouts``, if any."""

    def __init__(self, layouts: Sequence[Layout] = ()):
        articles = (
            _extract_article(wrapper, [slot.filling for slot in wrapper.slots()])
            for wrapper, _ in layouts
        )
        self.usual = {
            layout: {slot.evidence for slot in article}
            for layout, article in zip(layouts, articles)
        }

    def article_text(self, html: str) -> str:
        """Return the article's blocks in page order, one per line. Unmatched slots use only this page's statistics.

        If the usual article slots are missing, content that accompanies them on other pages is not used as a fallback.
        """
        page, texts = parse_page(html)
        layout = max(
            self.usual, key=lambda candidate: candidate.fit(page), default=None
        )
        evidence_by_slot, article_evidence = (
            (dict(match_slots(layout.wrapper, page)), self.usual[layout])
            if layout
            else ({}, set())
        )
        page_slots = page.slots()
        article = _extract_article(
            page,
            [
                evidence_by_slot.get(slot) or observe([texts[n] for n in slot.filling])
                for slot in page_slots
            ],
            article_evidence,
        )
        if article_evidence and article_evidence.isdisjoint(evidence_by_slot.values()):
            # A slot whose page count exceeds twice the number of pages without an article usually accompanies one.
            pages_without_article = layout.pages - max(
                evidence.pages for evidence in article_evidence
            )
            article = [
                slot
                for slot in article
                if slot.evidence.pages
                < max(2 * pages_without_article + 1, TEMPLATE_PAGES)
            ]
        return "\n".join(
            texts[n].text
            for n in sorted(
                n for slot in article for n in page_slots[slot.number].filling
            )
        )
