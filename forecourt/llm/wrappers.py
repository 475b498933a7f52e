"""Wrapper induction: union-free regular expressions over a site's token streams (Crescenzi, Mecca and Merialdo, 2001).

The first page's token stream is the initial expression. Aligning it with the next page generalizes it at each
mismatch: differing texts become a slot, a sequence that repeats consecutively becomes a repeated group, and a
sequence present on only one side becomes optional. There is no alternation, so alignment needs no backtracking,
and a site with several layouts gets one wrapper per layout.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

import numpy as np

from forecourt.llm.html_tokens import Text, Token

SLOT, GROUP = "#text", "("
# Adjacent siblings with one of these tags count as repeats regardless of content. Others need the same structure.
ITEM_TAGS = frozenset("p li dt dd".split())
MAX_ITEM_PARTS = 64
MAX_GROUP_PARTS = 4
# An alignment that needs a larger DP table is split at a point on its optimal path, which keeps memory linear.
MAX_DP_CELLS = 1024
# A page matches a layout if the wrapper covers more than this fraction of the page's outline.
LAYOUT_SIMILARITY_THRESHOLD = 0.5


class Evidence(NamedTuple):
    """Statistics for one slot across a site's pages. The fingerprints are equal if all pages have the same content."""

    pages: int
    chars: int
    link_chars: int
    lowest_fingerprint: int
    highest_fingerprint: int

    def __add__(self, other: "Evidence") -> "Evidence":
        return Evidence(
            self.pages + other.pages,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            min(self.lowest_fingerprint, other.lowest_fingerprint),
            max(self.highest_fingerprint, other.highest_fingerprint),
        )


class Pattern:
    """A pattern tree node: an element or group with child ``parts``, or a text slot with a ``filling``.

    In a page pattern, ``filling`` is a list of indices into the page's texts. In a wrapper, it is ``Evidence``.
    ``outline`` holds the labels of the children and grandchildren, to distinguish elements with the same label.
    """

    def __init__(
        self,
        label: str,
        parts: list["Pattern"],
        filling=None,
        optional=False,
        repeated=False,
    ):
        self.label = label
        self.parts = parts
        self.filling = filling
        self.optional, self.repeated = optional, repeated
        self.tag = label.partition(" ")[0]
        self.outline = set()
        for part in parts:
            if part.tag == GROUP:
                self.outline |= part.outline
            else:
                self.outline.update(
                    [(part.label,)], ((part.label, path[0]) for path in part.outline)
                )

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        body = {SLOT: SLOT, GROUP: inner}.get(
            self.tag, f"<{self.label}>{inner}</{self.tag}>"
        )
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def slots(self) -> list["Pattern"]:
        """Return the slots in document order."""
        return (
            [self]
            if self.tag == SLOT
            else [slot for part in self.parts for slot in part.slots()]
        )

    def dumps(self, fillings: bool = True) -> str:
        """Serialize the pattern to JSON."""

        def encode(pattern: Pattern) -> list:
            filling = pattern.filling if fillings else None
            return [
                pattern.label,
                list(map(encode, pattern.parts)),
                filling,
                +pattern.optional,
                +pattern.repeated,
            ]

        return json.dumps(encode(self), separators=(",", ":"))

    @classmethod
    def loads(cls, text: str | bytes) -> "Pattern":
        """Deserialize a pattern from the JSON produced by ``dumps``."""

        def decode(
            label: str, parts: list, filling: list | None, optional: int, repeated: int
        ) -> Pattern:
            return cls(
                label,
                [decode(*part) for part in parts],
                filling and Evidence(*filling),
                optional,
                repeated,
            )

        return decode(*json.loads(text))


def _make_group(parts: list[Pattern]) -> Pattern:
    return Pattern(" ".join([GROUP, *(part.label for part in parts)]), parts)


def _is_repeat(first: Pattern, second: Pattern) -> bool:
    if first.label != second.label:
        return False
    return first.outline == second.outline or (
        first.tag in ITEM_TAGS and len(first.parts) < MAX_ITEM_PARTS
    )


def _similarity(first: Pattern, second: Pattern) -> float:
    overlap = len(first.outline & second.outline)
    return (overlap + 0.1) / (len(first.outline) + len(second.outline) - overlap + 0.1)


def _collapse_trailing_repeat(parts: list[Pattern]) -> None:
    """If a suffix of ``parts`` repeats the preceding sequence or group, merge both into a repeated group in place."""
    for size in range(2, min(MAX_GROUP_PARTS + 1, len(parts))):
        suffix, prev_part = parts[-size:], parts[-size - 1]
        preceding = (
            prev_part.parts if prev_part.tag == GROUP else parts[-2 * size : -size]
        )
        if (
            len(preceding) == size
            and all(map(_is_repeat, preceding, suffix))
            and all(part.tag != GROUP for part in suffix)
        ):
            group = prev_part if prev_part.tag == GROUP else _make_group(preceding)
            generalize_wrapper(group, _make_group(suffix))
            group.repeated = True
            parts[-size - (1 if group is prev_part else size) :] = [group]
            return


def _collapse_repeats(parts: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repeats among siblings: first single parts, then multi-part sequences."""
    deduplicated, collapsed = [], []
    for part in parts:
        if deduplicated and _is_repeat(deduplicated[-1], part):
            generalize_wrapper(deduplicated[-1], part)
            deduplicated[-1].repeated = True
        else:
            deduplicated.append(part)
    for part in deduplicated:
        collapsed.append(part)
        _collapse_trailing_repeat(collapsed)
    return collapsed


def build_page_pattern(tokens: Iterable[Token]) -> tuple[Pattern, list[Text]]:
    """Return a page's pattern and the texts that its slots index into. Elements without text are omitted."""
    texts, open_elements = [], [("page", [])]
    for token in tokens:
        if isinstance(token, str):
            open_elements.append((token, []))
        elif token:
            open_elements[-1][1].append(Pattern(SLOT, [], [len(texts)]))
            texts.append(token)
        else:
            label, parts = open_elements.pop()
            if parts:
                open_elements[-1][1].append(
                    Pattern(
                        label, _collapse_repeats(parts) if len(parts) > 1 else parts
                    )
                )
    label, parts = open_elements.pop()
    return Pattern(label, _collapse_repeats(parts)), texts


def _apply_matching_groups(
    parts: list[Pattern], other_parts: list[Pattern]
) -> list[Pattern]:
    """Group each ungrouped sequence in ``parts`` whose labels match a group in ``other_parts``."""
    groups = {
        other.label: [part.label for part in other.parts]
        for other in other_parts
        if other.tag == GROUP
    }
    for labels in groups.values():
        regrouped = []
        for part in parts:
            regrouped.append(part)
            if (
                part.label == labels[-1]
                and [member.label for member in regrouped[-len(labels) :]] == labels
            ):
                regrouped[-len(labels) :] = [_make_group(regrouped[-len(labels) :])]
        parts = regrouped
    return parts


def _lcs_pairs_dp(
    left: list[Pattern], right: list[Pattern]
) -> Iterator[tuple[Pattern, Pattern]]:
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_part in reversed(list(enumerate(left))):
        for j, right_part in reversed(list(enumerate(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if left_part.label == right_part.label:
                scores[i][j] = max(
                    scores[i][j],
                    scores[i + 1][j + 1] + _similarity(left_part, right_part),
                )
    i = j = 0
    while i < len(left) and j < len(right):
        if scores[i][j] == scores[i + 1][j]:
            i += 1
        elif scores[i][j] == scores[i][j + 1]:
            j += 1
        else:
            yield left[i], right[j]
            i, j = i + 1, j + 1


def _prefix_scores(left: list[Pattern], right: list[Pattern]) -> np.ndarray:
    """Return the best alignment score of ``left`` against each prefix of ``right``."""
    indices_by_structure = defaultdict(lambda: defaultdict(list))
    for index, right_part in enumerate(right):
        indices_by_structure[right_part.label][frozenset(right_part.outline)].append(
            index
        )

    @lru_cache(64)
    def compute_similarities(part: Pattern) -> np.ndarray:
        row = np.zeros(len(right))
        for indices in indices_by_structure[part.label].values():
            row[indices] = _similarity(part, right[indices[0]])
        return row

    scores, canonical = np.zeros(len(right) + 1), {}
    for part in left:
        match_scores = scores[:-1] + compute_similarities(
            canonical.setdefault((part.label, frozenset(part.outline)), part)
        )
        scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], match_scores))
    return scores


def _common_prefix_pairs(
    left: list[Pattern], right: list[Pattern]
) -> list[tuple[Pattern, Pattern]]:
    return list(
        takewhile(
            lambda pair: pair[0].label == pair[1].label and _similarity(*pair) == 1,
            zip(left, right),
        )
    )


def _lcs_pairs(
    left: list[Pattern], right: list[Pattern]
) -> Iterator[tuple[Pattern, Pattern]]:
    """Yield the pairs of the similarity-weighted LCS of the labels (Hirschberg, 1975), in no particular order."""
    common_labels = {part.label for part in left} & {part.label for part in right}
    left, right = (
        [part for part in side if part.label in common_labels] for side in (left, right)
    )
    for _ in ("end", "start"):
        left, right = left[::-1], right[::-1]
        anchors = _common_prefix_pairs(left, right)
        yield from anchors
        left, right = left[len(anchors) :], right[len(anchors) :]
    if len(left) < 2 or len(left) * len(right) <= MAX_DP_CELLS:
        yield from _lcs_pairs_dp(left, right)
        return
    head = left[: len(left) // 2]
    tail = left[len(left) // 2 :]
    split = np.argmax(
        _prefix_scores(head, right) + _prefix_scores(tail[::-1], right[::-1])[::-1]
    )
    yield from _lcs_pairs(head, right[:split])
    yield from _lcs_pairs(tail, right[split:])


def _align(
    left: list[Pattern], right: list[Pattern]
) -> Iterator[tuple[Pattern | None, Pattern | None]]:
    """Align two sibling lists and yield the pairs in order. Unmatched parts are paired with None."""
    if len(left) == len(right) and all(map(_is_repeat, left, right)):
        yield from zip(left, right)
        return
    left, right = _apply_matching_groups(left, right), _apply_matching_groups(
        right, left
    )
    matches = dict(_lcs_pairs(left, right))
    right_iter = iter(right)
    for left_part in left:
        match = matches.get(left_part)
        while match and (right_part := next(right_iter)) is not match:
            yield None, right_part
        yield left_part, match
    yield from ((None, right_part) for right_part in right_iter)


def generalize_wrapper(wrapper: Pattern, sample: Pattern) -> None:
    """Generalize ``wrapper`` in place to also match everything ``sample`` matches. ``sample`` must not be reused."""
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    if wrapper.tag == SLOT:
        wrapper.filling += sample.filling
        return
    parts = []
    for wrapper_part, sample_part in _align(wrapper.parts, sample.parts):
        parts.append(wrapper_part or sample_part)
        if wrapper_part and sample_part:
            generalize_wrapper(wrapper_part, sample_part)
        else:
            parts[-1].optional = True
    wrapper.parts = parts
    wrapper.outline |= sample.outline


def match_slots(wrapper: Pattern, page: Pattern) -> Iterator[tuple[Pattern, Evidence]]:
    """Yield each slot of ``page`` that matches a slot in ``wrapper``, along with the wrapper's evidence for it."""
    if page.tag == SLOT:
        yield page, wrapper.filling
        return
    for wrapper_part, page_part in _align(wrapper.parts, page.parts):
        if wrapper_part and page_part:
            yield from match_slots(wrapper_part, page_part)


class Layout(NamedTuple):
    """A wrapper and the number of pages it was inferred from."""

    wrapper: Pattern
    pages: int

    def fit(self, page: Pattern) -> tuple[float, float]:
        """Return the fraction of the page's outline that the wrapper covers, and their similarity as a tiebreaker."""
        return len(self.wrapper.outline & page.outline) / (
            len(page.outline) or 1
        ), _similarity(self.wrapper, page)


def merge_layouts(samples: Iterable[Layout], max_layouts: int) -> list[Layout]:
    """Merge each sample into its best-matching layout. Unmatched samples start new layouts, up to ``max_layouts``."""
    layouts = []
    for sample in samples:
        (coverage, _), best_index = max(
            ((layout.fit(sample.wrapper), i) for i, layout in enumerate(layouts)),
            default=((0, 0), 0),
        )
        if coverage <= LAYOUT_SIMILARITY_THRESHOLD and len(layouts) < max_layouts:
            layouts.append(sample)
        else:
            wrapper, page_count = layouts[best_index]
            generalize_wrapper(wrapper, sample.wrapper)
            layouts[best_index] = Layout(wrapper, page_count + sample.pages)
    return layouts
