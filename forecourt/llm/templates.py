"""Normalize texts to templates: no case or punctuation, and typed placeholders for numbers, names and units."""

import re

import numpy as np
import xxhash

# A token is the hash of its case-folded text, with its kind in the two lowest bits.
WORD, NUMBER, NAME, UNIT = range(4)
KIND_MASK = np.uint64(3)

# Matches numbers, runs of letters and unit symbols.
TOKEN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+|[$€£¥%°]")

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency and proportion. Regular units form their plural with -s.
REGULAR_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound lb
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro degree
""".split()
OTHER_UNITS = "mm cm km inch inches foot feet ft mg kg oz ml sec min hr mph kph usd eur yen percent $ € £ ¥ % °".split()

# Gendered pronouns change with the name they refer to, so map them to a canonical form by grammatical role.
PRONOUNS = {
    "she": "he",
    "her": "him",
    "his": "him",
    "hers": "him",
    "herself": "himself",
}

# English words that are capitalised only because they start a sentence.
SENTENCE_STARTERS = """
    a after all also an and are as at before but by calculate can compute did do does during each every find for from
    given how i if in is it its let no now of on or so solve some suppose that the their then there these they this
    to was we what when where which while who why with you
""".split()

TOKEN_KINDS = {
    **dict.fromkeys([*SENTENCE_STARTERS, *PRONOUNS.values()], WORD),
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
    **dict.fromkeys(
        [*REGULAR_UNITS, *(unit + "s" for unit in REGULAR_UNITS), *OTHER_UNITS], UNIT
    ),
}


def typed_tokens(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened tokens of ``words`` and the count per word. Unknown title-case words count as names."""
    tokens, sizes = [], []
    for word in words:
        parts = [word] if word.isalpha() else TOKEN.findall(word)
        sizes.append(len(parts))
        for part in parts:
            normalized = part.casefold()
            normalized = PRONOUNS.get(normalized, normalized)
            kind = TOKEN_KINDS.get(
                normalized,
                NAME if part.istitle() else NUMBER if part[0].isdigit() else WORD,
            )
            tokens.append(xxhash.xxh3_64_intdigest(normalized.encode()) & ~3 | kind)
    return np.array(tokens, np.uint64), np.array(sizes, np.int64)


def merge_value_tokens(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each run of numbers, names or units within a text into one token, e.g. 'twenty five' or 'Mary Ann'."""
    kinds = tokens & KIND_MASK
    is_run_start = np.ones(len(tokens) + 1, bool)
    is_run_start[1:-1] = (kinds[1:] == WORD) | (kinds[1:] != kinds[:-1])
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start[:-1])
    return np.add.reduceat(to_literal_tokens(tokens), starts) | kinds[
        starts
    ], np.searchsorted(starts, offsets)


def to_literal_tokens(tokens: np.ndarray) -> np.ndarray:
    """Clear the kind bits so that tokens compare by their text alone."""
    return tokens & ~KIND_MASK


def to_template_tokens(tokens: np.ndarray) -> np.ndarray:
    """Replace each number, name and unit token with the placeholder for its kind."""
    kinds = tokens & KIND_MASK
    return np.where(kinds == WORD, tokens, kinds)
