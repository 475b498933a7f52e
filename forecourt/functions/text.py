"""String helpers for trimming, missing-value handling and boolean parsing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII separators. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NOT_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"

# CSV values treated as null. Matching is case-sensitive and done without trimming.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def is_missing(text: Column) -> Column:
    """Check whether ``text`` is null or empty. Whitespace-only strings do not count as missing."""
    return text.isNull() | (text == "")


def cell_value(cell: Column) -> Column:
    """Return a CSV cell unchanged, or null if it is a missing-value marker."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def capture(
    text: Column | str,
    pattern: str,
    transform: Callable[[Column], Column] | None = None,
) -> Column:
    """Extract group 1 of the first ``pattern`` match and apply ``transform`` if given; return null if no match.

    The regex is evaluated once, regardless of how often ``transform`` references its argument.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.get(F.transform(matches, transform) if transform else matches, 0)


def parse_boolean(
    text: Column, true_values: Sequence[str], false_values: Sequence[str]
) -> Column:
    """Parse a boolean using the given lower-case values, ignoring case and padding; return null if none matches."""
    normalised = F.lower(strip(text))
    return F.when(normalised.isin(*true_values), True).when(
        normalised.isin(*false_values), False
    )


def to_csv_cell(value: Column, data_type: str) -> Column:
    """Format a value of SQL type ``data_type`` as a CSV cell. Booleans are written as True and False."""
    if data_type == "boolean":
        return F.when(value, "True").when(~value, "False")
    return value.cast("string")
