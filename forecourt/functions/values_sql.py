"""DuckDB equivalents of the column expressions, used in the reference SQL that queries are tested against."""

from forecourt.functions.text import MISSING_MARKERS

SPACE = r"[\t-\r\x1c-\x1f\x85\pZ]"
PADDING = r"[\t-\r\x85\pZ]"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(text: str, whitespace: str = SPACE) -> str:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def cell(text: str) -> str:
    """Trim a CSV cell, or return null if it is a missing-value marker."""
    return f"CASE WHEN {text} NOT IN {MISSING_MARKERS} THEN {strip(text)} END"


def extract_number_text(text: str) -> str:
    """Return already-trimmed ``text`` if it is a finite decimal number, otherwise null."""
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER}') AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN {text} END"


def extract_number_text_lenient(text: str) -> str:
    """Like ``extract_number_text``, but retry with only the digits, decimal points and minus signs in ``text``."""
    filtered = f"regexp_replace({text}, '[^0-9.-]', '', 'g')"
    return f"coalesce({extract_number_text(text)}, {extract_number_text(filtered)})"


def parse_integer(text: str, data_type: str) -> str:
    """Parse already-trimmed ``text`` as an integer type if it has no decimal point or exponent."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {data_type}) END"


def to_decimal(number: str, data_type: str) -> str:
    """Round a numeric string to ``data_type``; return null on overflow."""
    return f"TRY_CAST(TRY_CAST(if(abs({number}::DOUBLE) < 1e-15, '0', {number}) AS DECIMAL(38,18)) AS {data_type})"


def parse_whole_number(text: str) -> str:
    """Parse already-trimmed ``text`` as a bigint if it is a whole number in any notation."""
    number = f"({extract_number_text(text)})"
    return f"CASE WHEN {number}::DOUBLE % 1 = 0 THEN {to_decimal(number, 'BIGINT')} END"


def listing_id(url: str) -> str:
    """Extract the listing id after '/item/' in a URL."""
    return f"TRY_CAST(regexp_extract({url}, '/item/([0-9]+)', 1) AS BIGINT)"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def rounded_mean(value: str) -> str:
    """Compute the exact mean of values with a scale of at most two, rounded to two places, half away from zero."""
    total_cents = f"sum(({value})::DECIMAL(30,2) * 100)::HUGEINT"
    mean_cents = f"sign({total_cents}) * ((2 * abs({total_cents}) + count({value})) // (2 * nullif(count({value}), 0)))"
    return f"(({mean_cents})::DECIMAL(30,0) * 0.01)::DECIMAL(14,2)"
