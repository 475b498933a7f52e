"""Numeric parsing and exact means.

Spark's casts are both too lenient ('2d', 'NaN', hexadecimal) and too strict ('17.0' as an integer),
so text is validated against a regex before casting. These functions never raise on invalid values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import SPACE, capture

_DECIMAL = r"([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
_NUMBER = rf"\A{SPACE}*+{_DECIMAL}{SPACE}*+\z"
# Scraped numbers may be padded with Unicode whitespace but, unlike CSV cells, not with ASCII separators.
_SCRAPED_NUMBER = rf"\A\p{{IsWhite_Space}}*+{_DECIMAL}\p{{IsWhite_Space}}*+\z"
_INTEGER = r"\A\p{IsWhite_Space}*+([+-]?[0-9]++)\p{IsWhite_Space}*+\z"
# Fits any bigint, plus 19 fractional digits.
_WIDE_DECIMAL = "decimal(38,19)"


def _is_finite(digits: Column) -> Column:
    return F.abs(digits.cast("double")) < float("inf")


def extract_number_text(text: Column, pattern: str = _NUMBER) -> Column:
    """Extract a finite ASCII decimal verbatim, including sign and exponent; return null if invalid."""
    return capture(text, pattern, lambda digits: F.when(_is_finite(digits), digits))


def extract_number_text_lenient(text: Column) -> Column:
    """Like ``extract_number_text``, but retry with only digits, decimal points and minus signs to ignore units."""
    return F.coalesce(
        extract_number_text(text),
        extract_number_text(F.regexp_replace(text, r"[^0-9.\-]", "")),
    )


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double; return null if invalid."""
    return extract_number_text(text, _SCRAPED_NUMBER).cast("double")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer with no decimal point or exponent as ``data_type``; return null if invalid or out of range."""
    return capture(text, _INTEGER).try_cast(data_type)


def to_decimal(digits: Column, data_type: str) -> Column:
    """Cast ``extract_number_text`` output to ``data_type``, rounding half away from zero; return null on overflow."""
    # Handle extreme exponents first, because the cast would expand all their digits.
    magnitude = F.abs(digits.cast("double"))
    return (
        F.when(magnitude < 1e-30, "0")
        .when(magnitude < 1e30, digits)
        .try_cast(data_type)
    )


def parse_whole(text: Column) -> Column:
    """Parse a whole number in any notation ('17', '17.0', '1.7e1') as a bigint; return null if invalid."""

    def cast_if_integral(digits: Column) -> Column:
        decimal_value = to_decimal(digits, _WIDE_DECIMAL)
        is_underflow = (decimal_value == 0) & digits.rlike("^[^eE]*[1-9]")
        return F.when(
            (decimal_value % 1 == 0) & ~is_underflow, decimal_value.try_cast("bigint")
        )

    return F.coalesce(
        parse_integer(text, "bigint"), capture(text, _NUMBER, cast_if_integral)
    )


def round_half_even(digits: Column) -> Column:
    """Convert ``extract_number_text`` output to a bigint, rounding half to even; return null on overflow."""
    return F.bround(to_decimal(digits, _WIDE_DECIMAL)).try_cast("bigint")


def exact_mean(value: Column | str) -> Column:
    """Compute the mean of decimals to 16 places. The lower scale of Spark's ``avg`` causes double-rounding errors."""
    return F.try_divide(F.sum(value), F.count(value))


def mean(value: Column | str) -> Column:
    """Compute the mean of decimals as a double, using their exact sum."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def rounded_mean(value: Column | str) -> Column:
    """Compute the mean of decimals, rounded once to two places, half away from zero."""
    return exact_mean(value).cast("decimal(14,2)")


def to_cents(price: Column | str) -> Column:
    """Convert a stored price to integer cents."""
    return ((F.col(price) if isinstance(price, str) else price) * 100).cast("bigint")
