"""Parse numbers, booleans and timestamps from raw strings; invalid input yields null.

Spark's casts accept more than the feed's formats allow ("12d" and "0x1p3" as numbers, "2024" as
a timestamp), so a regex extracts the valid part first. Results do not depend on the session time
zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, regexp_extract_all, when

# Accepted boolean literals, matched case-insensitively.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

_NUMBER = r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|[+-]?infinity))"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
# A UTC offset may follow a time but not a date alone, and is excluded from the capture group.
_TIMESTAMP = rf"({_DATE}(?:{_TIME_OF_DAY}|(?!{_OFFSET}))){_OFFSET}?"
# Fast path: nearly all timestamps use this format, and the cast fully validates it.
_PLAIN_TIMESTAMP = r"\A[1-9]\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+|)\z"


def _full_match_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string, ignoring surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


def _extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group, or null to avoid the per-row exception of a failed cast."""
    return get(regexp_extract_all(text, lit(_full_match_pattern(pattern)), 1), 0)


def _matches_any_word(text: Column, words: tuple[str, ...]) -> Column:
    return text.rlike(_full_match_pattern(f"(?i:{'|'.join(words)})"))


def parse_number(column: str) -> Column:
    """Parse a decimal number (optional sign, point and exponent), NaN or Infinity as a double."""
    text = col(column).cast("string")
    # Fast path: most prices start with 1-9 and end in a digit; the cast's extra formats never do.
    is_plain = text.substr(1, 1).between("1", "9") & text.substr(-1, 1).between(
        "0", "9"
    )
    return (
        when(is_plain, text)
        .otherwise(_extract_or_null(text, _NUMBER))
        .try_cast("double")
    )


def parse_flag(column: str) -> Column:
    """Parse one of :data:`TRUE_WORDS` or :data:`FALSE_WORDS` as a boolean."""
    text = col(column).cast("string")
    return (
        when(text.isin("false", "true"), text == "true")
        .when(_matches_any_word(text, FALSE_WORDS), False)
        .when(_matches_any_word(text, TRUE_WORDS), True)
    )


def parse_time(column: str) -> Column:
    """Parse an ISO date or timestamp as ``timestamp_ntz``, ignoring any UTC offset."""
    text = col(column).cast("string")
    matched = when(text.rlike(_PLAIN_TIMESTAMP), text).otherwise(
        _extract_or_null(text, _TIMESTAMP)
    )
    return matched.try_cast("timestamp_ntz")


def parse_date(column: str) -> Column:
    """Parse the date part of an ISO date or timestamp."""
    return parse_time(column).cast("date")
