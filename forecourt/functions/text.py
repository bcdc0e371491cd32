"""String predicates and comparison keys. Stored values are never trimmed or case-folded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    trim,
    upper,
    when,
)

from forecourt.functions.columns import as_column

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_filled(text: Column | str) -> Column:
    """Check that text is not null, empty or only spaces. A tab counts as content."""
    return isnotnull(text) & (trim(text) != "")


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII.
    is_trimmed = text.substr(1, 1).between("!", "~") & text.substr(-1, 1).between(
        "!", "~"
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def has_visible_text(text: Column | str) -> Column:
    """Check for any character other than Unicode whitespace; stricter than :func:`is_filled`."""
    return isnotnull(text) & (strip_whitespace(text) != "")


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name for use as a comparison key."""
    return lower(strip_whitespace(name))


def normalize_vin(vin: Column | str) -> Column:
    """Uppercase a VIN, keeping only ASCII letters and digits."""
    vin = as_column(vin)
    normalized = upper(regexp_replace(vin, "[^A-Za-z0-9]+", ""))
    return when(vin.rlike(r"\A[0-9A-Z]*+\z"), vin).otherwise(normalized)
