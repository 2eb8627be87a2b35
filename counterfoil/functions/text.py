"""Column functions for trimming and normalizing the free-text fields of both feeds."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

from counterfoil.schemas import EMPTY_LEDGER_CELL, EMPTY_PORTAL_FIELD

# The characters with the Unicode White_Space property.
_SPACE_CODE_POINTS = [
    0x20,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x202F,
    0x205F,
    0x3000,
]
_TAB_AND_NEWLINE_CODE_POINTS = [*range(0x09, 0x0E), 0x85, 0x2028, 0x2029]
WHITESPACE = "".join(map(chr, _SPACE_CODE_POINTS + _TAB_AND_NEWLINE_CODE_POINTS))


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` alone only removes spaces."""
    text = as_column(text)
    # Fast path: most values start and end in visible ASCII, and checking that is several times cheaper than trimming.
    raw_bytes = text.cast("binary")
    is_trimmed = raw_bytes.between(b"!", b"~") & raw_bytes.substr(-1, 1).between(
        b"!", b"~"
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def stage(field: Column | str, placeholder: str) -> Column:
    """Cast a field to a trimmed string, replacing null with ``placeholder``."""
    return coalesce(strip(as_column(field).cast("string")), lit(placeholder))


def is_missing(text: Column | str) -> Column:
    """Check whether a trimmed string is null or either feed's missing-value placeholder."""
    text = as_column(text)
    return text.isNull() | text.isin(EMPTY_PORTAL_FIELD, EMPTY_LEDGER_CELL)


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold(text: Column | str) -> Column:
    """Normalize text to uppercase ASCII letters and digits, so that comparisons ignore case and punctuation."""
    return ascii_upper(regexp_replace(text, "[^A-Za-z0-9]+", ""))


def is_valid_identifier(text: Column | str) -> Column:
    """Check that a name or number is not missing and contains at least one ASCII letter or digit."""
    return ~is_missing(text) & as_column(text).rlike("[A-Za-z0-9]")


def fold_or_null(text: Column | str) -> Column:
    """Return the normalized text, or null if it is not a valid identifier."""
    return when(is_valid_identifier(text), fold(text))


def trigrams(text: Column | str) -> Column:
    """Return the distinct three-character substrings of a string."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))
