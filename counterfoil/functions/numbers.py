"""Fuzzy matching rules for ledger and portal invoice numbers.

Manual data entry drops prefixes, adds zeros and appends suffixes, so the rules are deliberately loose.
They are only applied to candidate pairs that already match on supplier and, at least approximately,
on date and total. All rules are case-sensitive and expect the ledger number without its suffix.
"""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    startswith,
    substr,
    substring_index,
    transform,
    when,
)

from counterfoil.functions.text import as_column

SUFFIX_SEPARATOR = " / "


def clean_ledger_number(invoice_number: Column | str) -> Column:
    """Remove the suffix added during data entry: ``101 / 1-Apr`` becomes ``101``."""
    return substring_index(invoice_number, SUFFIX_SEPARATOR, 1)


def strip_leading_zeros(number: Column | str) -> Column:
    """Remove leading zeros. An all-zero number becomes an empty string."""
    return ltrim(number, lit("0"))


def number_segment(number: Column | str, position: int) -> Column:
    """Return the first (``1``) or last (``-1``) slash-delimited segment, or the whole number if it has no slash."""
    if position not in (1, -1):
        raise ValueError(f"which must be 1 or -1, not {position}")
    return substring_index(number, "/", position)


def unpadded_segment(number: Column | str, position: int) -> Column:
    """Return the first or last segment without leading zeros."""
    return strip_leading_zeros(number_segment(number, position))


def first_digit_run(number: Column | str) -> Column:
    """Extract the first sequence of ASCII digits, including leading zeros, or null if there is none."""
    return regexp_substr(number, lit("[0-9]+"))


def number_layout(number: Column | str) -> Column:
    """Collapse each run of uppercase, lowercase or digits to one placeholder: ``AB/23-24/07`` becomes ``A/9-9/9``."""
    for pattern, placeholder in (("[A-Z]+", "A"), ("[a-z]+", "a"), ("[0-9]+", "9")):
        number = regexp_replace(number, pattern, placeholder)
    return number


def literal_runs(portal_number: Column | str) -> Column:
    """Extract the literal substrings between wildcards. A ledger number needs all of them for a ``contains`` match."""
    literals = regexp_extract_all(
        concat(portal_number, lit("%")), lit(r"(?s)(?:[^%_\\]++|\\.)++"), 0
    )
    return transform(
        literals, lambda literal: regexp_replace(literal, r"(?s)\\(.)", "$1")
    )


def _containment_regex(portal_number: Column) -> Column:
    """Translate the ``LIKE`` pattern ``%number%`` into a regular expression.

    ``LIKE`` itself fails on a backslash before an ordinary character, and takes exponential time on
    a number with many ``%`` wildcards. Here each ``%`` opens an atomic group to prevent backtracking.
    """
    quoted = regexp_replace(
        concat(portal_number, lit("%")), r"(?s)\\(.)|([^%_])", r"\\Q$1$2\\E"
    )
    underscores_replaced = regexp_replace(quoted, r"_(?!\\E)", ".")
    wildcards_replaced = regexp_replace(underscores_replaced, r"%(?!\\E)", ")(?>.*?")
    return concat(lit(r"(?s)\A(?>.*?"), wildcards_replaced, lit(r"\z)"))


def match_unpadded(ledger_number: Column | str, portal_number: Column | str) -> Column:
    """Match numbers that are equal ignoring leading zeros, e.g. ``0042`` and ``42``."""
    return strip_leading_zeros(ledger_number) == strip_leading_zeros(portal_number)


def match_first_segment(
    ledger_number: Column | str, portal_number: Column | str
) -> Column:
    """Match on the segment before the first slash, ignoring leading zeros, e.g. ``7/A`` and ``7``."""
    return unpadded_segment(ledger_number, 1) == unpadded_segment(portal_number, 1)


def match_last_segment(
    ledger_number: Column | str, portal_number: Column | str
) -> Column:
    """Match on the unpadded last segment, e.g. ``15`` and ``AB/015``. Also matches ``5/23-24`` and ``6/23-24``."""
    return unpadded_segment(ledger_number, -1) == unpadded_segment(portal_number, -1)


def match_contains(ledger_number: Column | str, portal_number: Column | str) -> Column:
    """Match if the ledger number contains the portal number, e.g. ``INV-55-A`` and ``55``.

    In the portal number, ``_`` matches any single character, ``%`` matches any sequence of characters,
    and a backslash escapes the next character.
    """
    ledger_number = as_column(ledger_number)
    portal_number = as_column(portal_number)
    is_pattern = (
        portal_number.contains("_")
        | portal_number.contains("%")
        | portal_number.contains("\\")
    )
    matches_pattern = regexp_like(ledger_number, _containment_regex(portal_number))
    return when(is_pattern, matches_pattern).otherwise(
        ledger_number.contains(portal_number)
    )


def match_digit_prefix(
    ledger_number: Column | str, portal_number: Column | str
) -> Column:
    """Match if the ledger number starts with the portal number's first digit sequence, e.g. ``77-B`` and ``AB77``.

    Return null if the portal number has no digits.
    """
    return startswith(ledger_number, first_digit_run(portal_number))


RULES: dict[str, Callable[[Column | str, Column | str], Column]] = {
    "unpadded": match_unpadded,
    "first_segment": match_first_segment,
    "last_segment": match_last_segment,
    "contains": match_contains,
    "digit_prefix": match_digit_prefix,
}
ALL_RULES = tuple(RULES)


def validate_rules(rules: Iterable[str]) -> tuple[str, ...]:
    """Return the selected rule names, cheapest first. Raise ``ValueError`` for unknown names or an empty selection."""
    selected = set(rules)
    if not selected or not selected <= set(RULES):
        raise ValueError(
            f"choose one or more of {', '.join(RULES)}; got {sorted(selected)}"
        )
    return tuple(name for name in RULES if name in selected)


def numbers_match(
    ledger_number: Column | str,
    portal_number: Column | str,
    rules: Iterable[str] = ALL_RULES,
) -> Column:
    """Check whether any selected rule matches. Like ``digit_prefix``, this may return null instead of false."""
    return reduce(
        operator.or_,
        (RULES[name](ledger_number, portal_number) for name in validate_rules(rules)),
    )


def numbers_agree(ledger_number: Column | str, portal_number: Column | str) -> Column:
    """Apply the secondary number check that determines whether a pair needs manual review. Never returns null.

    Unlike ``numbers_match``, this rejects null and empty numbers, does not support wildcards, and
    compares everything after the first slash rather than just the last segment.
    """
    ledger_number = as_column(ledger_number)
    portal_number = as_column(portal_number)

    def after_first_slash(number: Column) -> Column:
        return strip_leading_zeros(substr(number, instr(number, "/") + 1))

    is_similar = (
        match_first_segment(ledger_number, portal_number)
        | (after_first_slash(ledger_number) == after_first_slash(portal_number))
        | ledger_number.contains(portal_number)
        | match_digit_prefix(ledger_number, portal_number)
    )
    return coalesce(
        (ledger_number != "") & (portal_number != "") & is_similar, lit(False)
    )
