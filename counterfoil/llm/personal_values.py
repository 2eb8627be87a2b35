"""PII types: the patterns, validation and format-preserving pseudonymization of each.

Any property of a value that a function relies on also holds for its pseudonym. Each mapping is therefore one-to-one,
and the inverse cipher reverses it.
"""

import re
from collections.abc import Iterable
from datetime import date, timedelta
from ipaddress import IPv6Address
from string import ascii_lowercase, digits

from counterfoil.llm.feistel import FeistelCipher

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)

# English month names, and the days whose ordinal suffix isn't "th".
_MONTH_NAMES = "January February March April May June July August September October November December".split()
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

_MONTH_ABBREVIATIONS = [name[:3] for name in _MONTH_NAMES]
_YEAR = r"(?:19|20)\d\d"
_MONTH_NAME = f"(?:{'|'.join(_MONTH_NAMES + _MONTH_ABBREVIATIONS)})"
_ORDINAL = "(?:st|nd|rd|th)"

# Valid ranges for IPv4 octets with one, two and three digits.
_OCTET_RANGES = range(10), range(10, 100), range(100, 256)

# Valid ranges for IPv6 groups with zero to four significant hex digits.
_HEX_GROUP_RANGES = (
    range(0x1),
    range(0x1, 0x10),
    range(0x10, 0x100),
    range(0x100, 0x1000),
    range(0x1000, 0x10000),
)
_GLOBAL_UNICAST = range(0x2000, 0x4000)

# Valid area, group and serial numbers of a US Social Security number.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Lowercase Latin-1 and Latin Extended-A letters that round-trip through a distinct uppercase form.
_ACCENTED_LETTERS = "".join(
    char
    for char in map(chr, range(0xE0, 0x180))
    if char.upper().lower() == char != char.upper()
)

# Non-ASCII letters allowed in an email address.
_EMAIL_EXTRA_LETTERS = f"{_ACCENTED_LETTERS}{_ACCENTED_LETTERS.upper()}ßı"

_ALPHABET_BY_SYMBOL = {
    symbol: alphabet
    for alphabet in (digits, ascii_lowercase, _ACCENTED_LETTERS)
    for symbol in alphabet
}


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _fill_template(
    template: str, replacements: Iterable, pattern: str = "[0-9]"
) -> str:
    """Replace each match of ``pattern`` with the next replacement, preserving punctuation and field widths."""
    replacements = iter(replacements)
    return re.sub(
        pattern, lambda match: str(next(replacements)).zfill(len(match[0])), template
    )


def _permute_digits(number: str, cipher: FeistelCipher, tweak: str) -> str:
    return "".join(cipher.permute_symbols(number, [digits] * len(number), tweak))


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to a card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the card network."""
    number = _extract_digits(value)
    if not 13 <= len(number) <= 19 or luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_digits(number[1:-1], cipher, f"card {number[0]}")
    return _fill_template(value, payload + luhn_check_digit(payload))


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in account + country)) * 100 % 97:02}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and any letters in the bank code."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if (
        not 11 <= len(account) <= 30
        or iban_check_digits(country, account) != check_digits
    ):
        return None
    number = _permute_digits(_extract_digits(account), cipher, f"iban {country}")
    return _fill_template(
        value, iban_check_digits(country, _fill_template(account, number)) + number
    )


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    fields = list(map(int, value.split("-")))
    if any(
        field not in valid_values for field, valid_values in zip(fields, _SSN_FIELDS)
    ):
        return None
    return _fill_template(
        value, cipher.permute_symbols(fields, _SSN_FIELDS, "ssn"), "[0-9]+"
    )


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a phone number.

    North American numbers map the same way with or without the leading 1. Others keep their first two digits.
    """
    number = _extract_digits(value)
    if not 8 <= len(number) <= 15:
        return None
    if value[0] == "+" and number[0] != "1":
        return _fill_template(
            value,
            number[:2] + _permute_digits(number[2:], cipher, f"phone {number[:2]}"),
        )
    national_number = number[-10:]
    alphabets = [digits] * 10
    for code_start in 0, 3:
        alphabets[code_start] = (
            digits[2:] if national_number[code_start] >= "2" else digits[:2]
        )
    return _fill_template(
        value,
        [*number[:-10], *cipher.permute_symbols(national_number, alphabets, "phone 1")],
    )


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets, alphabets = zip(
        *((int(octet), _OCTET_RANGES[len(octet) - 1]) for octet in value.split("."))
    )
    if any(octet not in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return _fill_template(
        value, cipher.permute_symbols(octets, alphabets, "ip"), "[0-9]+"
    )


def _pseudonymize_ipv6(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv6 address within the global unicast range.

    Zero groups are preserved, so the compressed and expanded forms map to the same address.
    """
    try:
        groups = IPv6Address(value).exploded.split(":")
    except ValueError:
        return None
    alphabets = [
        _GLOBAL_UNICAST,
        *(_HEX_GROUP_RANGES[len(group.lstrip("0"))] for group in groups[1:]),
    ]
    permuted = cipher.permute_symbols(
        [int(group, 16) for group in groups], alphabets, "ipv6"
    )
    formatted = _fill_template(
        value, (f"{group:x}" for group in permuted if group), "[1-9A-Fa-f][0-9A-Fa-f]*"
    )
    return formatted.upper() if value.isupper() else formatted


def _permute_date(
    original: date, cipher: FeistelCipher, month_names: list[str] = _MONTH_ABBREVIATIONS
) -> date:
    """Cycle-walk the permutation to the next date with the same field widths and day/month ambiguity."""

    def format_signature(candidate: date) -> tuple:
        return (
            candidate.day < 10,
            candidate.day <= 12,
            candidate.month < 10,
            len(month_names[candidate.month - 1]),
        )

    permuted = original
    num_days = (_LAST_DAY - _FIRST_DAY).days + 1
    while True:
        permuted = _FIRST_DAY + timedelta(
            cipher.permute((permuted - _FIRST_DAY).days, num_days, "date")
        )
        if format_signature(permuted) == format_signature(original):
            return permuted


def _pseudonymize_numeric_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a numeric date. If the year is last, parse it as day-first and fall back to month-first."""
    fields = list(map(int, re.split(r"[^0-9]", value)))
    for field_order in (
        ["year month day"]
        if value[:4].isdigit()
        else ["day month year", "month day year"]
    ):
        try:
            parsed = date(**dict(zip(field_order.split(), fields)))
        except ValueError:
            continue
        permuted = _permute_date(parsed, cipher)
        return _fill_template(
            value, (getattr(permuted, name) for name in field_order.split()), "[0-9]+"
        )
    return None


def _pseudonymize_textual_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a date with a month name, preserving the length of that name.

    As a result, only dates with a three-letter month name are guaranteed to map to the same date as their numeric form.
    """
    month_name = re.search(_MONTH_NAME, value)[0]
    month_names = (
        _MONTH_ABBREVIATIONS if month_name in _MONTH_ABBREVIATIONS else _MONTH_NAMES
    )
    day_of_month, year = map(int, re.findall("[0-9]+", value))
    try:
        parsed = date(year, month_names.index(month_name) + 1, day_of_month)
    except ValueError:
        return None
    permuted = _permute_date(parsed, cipher, month_names)
    template = re.sub(
        f"(?<=[0-9]){_ORDINAL}", _ORDINAL_SUFFIXES.get(permuted.day, "th"), value
    )
    return _fill_template(
        template.replace(month_name, month_names[permuted.month - 1]),
        (permuted.day, permuted.year),
        "[0-9]+",
    )


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    """Permute the digits, ASCII letters and accented letters of the local part, preserving case and the domain."""
    local_part, _, domain = value.lower().partition("@")
    alphabets = [_ALPHABET_BY_SYMBOL.get(symbol, symbol) for symbol in local_part]
    permuted = cipher.permute_symbols(local_part, alphabets, f"email {domain}")
    return (
        "".join(
            new.upper() if old.isupper() else new for old, new in zip(value, permuted)
        )
        + value[len(local_part) :]
    )


# Maps each PII type to its regex and a function that returns the pseudonym, or None if the value is invalid. When
# matches overlap, the type listed first takes precedence.
PII_TYPES = {
    "email": (
        rf"[\w{_EMAIL_EXTRA_LETTERS}.%+-]{{1,64}}@(?:[A-Za-z{_EMAIL_EXTRA_LETTERS}\d-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,63}}",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymize_iban,
    ),
    "ipv6_address": (
        r"[23][\dA-Fa-f]{3}:[\dA-Fa-f]{1,4}(?:::?[\dA-Fa-f]{1,4}){1,6}(?:::)?",
        _pseudonymize_ipv6,
    ),
    "date": (
        rf"{_YEAR}([-/.])\d\d?\1\d\d?|\d\d?([-/.])\d\d?\2{_YEAR}",
        _pseudonymize_numeric_date,
    ),
    "date_in_words": (
        rf"(?:\d\d?{_ORDINAL}?[ -]{_MONTH_NAME}\.?|{_MONTH_NAME}\.? \d\d?{_ORDINAL}?),?[ -]{_YEAR}",
        _pseudonymize_textual_date,
    ),
    "ip_address": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "card": (
        r"(?<!\d\.)(?<!\+)\d{4}(?:\d{9,15}|([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{4,5})",
        _pseudonymize_card,
    ),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}|\+[2-9](?:[ .-]?\d){7,14}",
        _pseudonymize_phone,
    ),
}
