"""All personal data and secrets here are made up for the test, or are the public examples of their standards."""

import re
from collections import Counter
from datetime import date, datetime
from ipaddress import ip_address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterfoil.llm.feistel import FeistelCipher
from counterfoil.llm.pseudonyms import (
    find_and_pseudonymize,
    pseudonymize_documents,
    pseudonymize_text,
    restore_documents,
)
from counterfoil.llm.queries import (
    SECRET_CONFIG_KEY,
    get_pseudonym_secret,
    pseudonymized_texts,
)
from counterfoil.session import configured
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)
from tests.support.spark import to_multiset, records

SECRET = "made up for the test"
CIPHER = FeistelCipher(SECRET)
INVERSE = FeistelCipher(SECRET, inverse=True)

PII_EXAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "ssn": ["219-09-9999"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "(202) 555 0143",
        "+12025550143",
        "+44 20 7946 0958",
    ],
    "ip_address": ["192.0.2.41", "203.0.113.255"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "3/7/1985", "1985-12-3"],
    "date_in_words": [
        "3 March 1985",
        "March 3, 1985",
        "29-Feb-1984",
        "Oct. 21st, 2001",
        "1st August 1999",
    ],
    "email": ["Jo.doe+7@mail.example.com"],
}


def changed(value, cipher=CIPHER):
    return pseudonymize_text(value, cipher)[0]


def layout(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(number):
    reversed_digits = list(map(int, number[::-1]))
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


@pytest.mark.parametrize("size", [1, 2, 10, 256, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    assert sorted(
        CIPHER.permute(value, size, "tweak") for value in range(size)
    ) == list(range(size))
    assert all(
        INVERSE.permute(CIPHER.permute(value, size, "tweak"), size, "tweak") == value
        for value in range(size)
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in PII_EXAMPLES.items() for value in values],
)
def test_pseudonym_preserves_format_and_depends_only_on_value_and_secret(kind, value):
    text, spans = pseudonymize_text(f"é 12, {value}. End", CIPHER)
    assert text == f"é 12, {changed(value)}. End" and spans == [
        (kind, 6, 6 + len(value))
    ]
    assert layout(changed(value)) == layout(value)
    assert len({value, changed(value), changed(value, FeistelCipher("another"))}) == 3
    assert changed(changed(value), INVERSE) == value


def test_pseudonyms_are_valid_values():
    assert all(
        passes_luhn(extract_digits(changed(value))) for value in PII_EXAMPLES["card"]
    )
    for value in PII_EXAMPLES["iban"]:
        iban = changed(value).replace(" ", "")
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert (
        len({ip_address(changed(f"198.51.100.{host}")) for host in range(256)}) == 256
    )
    assert (
        len(
            {
                date.fromisoformat(changed(str(date.fromordinal(730_000 + day))))
                for day in range(400)
            }
        )
        == 400
    )


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(changed("4111 1111 1111 1111")) == changed("4111111111111111")
    assert (
        len(
            {
                extract_digits(changed(value))[-10:]
                for value in PII_EXAMPLES["phone"][:4]
            }
        )
        == 1
    )
    assert changed("29.02.1984").split(".")[::-1] == changed("1984-02-29T10:00")[
        :10
    ].split("-")
    assert changed("JO@EXAMPLE.COM").lower() == changed("jo@example.com")


@pytest.mark.parametrize(
    "layouts",
    [("%d/%m/%Y", "%m/%d/%Y"), ("%-d.%-m.%Y", "%d.%m.%Y"), ("%-d %B %Y", "%-d %b %Y")],
)
def test_ambiguous_date_formats_do_not_collide(layouts):
    values = {
        date.fromordinal(730_000 + day).strftime(fmt)
        for day in range(731)
        for fmt in layouts
    }
    for value in values:
        pseudonym = changed(value)
        assert (
            layout(pseudonym) == layout(value) and changed(pseudonym, INVERSE) == value
        )


def test_textual_dates_map_consistently_and_invalid_dates_are_ignored():
    assert datetime.strptime(changed("3 March 1985"), "%d %B %Y") == datetime.strptime(
        changed("March 3, 1985"), "%B %d, %Y"
    )
    assert datetime.strptime(
        changed("29-Feb-1984"), "%d-%b-%Y"
    ) == datetime.fromisoformat(changed("1984-02-29"))
    assert pseudonymize_text("30 February 1984, in May 1999", CIPHER)[1] == []


def test_equivalent_ipv6_notations_map_to_same_address():
    notations = [
        "2001:db8:a3::8a2e:370:7334",
        "2001:0DB8:00A3:0000:0000:8A2E:0370:7334",
    ]
    (pseudonym,) = {ip_address(changed(value)) for value in notations}
    assert pseudonym != ip_address(notations[0])
    for value in notations:
        text, spans = pseudonymize_text(f"[{value}]:80", CIPHER)
        assert (
            spans == [("ipv6_address", 1, 1 + len(value))]
            and changed(text, INVERSE) == f"[{value}]:80"
        )
    assert pseudonymize_text("x[2000::2], y[2000:3000:2], 12:30:45", CIPHER)[1] == []


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("", "BE68 5390 0754 7034", " EUR"),
        ("", "BE68 5390 0754 7034", " 2024 PAID"),
        ("2024 ", "4111 1111 1111 1111", ""),
        ("AB12 ", "DE89 3704 0044 0532 0130 00", ""),
    ],
)
def test_detects_pii_next_to_similar_tokens(before, value, after):
    assert (
        changed(value) != value
        and changed(before + value + after) == before + changed(value) + after
    )


def test_invalid_values_and_ordinary_numbers_are_unchanged():
    text = "4111111111111112, 1.2.3.4.5, 256.1.1.1, 2023-02-30, 666-12-3456, GB83WEST12345698765432, v4.0, 1999, @home"
    assert pseudonymize_text(text, CIPHER) == (text, [])


def test_replaces_adjacent_and_distant_values():
    values = [
        "192.0.2.41",
        "+1 (202) 555-0143",
        "4111111111111111",
        "jo@example.com",
        "1984-02-29",
    ] * 2
    for separator in " ", f" {generate_text(150, 0)} ", f" {generate_text(300, 0)} ":
        assert changed(separator.join(values)) == separator.join(map(changed, values))


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*sum(PII_EXAMPLES.values(), []), *"0 .-/@+(a٣"]), max_size=8
    ).map("".join)
)
def test_preserves_format_of_random_input(text):
    assert layout(changed(text)) == layout(text)


def test_preserves_edge_case_rows_and_scans_long_text_to_end(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(30_000, 1) + " 192.0.2.41"),
        (2, "192.0.2.41"),
    ]
    result_df = find_and_pseudonymize(documents(spark, rows), SECRET).drop("spans")
    assert to_multiset(result_df) == Counter(
        (doc_id, text and changed(text), int(doc_id in (1, 2)))
        for doc_id, text, *_ in rows
    )
    assert find_and_pseudonymize(documents(spark, []), SECRET).isEmpty()


def test_job_replaces_all_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    original_texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    with configured(spark, {SECRET_CONFIG_KEY: SECRET}):
        result_df = pseudonymized_texts(spark, sample_dir)
    rows = records(result_df)
    assert sum(
        row.n_replaced for row in rows
    ) > 50 and "Exchange" not in get_physical_plan(result_df)
    for row in rows:
        for value in pii_pattern.findall(original_texts[row.doc_id]):
            assert (value in row.text) == (value.isdigit() and not passes_luhn(value))
        assert pii_pattern.split(row.text) == pii_pattern.split(
            original_texts[row.doc_id]
        )


def test_corpus_round_trips_with_same_secret(spark, sample_dir):
    docs_df = documents(
        spark,
        [
            *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
            *make_edge_case_rows(),
        ],
    ).drop("tags")
    pseudonymized_df = pseudonymize_documents(docs_df, SECRET)
    assert (
        to_multiset(pseudonymized_df)
        != to_multiset(restore_documents(pseudonymized_df, SECRET))
        == to_multiset(docs_df)
    )


def test_warns_when_secret_is_missing(spark):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        get_pseudonym_secret(spark)


# The email addresses and the secret are synthetic.
@pytest.mark.parametrize(
    "address", ["josé@example.com", "Łukasz.Weiß@example.org", "anna@bücher.example"]
)
def test_non_ascii_emails_are_fully_pseudonymized_and_round_trip(address):
    text = f"Écrivez à {address}, merci."
    secret = "not a real secret"
    pseudonymized, spans = pseudonymize_text(text, FeistelCipher(secret))
    assert (
        spans == [("email", 10, 10 + len(address))]
        and address.partition("@")[0] not in pseudonymized
    )
    for old_char, new_char in zip(text, pseudonymized, strict=True):
        assert (len(new_char.encode()), new_char.isupper()) == (
            len(old_char.encode()),
            old_char.isupper(),
        )
    assert (
        pseudonymize_text(pseudonymized, FeistelCipher(secret, inverse=True))[0] == text
    )
