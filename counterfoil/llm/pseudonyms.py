"""Format-preserving pseudonymization of PII.

Each value that passes validation for its type is mapped to a valid value of the same format by a keyed permutation:
card numbers still pass the Luhn check, and dates remain valid dates. Equal values get the same pseudonym in every
document regardless of punctuation, and distinct values get distinct pseudonyms. No mapping table is stored, so no
shuffle is needed and only the secret has to be protected.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from counterfoil.llm.arrays import slice_batch
from counterfoil.llm.corpus import doc_id
from counterfoil.llm.feistel import FeistelCipher
from counterfoil.llm.personal_values import PII_TYPES

_RESULT_SCHEMA = "text string, spans array<struct<kind: string, begin: int, end: int>>"

# A match can't start or end inside a longer alphanumeric run, except that a time may follow a date.
_PII_PATTERNS = {
    kind: re.compile(
        rf"(?<![A-Za-z\d])(?:{pattern})(?:(?![A-Za-z\d])|(?=T\d\d:))", re.ASCII
    )
    for kind, (pattern, _) in PII_TYPES.items()
}

# Prefilter: every PII value contains a digit or "@" and extends no further from one than the longest email domain.
_CLUE, _REACH = "[0-9@]", 600
_CANDIDATE_REGION_PATTERN = re.compile(
    f"{_CLUE}(?:[^0-9@]{{0,{2 * _REACH}}}+{_CLUE})*+"
)


def _pseudonymize_longest_valid_prefix(
    match: re.Match, kind: str, cipher: FeistelCipher
) -> str | None:
    """Pseudonymize the longest valid prefix of a match, since a greedy match may include the following words."""
    _, pseudonymize = PII_TYPES[kind]
    while match:
        if pseudonym := pseudonymize(match[0], cipher):
            return pseudonym
        match = _PII_PATTERNS[kind].match(match[0].rpartition(" ")[0])
    return None


def _find_pii_in_range(
    text: str, start: int, stop: int, cipher: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    """Yield the span, type and pseudonym of each PII value, including values that start inside a rejected match."""
    covered = bytearray(stop - start)
    for kind, pattern in _PII_PATTERNS.items():
        position = start
        while match := pattern.search(text, position, stop):
            pseudonym = _pseudonymize_longest_valid_prefix(match, kind, cipher) or ""
            begin = match.start()
            end = match.start() + len(pseudonym)
            if pseudonym and not any(covered[begin - start : end - start]):
                covered[begin - start : end - start] = b"\x01" * len(pseudonym)
                yield begin, end, kind, pseudonym
                position = end
            else:
                position = begin + 1


def pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text, unchanged in length, and the type and character span of each replacement."""
    spans, parts, last_end = [], [], 0
    for region in _CANDIDATE_REGION_PATTERN.finditer(text):
        matches = _find_pii_in_range(
            text, max(region.start() - _REACH, 0), region.end() + _REACH, cipher
        )
        for begin, end, kind, pseudonym in sorted(matches):
            spans.append((kind, begin, end))
            parts += text[last_end:begin], pseudonym
            last_end = end
    return "".join([*parts, text[last_end:]]), spans


def pseudonymize_column(text: Column, cipher: FeistelCipher) -> Column:
    """Return a struct of the pseudonymized ``text`` and the replaced ``spans``. Null text stays null, with no spans."""
    result_type = StructType.fromDDL(_RESULT_SCHEMA)
    text_field, spans_field = to_arrow_type(result_type)

    def pseudonymize_batch(texts: pa.Array) -> pa.StructArray:
        candidate_mask = pc.match_substring_regex(texts, _CLUE).fill_null(False)
        results = [
            pseudonymize_text(text, cipher)
            for text in texts.filter(candidate_mask).to_pylist()
        ]
        texts = pc.replace_with_mask(
            texts, candidate_mask, pa.array([text for text, _ in results], texts.type)
        )
        spans_iter = (spans for _, spans in results)
        spans = pa.array(
            [
                next(spans_iter) if is_candidate else []
                for is_candidate in candidate_mask.to_pylist()
            ],
            spans_field.type,
        )
        return pa.StructArray.from_arrays(
            [texts.cast(text_field.type), spans], fields=[text_field, spans_field]
        )

    @arrow_udf(result_type)
    def pseudonymize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pseudonymize_batch(chunk["text"])
            for texts in batches
            for chunk in slice_batch(pa.record_batch({"text": texts}))
        )

    return pseudonymize_udf(text.cast("string"))


def find_and_pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Return ``doc_id``, the full pseudonymized ``text``, the count ``n_replaced`` and the replaced ``spans``.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text and values that
    fail validation are left unchanged. Other columns are ignored, and empty input returns no rows.
    """
    pseudonymized = docs.select(
        doc_id(), pseudonymize_column(col("text"), FeistelCipher(secret)).alias("new")
    )
    return pseudonymized.select(
        "doc_id",
        "new.text",
        size("new.spans").cast("bigint").alias("n_replaced"),
        "new.spans",
    )


def pseudonymize_documents(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize ``text`` as in ``find_and_pseudonymize``, preserving all rows, columns and text lengths."""
    return docs.withColumn(
        "text", pseudonymize_column(col("text"), FeistelCipher(secret))["text"]
    )


def restore_documents(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse ``pseudonymize_documents`` using the same secret, preserving all rows and columns.

    PII detection runs again, so the text won't round-trip if a pseudonym and an adjacent number happen to form another
    valid value. IPv6 addresses may also be restored in lowercase.
    """
    return docs.withColumn(
        "text",
        pseudonymize_column(col("text"), FeistelCipher(secret, inverse=True))["text"],
    )
