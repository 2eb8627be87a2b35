import hashlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from counterfoil.llm.pieces import (
    PieceEncoder,
    PieceModel,
    decode_pieces,
    encode_pieces,
    tokenizer_path,
)
from counterfoil.llm.queries import PIECE_MODEL, piece_digests
from counterfoil.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    read_sample_rows,
)
from tests.support.spark import to_multiset, records, collect_tuples

MODEL_PATH = tokenizer_path(PIECE_MODEL)

FRAGMENTS = st.sampled_from(
    [
        *filter(None, EDGE_CASE_TEXTS),
        *"ﬁ½ｶﾞe\u0301¨\u200b\u3000ﷺ각 ",
        "가",
        "<ﬁ>",
        "<ﬁ",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join)


def field(number: int, content: bytes) -> bytes:
    size = len(content)
    return (
        bytes([number << 3 | 2, size & 127 | 128, size >> 7 & 127 | 128, size >> 14])
        + content
    )


def build_model_with_normalizer(
    folder: Path, rules: str, extra_fields: bytes = b"", **options: bool
) -> str:
    """Write a copy of the published model with one of SentencePiece's precompiled character maps; return its path."""
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    } | options
    spec = SentencePieceNormalizer(
        rule_name=rules, **options
    ).serialized_normalizer_spec()
    (folder / "changed.model").write_bytes(
        Path(MODEL_PATH).read_bytes() + field(3, spec) + extra_fields
    )
    return str(folder / "changed.model")


MODEL_VARIANTS = {
    "as published": lambda folder: MODEL_PATH,
    "nfkc": lambda folder: build_model_with_normalizer(folder, "nmt_nfkc"),
    "case folded, spaces kept": lambda folder: build_model_with_normalizer(
        folder, "nmt_nfkc_cf", remove_extra_whitespaces=False
    ),
    "no dummy space": lambda folder: build_model_with_normalizer(
        folder, "nfkc", add_dummy_prefix=False
    ),
    "space as suffix": lambda folder: build_model_with_normalizer(
        folder, "nfkc", field(2, b"\xc0\x01\x01")
    ),
    "own symbol": lambda folder: build_model_with_normalizer(
        folder, "nfkc", field(1, field(1, "<ﬁ>".encode()) + b"\x18\x04")
    ),
}


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_ids_and_spans_match_sentencepiece(tmp_path, variant):
    path = MODEL_VARIANTS[variant](tmp_path)
    reference = SentencePieceProcessor(model_file=path)
    encoder = PieceEncoder(PieceModel.load(path))

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(TEXTS)
    def assert_matches_reference(text):
        ids, byte_offsets = encoder.encode(text.encode())
        expected = reference.encode_as_offset_mapping(text)
        assert ids.tolist() == expected["ids"]
        assert (
            list(
                pairwise(
                    len(text.encode()[:offset].decode()) for offset in byte_offsets
                )
            )
            == expected["offsets"]
        )

    assert_matches_reference()


def test_edge_case_rows_are_fully_encoded_with_contiguous_spans(spark):
    rows = make_edge_case_rows()
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    encoded = encode_pieces(documents(spark, rows), MODEL_PATH)
    actual = records(encoded)
    expected = [
        (doc_id, tuple(reference.encode(text or "")), len((text or "").encode()))
        for doc_id, text, *_ in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), [0, *row.ends][-1]) for row in actual
    ) == Counter(expected)
    assert all(row.begins == [0, *row.ends][:-1] for row in actual)
    assert to_multiset(decode_pieces(encoded, MODEL_PATH)) == Counter(
        (doc_id, reference.decode(list(ids))) for doc_id, ids, _ in expected
    )


def test_decode_handles_null_ids_and_empty_input(spark):
    ids = create_local_df(
        spark, [(1, None), (None, [None, 264])], "doc_id bigint, ids array<int>"
    )
    assert collect_tuples(decode_pieces(ids, MODEL_PATH)) == [(1, ""), (None, "a")]
    assert decode_pieces(
        encode_pieces(documents(spark, []), MODEL_PATH), MODEL_PATH
    ).isEmpty()


def test_job_digests_match_sentencepiece_round_trip_without_shuffle(spark, sample_dir):
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text)
        contents = ",".join(map(str, ids)), reference.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content.encode()).hexdigest() for content in contents),
            )
        )
    digests = piece_digests(spark, sample_dir)
    assert to_multiset(digests) == Counter(expected)
    assert "Exchange" not in get_physical_plan(digests)
