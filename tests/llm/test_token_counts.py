import random
from collections import Counter
from unittest import mock

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from counterfoil.llm import queries, token_counts
from counterfoil.llm.pieces import tokenizer_path
from counterfoil.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.llm.test_pieces import MODEL_PATH, build_model_with_normalizer
from tests.support.spark import to_multiset


def count_tokens_unchunked(path, rows) -> Counter:
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
        return Counter(
            (doc_id, len((text or "").encode()), len(encode(text or "")))
            for doc_id, text, *_ in rows
        )
    encodings = Tokenizer.from_file(path).encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    return Counter(
        (doc_id, len((text or "").encode()), len(encoding))
        for (doc_id, text, *_), encoding in zip(rows, encodings)
    )


@pytest.mark.parametrize(
    "name", [queries.PIECE_MODEL, "nmt_nfkc", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_unchunked_counts(spark, tmp_path, name):
    path = (
        tokenizer_path(name)
        if "." in name
        else build_model_with_normalizer(tmp_path, name)
    )
    rng = random.Random(0)
    fragments = [
        *filter(None, EDGE_CASE_TEXTS),
        " " * 37,
        "=" * 21,
        "it's",
        "1234567",
        generate_text(5, 0).replace(" ", ""),
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=300))) for doc_id in range(60)
    ] + make_edge_case_rows(5_000)
    rows += [(100 + i, "." * i + "…" * (200 + i)) for i in range(16)]
    assert to_multiset(
        count_tokens(documents(spark, rows), path, 257, 100)
    ) == count_tokens_unchunked(path, rows)


def test_overlap_increases_only_for_misaligned_documents(spark):
    rows = [
        (1, "x" + "a" * 9001),
        (2, "漢" + " " * 5003 + "y"),
        (3, generate_text(2_000, 0)),
    ]
    with mock.patch.object(token_counts, "_cut", wraps=token_counts._cut) as cut_spy:
        counts_df = count_tokens(documents(spark, rows), MODEL_PATH, 301, 100)
    assert to_multiset(counts_df) == count_tokens_unchunked(MODEL_PATH, rows)
    assert [
        (call.args[0].count(), call.args[2]) for call in cut_spy.call_args_list[:2]
    ] == [(3, 100), (2, 800)]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), MODEL_PATH).isEmpty()


def test_job_matches_reference_tokenizer(spark, sample_dir):
    expected = count_tokens_unchunked(
        MODEL_PATH, read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.token_counts(spark, sample_dir)) == Counter(
        (*row, row[2] > 4096) for row in expected
    )
