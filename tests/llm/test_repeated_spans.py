import hashlib
import random
import re
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, repeat, sha2

from counterfoil.llm.queries import repeated_passages
from counterfoil.llm.repeated_spans import _find_candidate_runs, remove_repeated_spans
from counterfoil.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.spark import to_multiset, records


def brute_force_remove_repeated_spans(rows, min_length):
    texts = [(text or "").encode() for _, text, *_ in rows]
    hashes_by_doc = [
        [
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for (doc_id, *_), text, doc_hashes in zip(rows, texts, hashes_by_doc):
        keep_mask = bytearray(b"\x01" * len(text))
        for start, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        yield doc_id, len(text), tuple(
            run.span() for run in re.finditer(b"\x00+", keep_mask)
        ), bytes(compress(text, keep_mask))


def assert_equals_brute_force(spark, rows, min_length, **options):
    result_rows = records(
        remove_repeated_spans(documents(spark, rows), min_length, **options)
    )
    spans = [
        tuple((span["begin"], span["end"]) for span in row.removed)
        for row in result_rows
    ]
    actual = Counter(
        (row.doc_id, row.n_bytes, doc_spans, row.kept)
        for row, doc_spans in zip(result_rows, spans)
    )
    assert actual == Counter(brute_force_remove_repeated_spans(rows, min_length))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b"b", b"\x00", b"\xff", b"ab" * 9, b"a" * 25, b"long shared passage"]
        ),
        max_size=30,
    ),
    st.integers(1, 40),
    st.sampled_from([0, 8, 16]),
    st.sampled_from([1, 3, 32, 1000]),
)
def test_suffixes_are_sorted_and_ties_marked(parts, depth, shallow_depth, trie_size):
    text = b"".join(parts)
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffixes, is_tied = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, depth, shallow_depth, trie_size
    )
    windows = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == starts.tolist() and windows == sorted(windows)
    assert is_tied.tolist() == [
        previous == window for previous, window in pairwise([None, *windows])
    ]


def test_matches_brute_force_on_boundary_periodic_and_edge_case_texts(spark):
    exact_text, short_text, split_text = (
        generate_text(80, seed).replace("é", "e")
        for seed in ("exact", "short", "parted")
    )
    texts = [
        f"<{exact_text[:200]}>",
        f"[{exact_text[:200]}]",
        f"<{short_text[:199]}>",
        f"[{short_text[:199]}]",
    ]
    texts += [
        split_text[:150],
        split_text[150:300],
        split_text[:300],
        "a" * 200,
        "b" * 201,
        "cd" * 101,
        "漢字" * 20_000,
    ]
    texts += [
        f"{generate_text(50, 1)} | {generate_text(9, 2)} | {generate_text(50, 1)}",
        generate_text(30_000, "long")[-250:],
    ]
    texts += [
        (generate_text(40, period)[:period] * 200)[: 200 + period]
        for period in range(3, 200, 7)
    ]
    assert_equals_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 200)


@pytest.mark.parametrize("length", [9, 200])
def test_skewed_anchors_are_split_without_missing_repeats(spark, length):
    rng = random.Random(length)

    def generate_padding():
        return "".join(rng.choices("abcdefgh", k=rng.randint(0, length)))

    passages = [
        generate_text(100, ratio)[: int(ratio * length)]
        for ratio in (0.6, 0.93, 1, 1.7)
    ]
    texts = [
        generate_padding() + rng.choice(passages) + generate_padding()
        for _ in range(200)
    ] + [generate_text(60, "copy")] * 100
    assert_equals_brute_force(spark, list(enumerate(texts)), length, crowd=5)


def test_skewed_single_byte_runs_of_varying_length_match_brute_force(spark):
    # Synthetic data: many distinct texts that share the same padding, plus runs with unique lengths.
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(1_000)]
    texts = [
        f"{digest[:32]}{byte * 200}{digest[32:]}"
        for byte in "\0- "
        for digest in digests
    ]
    texts += ["\0" * 300, "-" * 201, "-" * 250, f"<{' ' * 333}>", "-" * 199, "=" * 200]
    assert_equals_brute_force(spark, list(enumerate(texts)), 200)


def test_exact_and_near_duplicates_are_processed_in_single_pass(spark, capsys):
    text = generate_text(120, "copied")
    rows = list(
        enumerate(
            [text] * 60
            + [f"{text[:offset]}#{text[offset:]}" for offset in range(0, 600, 10)]
        )
    )
    chunks_df = documents(spark, rows).selectExpr(
        "doc_id", "0L AS version", "0L AS offset", "binary(text) AS text"
    )
    _find_candidate_runs(chunks_df, 200, 66, 5).explain()
    assert capsys.readouterr().out.count("Generate inline(stretches") == 1
    assert_equals_brute_force(spark, rows, 200, crowd=5)


def test_distinguishes_texts_with_same_id_and_32_bit_hash_collision(spark):
    texts_df = spark.range(400_000).select(
        repeat(sha2(col("id").cast("string"), 512), 2).alias("text")
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("copied"), F.max("text").alias("unique")
    )
    _, duplicated_text, unique_text = hash_groups_df.filter(
        col("copied") != col("unique")
    ).first()
    assert_equals_brute_force(
        spark, [(None, duplicated_text), (None, unique_text), (1, duplicated_text)], 200
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_remove_repeated_spans(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 200
    )
    expected_summaries = (
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected
    )
    assert to_multiset(repeated_passages(spark, sample_dir)) == Counter(
        expected_summaries
    )
