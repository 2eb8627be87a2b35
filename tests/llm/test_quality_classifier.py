import zlib

import numpy as np
import pyarrow as pa
import pytest

from counterfoil.llm.quality_classifier import (
    FtrlParams,
    HashedNgramVectorizer,
    fit_quality_classifier,
)
from counterfoil.llm.queries import quality_scores
from counterfoil.operators.frames import create_local_df
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.spark import to_multiset, records, collect_tuples

LABEL_SCHEMA = "doc_id bigint, label int"


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = records(quality_scores(spark, sample_dir))
    assert len(rows) == len(read_sample_rows(sample_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label in 0, 1:
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_single_ftrl_update_matches_published_formula():
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.3, l2=2)
    z = np.zeros(3)
    n = np.zeros(3)
    ftrl.learn(
        z,
        n,
        (np.array([0, 0]), np.array([0, 2]), np.array([1.0, 0.5])),
        np.array([1.0]),
    )
    assert z.tolist() == [-0.5, 0, -0.25] and n.tolist() == [0.25, 0, 0.0625]
    assert ftrl.weights(z, n).tolist() == pytest.approx([0.2 / (1.5 / 0.5 + 2), 0, 0])


def test_features_capture_word_order_without_truncating_long_text():
    long_text = generate_text(20_000, 0)
    row_indices, feature_indices, _ = HashedNgramVectorizer(bits=30)(
        pa.array(["a b", "b a", long_text, long_text + " end"])
    )
    assert set(feature_indices[row_indices == 0]) != set(
        feature_indices[row_indices == 1]
    )
    assert set(feature_indices[row_indices == 2]) < set(
        feature_indices[row_indices == 3]
    )


def test_scores_are_deterministic_with_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, generate_text(30, doc_id) + (" fine" if doc_id % 2 else " junk") * 9)
        for doc_id in range(60)
    ] + make_edge_case_rows()
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (1, 1),
        (None, 1),
        (41, None),
        (43, 7),
        (777, 0),
        (9000, 0),
    ]
    docs_df, labels = documents(spark, rows), create_local_df(
        spark, labels, LABEL_SCHEMA
    )
    first_run, second_run = (
        fit_quality_classifier(docs_df, labels, max_examples=35)
        .score(docs_df)
        .toArrow()
        for _ in range(2)
    )
    assert first_run.num_rows == len(rows) and to_multiset(first_run) == to_multiset(
        second_run
    )
    assert all(0 <= score <= 1 for _, score in collect_tuples(first_run))
    scores = dict(collect_tuples(first_run))
    assert [round(scores[doc_id]) for doc_id in range(40, 60)] == [0, 1] * 10
    assert scores[9000] == scores[9001]


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_quality_classifier(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA), epochs=1
    )
    assert collect_tuples(model.score(documents(spark, [(1, "text")]))) == [(1, 0.5)]
    assert model.score(documents(spark, [])).isEmpty()
