import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, shiftleft, xxhash64

from counterfoil.llm.quality_rules import (
    COUNT_COLUMNS,
    compute_adaptive_thresholds,
    evaluate_documents,
    compute_document_metrics,
    merge_sketches,
    sketch_signals,
)
from counterfoil.llm.queries import quality_verdicts
from counterfoil.storage.scratch import materialize
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support.spark import assert_same_rows, to_multiset, records


def brute_force_quality_rules(rows):
    for doc_id, text, *_ in rows:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        counts = (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
        )
        yield doc_id, *counts, n_repeat_words, len(
            words
        ) < 50 or 100 * n_repeat_words > 50 * len(words)


def append_symbols(text, ratio):
    return text + " " + "#" * round(ratio * (len(text.split()) + 1))


def test_counts_match_brute_force_on_random_boundary_and_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a", "b", "é#", "😀", " ", " ", "\n", "\r", "\x1c"], k=i * 3)
        )
        for i in range(150)
    ]
    texts += [
        generate_text(49, 0),
        generate_text(50, 0),
        *(
            f"{generate_text(25, 1)} {generate_text(n_words, 2)} {generate_text(25, 1)}"
            for n_words in (49, 50)
        ),
    ]
    rows = [*enumerate([*texts, "so " * 50_000]), *make_edge_case_rows()]
    evaluated_df = evaluate_documents(documents(spark, rows))
    assert to_multiset(
        evaluated_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == Counter(brute_force_quality_rules(rows))
    assert all(
        row.kept is not None and not (row.kept and row.base_failed)
        for row in records(evaluated_df)
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        get_physical_plan(evaluated_df)
        + get_physical_plan(compute_document_metrics(documents(spark, rows))),
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(400_000).select(md5(col("id").cast("string")).alias("word"))
    grouped_by_hash = words_df.groupBy(
        shiftleft(xxhash64("word", lit("b"), lit("c")), 32)
    )
    _, word_a, word_b = (
        grouped_by_hash.agg(F.min("word").alias("a"), F.max("word").alias("z"))
        .where("a < z")
        .first()
    )
    rows = [
        (1, f"{word_a} b c {word_b} b c"),
        (2, f"{word_a} b c {word_b} b c x {word_a} b c"),
    ]
    assert to_multiset(
        compute_document_metrics(documents(spark, rows)).select(
            "row_key.doc_id", "n_repeat_words"
        )
    ) == Counter([(1, 0), (2, 6)])


def test_outlier_thresholds_are_computed_per_group(spark):
    symbol_heavy_text = append_symbols(generate_text(99, 0), 0.5)
    rows = [
        (doc_id, generate_text(100, doc_id), "en", "books")
        for doc_id in range(100, 200)
    ]
    rows += [
        (doc_id, append_symbols(generate_text(99, doc_id), doc_id / 500), "en", None)
        for doc_id in range(235, 265)
    ]
    rows += [
        (
            doc_id,
            generate_text(300, doc_id)
            .replace("a ", "a")
            .replace("e ", "e")
            .replace("i ", "i"),
            "de",
            "books",
        )
        for doc_id in range(300, 330)
    ]
    rows += [
        (1, symbol_heavy_text, "en", "books"),
        (2, symbol_heavy_text, "en", None),
        (3, symbol_heavy_text, "en", "tiny"),
        (4, rows[-1][1], "en", "books"),
    ]
    rejected = {
        row.doc_id: row.outliers
        for row in records(evaluate_documents(documents(spark, rows), min_documents=20))
        if not row.kept
    }
    assert rejected == {
        1: ["symbols_per_word"],
        3: ["symbols_per_word"],
        4: ["word_length"],
    }


def test_sketches_merge_exactly_and_approximate_quartiles(spark):
    ratios = np.random.default_rng(0).uniform(0.5, 3, 400).round(2)
    metrics_df = materialize(
        compute_document_metrics(
            documents(
                spark,
                [
                    (doc_id, append_symbols(generate_text(99, doc_id), ratio))
                    for doc_id, ratio in enumerate(ratios)
                ],
            )
        )
    )
    merged_df = merge_sketches(
        *(
            sketch_signals(metrics_df.where(f"row_key.doc_id % 3 = {part}"))
            for part in range(3)
        )
    )
    assert_same_rows(merged_df, sketch_signals(metrics_df))
    q1, q3 = np.quantile(ratios, [0.25, 0.75], method="inverted_cdf")
    upper_threshold = compute_adaptive_thresholds(merged_df).first()["fences"][
        "symbols_per_word"
    ]["high"]
    assert upper_threshold == pytest.approx(
        4 * q3 - 3 * q1, abs=0.01 * (4 * q3 + 3 * q1)
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_and_filters_low_quality_documents(spark, sample_dir):
    results = quality_verdicts(spark, sample_dir).toArrow()
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(results.drop_columns(["kept", "outliers"])) == Counter(
        brute_force_quality_rules(rows)
    )
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    low_quality_kept, high_quality_kept = (
        [
            row.kept
            for row in records(results)
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        for label in (0, 1)
    )
    assert np.mean(low_quality_kept) < 0.05 and np.mean(high_quality_kept) > 0.99
