import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit

from counterfoil.llm.near_duplicates import MinHash, cluster_near_duplicates
from counterfoil.llm.ngrams import shingle_sets
from counterfoil.llm.prefix_filter import build_prefix_index, remaining_pairs
from counterfoil.llm.queries import near_duplicates
from counterfoil.llm.star_components import star_components
from counterfoil.operators.frames import create_local_df
from counterfoil.storage.scratch import materialize
from tests.llm.support import (
    documents,
    isolate_session_folder,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support.spark import to_multiset, collect_tuples


def get_shingles(text, size=5):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(sets, percent):
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * min(len(sets[a]), len(sets[b])) >= percent * max(
            len(sets[a]), len(sets[b])
        ):
            overlap = len(sets[a] & sets[b])
            if 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap):
                yield b, a


def find_connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    return components


def brute_force_near_duplicates(rows, percent):
    sets = [set(map(hash, get_shingles(text))) for _, text, *_ in rows]
    for (doc_id, *_), shingles, component in zip(
        rows,
        sets,
        find_connected_components(len(rows), find_similar_pairs(sets, percent)),
    ):
        min_id = min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


def mutate_words(text, positions, suffix):
    return " ".join(
        f"{word}{suffix}" if i in positions else word
        for i, word in enumerate(text.split())
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aAÉé \n\x0b\x1c\x00", max_size=60), min_size=1, max_size=6))
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashed = shingle_sets(pa.array(texts), 3)
    plain = [get_shingles(text, 3) for text in texts]
    assert [[len(np.intersect1d(a, b)) for a in hashed] for b in hashed] == [
        [len(a & b) for a in plain] for b in plain
    ]


def test_minhash_estimates_jaccard_similarity_with_expected_variance():
    texts = [generate_text(104, seed) for seed in range(300)]
    signatures = (
        MinHash().signatures(shingle_sets(pa.array(corpus), 5))
        for corpus in (texts, [mutate_words(t, {20, 60}, "x") for t in texts])
    )
    estimates = np.equal(*signatures).mean(axis=1)
    assert abs(estimates.mean() - 90 / 110) < 0.006 and estimates.std() < 0.035


def test_dense_clusters_chains_borderline_pairs_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    base_text = generate_text(120, "base")
    chain_words = generate_text(400, "chain").split()
    borderline_words = generate_text(104, "edge").split()
    texts = [
        mutate_words(
            base_text, rng.sample(range(120), rng.randint(1, 3)), rng.randint(0, 1)
        )
        for _ in range(300)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        generate_text(70, "passage") + " " + generate_text(rng.randint(3, 30), seed)
        for seed in range(100)
    ]
    texts += [
        " ".join(borderline_words),
        " ".join(borderline_words[:89]),
        " ".join(borderline_words[16:]),
        "Few WORDS",
        "few\twords ",
        "É",
        "é",
    ]
    texts += [generate_text(60, "copy")] * 200
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, generate_text(60, "copy")),
    ]
    assert to_multiset(
        cluster_near_duplicates(documents(spark, rows), MinHash(percent=85))
    ) == Counter(brute_force_near_duplicates(rows, 85))


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(near_duplicates(spark, sample_dir)) == Counter(
        brute_force_near_duplicates(rows, 85)
    )


def test_only_final_clusters_remain_in_scratch_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "counterfoil.storage.scratch.new_folder",
        isolate_session_folder(spark, tmp_path),
    )
    rows = [
        (1, generate_text(200, 0)),
        (2, generate_text(200, 0) + " more"),
        (3, generate_text(200, 3)),
    ]
    clusters = cluster_near_duplicates(documents(spark, rows))
    assert len(list(tmp_path.iterdir())) == 1
    assert to_multiset(clusters) == Counter(brute_force_near_duplicates(rows, 80))


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_same_component_and_shared_passage_pairs(
    spark,
):
    rng = random.Random(2)
    sets = [set(rng.sample(range(14), rng.randint(8, 13))) for _ in range(120)]
    sets += [
        {*range(100, 160), *range(1000 + 10 * i, 1010 + 10 * i)} for i in range(200)
    ]
    df = create_local_df(
        spark, enumerate(map(list, sets)), "node bigint, elements array<bigint>"
    )
    prefix_index = materialize(build_prefix_index(df, 80))
    candidates = set(
        collect_tuples(
            remaining_pairs(prefix_index.withColumn("component", col("node")))
        )
    )
    assert candidates >= set(find_similar_pairs(sets, 80)) and max(candidates)[0] < 120
    assert remaining_pairs(
        prefix_index.withColumn("component", greatest("node", lit(119)))
    ).isEmpty()


def test_star_components_match_reference_on_graph_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("counterfoil.llm.corpus._MAX_BROADCAST_ROWS", 10)
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [
        (299, node) for node in range(250, 299)
    ]
    expected = {
        (node, min(component))
        for node, component in enumerate(find_connected_components(300, edges))
        if node != min(component)
    }
    assert to_multiset(
        star_components(create_local_df(spark, edges, "a bigint, b bigint"))
    ) == Counter(expected)
