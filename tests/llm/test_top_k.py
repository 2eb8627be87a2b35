import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from counterfoil.llm import top_k
from counterfoil.llm.queries import nearest_embeddings
from counterfoil.llm.top_k import quantize, top_k_search
from counterfoil.operators.frames import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support.spark import assert_same_rows, by_sql, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        )


def search(spark, queries, vectors, k):
    input_dfs = (
        with_conflicting_columns(create_local_df(spark, rows, VECTOR_SCHEMA))
        for rows in (queries, vectors)
    )
    return sorted(
        collect_tuples(
            top_k_search(*input_dfs, k, block_rows=4, shard_rows=70, batch_rows=9)
        )
    )


def test_job_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        nearest_embeddings(spark, sample_dir), by_sql(sample_dir, "nearest_embeddings")
    )


@pytest.mark.parametrize("largest", [1, 10**9])
def test_sharded_search_matches_brute_force_on_tied_negative_and_large_scores(
    spark, largest
):
    rng = random.Random(1)
    vectors = [
        (i - 50, [rng.randint(-largest, largest) for _ in range(rng.randint(0, 4))])
        for i in range(300)
    ]
    assert search(spark, vectors[::10], vectors, 7) == sorted(
        brute_force_top_k(vectors[::10], vectors, 7)
    )


def test_multi_chunk_query_batch_matches_brute_force(spark):
    rng = random.Random(2)
    queries = [
        (vec_id, [rng.randint(-9, 9) for _ in range(3)]) for vec_id in range(2_500)
    ]
    input_dfs = (
        create_local_df(spark, rows, VECTOR_SCHEMA) for rows in (queries, queries[:30])
    )
    with mock.patch.object(top_k, "_batch_count", return_value=1):
        assert sorted(
            collect_tuples(top_k_search(*input_dfs, 2, block_rows=4))
        ) == sorted(brute_force_top_k(queries, queries[:30], 2))


@pytest.mark.parametrize(
    ("queries", "cores_per_shard", "batches"),
    [(0, 8, 1), (500, 8, 1), (10_000, 4, 4), (1_000_000, 0.1, 62)],
)
def test_uses_full_batches_unless_cores_would_be_idle(
    queries, cores_per_shard, batches
):
    assert top_k._batch_count(queries, 16_384, cores_per_shard) == batches


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [-3, 0]), (3, [])]
    invalid_rows = [
        (1, [1, 2]),
        (2, [9, 9]),
        (None, [5, 5]),
        (4, None),
        (5, [1, None]),
        (6, [2**40, 0]),
    ]
    assert search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 20
    ) == sorted(brute_force_top_k(valid_rows, valid_rows, 20))
    assert search(spark, [], valid_rows, 3) == search(spark, valid_rows, [], 3) == []


def test_quantize_floors_values_and_returns_null_for_non_finite_input(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1.0, None],),
        (None,),
        ([],),
    ]
    quantized_df = create_local_df(spark, rows, "x array<float>").select(
        quantize(col("x"), 64)
    )
    assert collect_tuples(quantized_df) == [([32, -1, 0],), *[(None,)] * 4, ([],)]


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    matrix = rng.integers(-40, 40, (16, 32))[rng.integers(0, 16, 4096)] + rng.integers(
        -2, 3, (4096, 32)
    )
    table = pa.table(
        {"shard": [0] * 4096, "vec_id": range(4096), "vector": matrix.tolist()}
    )
    with mock.patch.object(top_k, "_products", wraps=top_k._products) as products_spy:
        result = top_k._search_shard(
            table[:50], top_k._build_blocks(table, 32, 32), 32, 5
        )
    assert (
        sum(
            len(call.args[0]) * len(call.args[1])
            for call in products_spy.call_args_list
        )
        < 0.2 * 50 * 4096
    )
    scores = matrix[:50] @ matrix.T
    np.fill_diagonal(scores, -(10**9))
    assert result["score"].to_pylist() == np.sort(scores)[:, :-6:-1].ravel().tolist()
