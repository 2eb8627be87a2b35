"""Exact top-k inner product search with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024). The index
splits the rows into blocks and stores, for each block, a forward index of its vectors and the maximum of every
term. A term is a dimension with a sign, so the summed maxima are an upper bound on a block's scores even for signed
vectors. A query visits blocks in descending order of that bound and stops once it falls below the k-th best score.

The index is sharded and the queries are hash-partitioned into batches. Each task searches one shard for one batch,
so neither side is broadcast or has to fit in memory. Each shard is shuffled once per batch and each batch once per
shard, which is cheapest when shards and batches are the same size.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from counterfoil.llm.arrays import enumerate_runs, to_list_array
from counterfoil.llm.corpus import store
from counterfoil.operators.frames import keep_least, repartition_for_compute

_LOWEST = np.iinfo(np.int64).min + 1
_HIGHEST = np.iinfo(np.int64).max

_QUERY_BATCH_SIZE = 1_024

_BLOCK_SCHEMA = (
    "shard bigint, ids array<bigint>, forward array<bigint>, maxima array<bigint>"
)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``. Return null if the vector or a component is null or not finite."""
    components = vector.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = 64,
    shard_rows: int = 16_384,
    batch_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by the
    smaller id, and a query never matches its own id. Short or empty vectors are zero-padded. Rows with a null id,
    vector or component are dropped, as are vectors with an L2 norm of 2^31 or more, whose scores could overflow
    64 bits. Rows are deduplicated by id, keeping the smallest vector. If either input is empty, so is the result.
    """
    if min(k, block_rows, shard_rows, batch_rows) < 1:
        raise ValueError(
            "k and the sizes of blocks, shards and batches must be positive"
        )
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    n_vectors, width = vectors.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    n_shards = max(ceil(n_vectors / shard_rows), 1)
    cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism / n_shards
    n_batches = _batch_count(queries.count(), batch_rows, cores_per_shard)

    def build_index(shard: pa.Table) -> pa.Table:
        return _build_blocks(shard, width, block_rows)

    def search_batch(batch: pa.Table, blocks: pa.Table) -> pa.Table:
        starts = range(0, max(len(batch), 1), _QUERY_BATCH_SIZE)
        return pa.concat_tables(
            _search_shard(batch.slice(start, _QUERY_BATCH_SIZE), blocks, width, k)
            for start in starts
        )

    index = (
        vectors.withColumn("shard", _hash_partition_id(n_shards))
        .groupBy("shard")
        .applyInArrow(build_index, _BLOCK_SCHEMA)
    )
    sides = (
        queries.withColumn("batch", _hash_partition_id(n_batches)).withColumn(
            "shard", _explode_partition_ids(n_shards)
        ),
        index.withColumn("batch", _explode_partition_ids(n_batches)),
    )
    query_groups, index_groups = (
        repartition_for_compute(side, "shard", "batch").groupBy("shard", "batch")
        for side in sides
    )
    candidates = query_groups.cogroup(index_groups).applyInArrow(
        search_batch, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _batch_count(n_queries: int, batch_rows: int, cores_per_shard: float) -> int:
    """Return the minimum number of batches that fit the queries, increased only to use otherwise idle cores."""
    return ceil(
        max(
            n_queries / batch_rows,
            min(cores_per_shard, n_queries / _QUERY_BATCH_SIZE),
            1,
        )
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return store(
        keep_least(
            typed.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62)),
            ["vec_id"],
        )
    )


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(parts))


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(parts - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    row, column = enumerate_runs(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    return matrix


def _partition_by_similarity(
    matrix: np.ndarray, rows: np.ndarray, block_rows: int
) -> list[np.ndarray]:
    """Recursively bisect the rows along their principal axis, since blocks of similar rows have tighter bounds."""
    if len(rows) <= block_rows:
        return [rows]
    centred = matrix[rows] - matrix[rows].mean(axis=0)
    axis = centred[np.abs(centred).sum(axis=1).argmax()]
    order = rows[np.argsort(centred @ (centred.T @ (centred @ axis)), kind="stable")]
    halves = np.split(order, [ceil(len(rows) / block_rows / 2) * block_rows])
    return [
        block
        for half in halves
        for block in _partition_by_similarity(matrix, half, block_rows)
    ]


def _build_blocks(shard: pa.Table, width: int, block_rows: int) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    matrix = _to_matrix(shard["vector"], width)
    blocks = _partition_by_similarity(matrix, np.argsort(ids), block_rows)
    return pa.table(
        {
            "shard": shard["shard"][: len(blocks)],
            "ids": to_list_array([ids[rows] for rows in blocks]),
            "forward": to_list_array([matrix[rows].ravel() for rows in blocks]),
            "maxima": to_list_array(
                [
                    np.hstack([matrix[rows], -matrix[rows]]).max(axis=0)
                    for rows in blocks
                ]
            ),
        }
    )


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using faster floating-point arithmetic when it loses no precision."""
    if float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1] < 2**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def _compute_upper_bounds(queries: np.ndarray, maxima: np.ndarray) -> np.ndarray:
    """Return the score upper bound for each query and block, with a margin that covers floating-point error."""
    terms = np.maximum(np.hstack([queries, -queries]), 0).astype(float)
    return terms @ (maxima + np.abs(maxima) * 1e-9).T


@dataclass
class _TopKAccumulator:
    """The running top k rows for each query, best first. Unfilled slots hold the sentinel score ``_LOWEST``."""

    scores: np.ndarray
    ids: np.ndarray

    def beaten_by(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def admit(
        self, candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> None:
        n_queries, k = self.scores.shape
        current = (
            np.repeat(np.arange(n_queries), k),
            self.scores.ravel(),
            self.ids.ravel(),
        )
        query_indices, scores, ids = map(np.concatenate, zip(current, *candidates))
        order = np.lexsort((ids, -scores, query_indices))
        top = order[
            np.searchsorted(query_indices[order], np.arange(n_queries))[:, None]
            + np.arange(k)
        ]
        self.scores, self.ids = scores[top], ids[top]


def _search_shard(batch: pa.Table, blocks: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top k rows within one shard.

    Each query visits blocks in descending order of its own upper bounds, in rounds that double in size. Queries
    that visit the same block in a round share one matrix multiplication.
    """
    query_ids = batch["vec_id"].to_numpy()
    queries = _to_matrix(batch["vector"], width)
    ids = [block.values.to_numpy() for block in blocks["ids"]]
    forward_index = [
        block.values.to_numpy().reshape(-1, width) for block in blocks["forward"]
    ]
    bounds = _compute_upper_bounds(queries, _to_matrix(blocks["maxima"], 2 * width))
    block_rounds = np.log2(np.argsort(np.argsort(-bounds, axis=1), axis=1) + 1).astype(
        np.int8
    )
    top_k = _TopKAccumulator(
        np.full((len(queries), k), _LOWEST), np.full((len(queries), k), _HIGHEST)
    )
    for round_idx in range(len(ids).bit_length()):
        should_scan = (block_rounds == round_idx) & (bounds >= top_k.scores[:, -1:])
        candidates = []
        for block in np.flatnonzero(should_scan.any(axis=0)):
            active_queries = np.flatnonzero(should_scan[:, block])
            scores = _products(queries[active_queries], forward_index[block])
            is_not_self = query_ids[active_queries, None] != ids[block]
            query_idx, row_idx = np.nonzero(
                top_k.beaten_by(active_queries, scores, ids[block]) & is_not_self
            )
            candidates.append(
                (
                    active_queries[query_idx],
                    scores[query_idx, row_idx],
                    ids[block][row_idx],
                )
            )
        if not candidates:
            break
        top_k.admit(candidates)
    is_filled = top_k.scores > _LOWEST
    result_query_ids = np.repeat(query_ids, is_filled.sum(axis=1))
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": top_k.ids[is_filled],
            "score": top_k.scores[is_filled],
        }
    )
