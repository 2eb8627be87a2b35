"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Convert each text to a set of word shingles and compute its MinHash signature with universal hash functions.
   Texts with identical sets are deduplicated into a single node.
2. Split signatures into bands; nodes that match in a band share a bucket. Each node is paired only with its
   bucket's leader, so the number of candidate pairs is linear in the bucket size.
3. Filter candidate pairs by signature similarity, then verify them by exact Jaccard similarity.
4. Compute connected components of the resulting edges with the large-star/small-star algorithm.
5. Skip buckets whose members are all in one component, as further edges there cannot change the result. Run an
   exact prefix filter on the nodes of the remaining buckets to find edges missed by pairing only with leaders.
"""

import hashlib
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    explode,
    first,
    monotonically_increasing_id,
    size,
    struct,
    zip_with,
)

from counterfoil.llm.arrays import GOLDEN_RATIO_64, to_list_array, map_slices, mix64
from counterfoil.llm.corpus import (
    ROW_KEY_SCHEMA,
    join_lookup_table,
    pack_rows,
    row_key,
    store,
    store_result,
    text_or_empty,
)
from counterfoil.llm.ngrams import shingle_sets
from counterfoil.llm.prefix_filter import (
    likeliest_pairs,
    build_prefix_index,
    remaining_pairs,
)
from counterfoil.llm.star_components import star_components
from counterfoil.operators.joins import join_lookup

_SHINGLE_BATCH_SIZE = 256

# How many standard deviations a pair's estimated similarity may fall below the threshold and still pass.
_MAX_STD_DEVIATIONS = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters. Texts match if their ``shingle_words``-word shingles reach ``percent`` Jaccard similarity.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands. With the defaults, that is 3 in
    a million at 0.8 and 7 in a billion at 0.85. Pairs below the threshold never match.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                f"the threshold must be 1 to 100 percent and all sizes positive: {self}"
            )

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature positions for a pair to be compared exactly."""
        threshold = self.percent / 100
        num_hashes = self.bands * self.rows
        return num_hashes * threshold - _MAX_STD_DEVIATIONS * sqrt(
            num_hashes * threshold * (1 - threshold)
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's signature with multiply-add-shift hashes ``((a * x + b) mod 2**64) >> 32``, with odd a."""
        num_hashes = self.bands * self.rows
        multipliers, addends = (
            mix64(
                np.arange(1, 2 * num_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).reshape(2, num_hashes)
            | 1
        )
        min_hashes = np.full((len(sets), num_hashes), np.iinfo(np.uint64).max)
        for signature, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                hashes += addends
                np.minimum(signature, hashes.min(axis=0), out=signature)
        return (min_hashes >> 32).astype(np.int32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute the LSH bucket for each band of each signature by hashing the band's index and values."""
        buckets = np.arange(self.bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.rows):
            buckets = mix64(buckets + signatures[:, row :: self.rows].astype(np.uint64))
        return buckets.view(np.int64)


def _compute_signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's shingle count, signature, buckets and 128-bit fingerprint ``set_id`` (null for an empty set)."""

    def sketch_slice(row_keys: pa.Array, texts: pa.Array) -> tuple:
        sets = shingle_sets(texts, minhash.shingle_words)
        set_ids = [
            (
                hashlib.blake2b(shingles, digest_size=16).digest()
                if len(shingles)
                else None
            )
            for shingles in sets
        ]
        signatures = minhash.signatures(sets)
        return (
            row_keys,
            list(map(len, sets)),
            set_ids,
            to_list_array(signatures),
            to_list_array(minhash.buckets(signatures)),
        )

    schema = f"{ROW_KEY_SCHEMA}, n_shingles bigint, set_id binary, signature array<int>, buckets array<bigint>"
    return map_slices(docs.select(row_key(docs), text_or_empty()), sketch_slice, schema)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with its signature and ``first`` row (smallest id, nulls last)."""
    first_row = F.min(
        struct(col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    ).alias("first")
    sketch_columns = (first(name).alias(name) for name in ("signature", "buckets"))
    distinct_sets = (
        sketches.dropna(subset="set_id")
        .groupBy("set_id")
        .agg(first_row, count("*").alias("rows"), *sketch_columns)
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _find_shared_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the bucket's ``leader`` and number of ``members``."""
    node_buckets = distinct_sets.select("node", explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    return join_lookup_table(
        node_buckets,
        store(bucket_stats.filter(col("members") > 1)),
        ["bucket"],
        "inner",
    )


def _get_candidate_docs(
    docs: DataFrame, distinct_sets: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return the ``node``, ``signature`` and ``text`` of each set that shares a bucket with another."""
    candidate_sets = distinct_sets.join(
        buckets.select("node").distinct(), "node"
    ).select("node", "signature", "first.row_key")
    texts = docs.select(row_key(docs), text_or_empty())
    return (
        join_lookup(texts, candidate_sets, ["row_key"], "inner")
        .dropDuplicates(["node"])
        .select("node", "signature", "text")
    )


def _join_endpoint_columns(
    pairs: DataFrame, candidates: DataFrame, endpoint: str, *columns: str
) -> DataFrame:
    """Join the given columns of one ``endpoint`` onto the pairs, skipping any that are already present."""
    missing_columns = [
        col(name).alias(f"{name}_{endpoint}")
        for name in columns
        if f"{name}_{endpoint}" not in pairs.columns
    ]
    return (
        join_lookup(
            pairs,
            candidates.select(col("node").alias(endpoint), *missing_columns),
            [endpoint],
            "inner",
        )
        if missing_columns
        else pairs
    )


def _filter_by_signature(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep pairs (``a``, ``b``) with similar enough signatures. Also attach ``text_a`` to save a later join."""
    pairs_with_signatures = _join_endpoint_columns(
        _join_endpoint_columns(pairs, candidates, "b", "signature"),
        candidates,
        "a",
        "signature",
        "text",
    )
    match_count = size(
        array_remove(zip_with("signature_a", "signature_b", lambda a, b: a == b), False)
    )
    return pairs_with_signatures.filter(match_count >= minhash.least_agreement)


def _filter_by_exact_jaccard(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold, and materialise the result."""

    def compare_slice(a: pa.Array, b: pa.Array, *texts: pa.Array) -> tuple:
        encoded_texts = pa.concat_arrays(texts).dictionary_encode()
        sets = shingle_sets(encoded_texts.dictionary, minhash.shingle_words)
        is_match = []
        for left, right in encoded_texts.indices.to_numpy().reshape(2, -1).T:
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            is_match.append(
                100 * overlap
                >= minhash.percent * (len(sets[left]) + len(sets[right]) - overlap)
            )
        return a.filter(is_match), b.filter(is_match)

    text_pairs = _join_endpoint_columns(
        _join_endpoint_columns(pairs, candidates, "a", "text"), candidates, "b", "text"
    ).select("a", "b", "text_a", "text_b")
    return store(map_slices(text_pairs, compare_slice, "a bigint, b bigint"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return join_lookup_table(df, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _get_unresolved_sets(
    buckets: DataFrame, components: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the shingle sets of nodes that share a bucket with another component and may not have been compared to it."""
    bucket_components = _with_component(buckets.filter(col("members") > 2), components)
    mixed_buckets = (
        bucket_components.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved_nodes = (
        join_lookup(buckets, mixed_buckets, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )

    def shingle_slice(nodes: pa.Array, texts: pa.Array) -> tuple:
        return nodes, to_list_array(
            [
                shingles.view(np.int64)
                for shingles in shingle_sets(texts, minhash.shingle_words)
            ]
        )

    unresolved_docs = candidates.join(unresolved_nodes, "node").select("node", "text")
    return map_slices(
        unresolved_docs, shingle_slice, "node bigint, elements array<bigint>"
    )


def _find_components(
    docs: DataFrame, distinct_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    buckets = store(_find_shared_buckets(distinct_sets))
    candidates = store(_get_candidate_docs(docs, distinct_sets, buckets))
    leader_pairs = (
        buckets.filter(col("node") != col("leader"))
        .select("node", "leader")
        .toDF("a", "b")
        .distinct()
    )
    components = star_components(
        _filter_by_exact_jaccard(
            _filter_by_signature(leader_pairs, candidates, minhash), candidates, minhash
        )
    )
    unresolved_sets = store(
        _get_unresolved_sets(buckets, components, candidates, minhash)
    )
    if unresolved_sets.isEmpty():
        return components
    prefix_index = store(build_prefix_index(unresolved_sets, minhash.percent))
    for generate_pairs in likeliest_pairs, remaining_pairs:
        edges = _filter_by_exact_jaccard(
            generate_pairs(store(_with_component(prefix_index, components))),
            candidates,
            minhash,
        )
        if edges.count():
            components = star_components(edges.union(components))
    return components


def _assign_representatives(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles`` and ``keeper``, the key of its component's representative (first) row."""
    sketches = store(_compute_signatures(docs, minhash))
    distinct_sets = store(_deduplicate_sets(sketches))
    components = _find_components(docs, distinct_sets, minhash)
    node_components = store(
        components.union(
            components.select(col("component").alias("node"), "component").distinct()
        )
    )
    duplicate_sets = join_lookup_table(distinct_sets, node_components, ["node"]).filter(
        col("component").isNotNull() | (col("rows") > 1)
    )
    set_components = store(
        duplicate_sets.select(
            "set_id", "first", coalesce("component", "node").alias("component")
        )
    )
    representatives = store(
        set_components.groupBy("component").agg(
            F.min("first")["row_key"].alias("keeper")
        )
    )
    set_representatives = store(
        join_lookup_table(set_components, representatives, ["component"]).select(
            "set_id", "keeper"
        )
    )
    row_representatives = join_lookup_table(sketches, set_representatives, ["set_id"])
    return row_representatives.select(
        "row_key", "n_shingles", coalesce("keeper", "row_key").alias("keeper")
    )


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` flag.

    Full texts are compared after ASCII lowercasing. A text shorter than the shingle size forms a single shingle.
    A text that is null or has no words has no shingles and matches nothing. Each input row produces one output row,
    and duplicate rows produce identical ones. A row with a null id is kept only if all ids in its component are null.
    Ties between different rows with the same id are broken by row hash. Other columns don't affect matching, and
    empty input returns no rows.
    """
    return store_result(_assign_representatives, docs, minhash).select(
        "row_key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        (col("keeper") == col("row_key")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, with all their columns. Identical rows are deduplicated."""
    representative_keys = (
        store_result(_assign_representatives, docs, minhash)
        .select(col("keeper").alias("row_key"))
        .distinct()
    )
    return (
        pack_rows(docs)
        .dropDuplicates(["row_key"])
        .join(representative_keys, "row_key")
        .select("row.*")
    )
