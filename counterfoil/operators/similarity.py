"""Exact Jaccard similarity self-join of token sets.

The join uses prefix filtering. With tokens sorted by ascending frequency, two similar sets must share
a prefix token, so sets are only compared within that token's bucket. As the data grows, even the
buckets of rare tokens become skewed. Two similar sets in such a bucket must also share one of their
next few tokens, so the bucket is split recursively by those. Within a bucket, a 128-bit bitmap of
each set prunes most pairs before any tokens are compared. There are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from counterfoil import settings
from counterfoil.operators.frames import repartition_for_compute, union_all
from counterfoil.operators.joins import find_skewed_keys, join_lookup, tiled_join
from counterfoil.storage.scratch import materialize

# Each split multiplies a bucket's rows. Buckets still skewed at this depth are left to ``tiled_join``.
_MAX_SPLITS = 5

# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_EPSILON = 1e-9

_BITMAP_COLUMNS = ("low_bits", "high_bits")


def _build_signatures(sets: DataFrame) -> DataFrame:
    """Compute each set's ``size``, token ``hashes`` in ascending frequency order, and bitmap with one bit per token."""
    tokens = sets.select("id", explode("tokens").alias("token"))
    frequencies = tokens.groupBy("token").agg(count("*").alias("frequency"))
    bit_index = pmod(F.hash("token"), 64 * len(_BITMAP_COLUMNS))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    words = [
        when(floor(bit_index / 64) == i, bit_mask).otherwise(0)
        for i in range(len(_BITMAP_COLUMNS))
    ]
    sort_struct = struct("frequency", "token", F.hash("token").alias("hash"))
    return (
        join_lookup(tokens, frequencies, ["token"])
        .groupBy("id")
        .agg(
            count("*").cast("int").alias("size"),
            sort_array(collect_list(sort_struct))["hash"].alias("hashes"),
            *(bit_or(word).alias(name) for word, name in zip(words, _BITMAP_COLUMNS)),
        )
    )


def _max_unshared_tokens(min_overlap: float) -> Column:
    """Return the maximum number of unshared tokens in a set that must share the fraction ``min_overlap`` of them."""
    return floor(col("size") * (1 - min_overlap) + _EPSILON).cast("int")


def _split_buckets(entries: DataFrame, depth: int, threshold: float) -> DataFrame:
    """Explode each entry into one sub-bucket per token that could be its ``depth``-th shared token.

    A position past the end is a sentinel for "no further shared token", which is needed for short sets.
    """
    max_position = least(_max_unshared_tokens(threshold) + depth, col("size") + 1)
    exploded = entries.withColumn(
        "place", explode(sequence(least(col("place") + 1, max_position), max_position))
    )
    return exploded.withColumn(
        "bucket", xxhash64("bucket", try_element_at("hashes", "place"))
    )


def _assign_buckets(
    signatures: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return each set's bucket assignments as the smaller set of a pair, and as the larger set."""
    limit = settings.TILE_ROWS.of(signatures.sparkSession)
    entries = signatures.withColumns({"bucket": lit(0).cast("bigint"), "place": lit(0)})
    assignments = []
    for depth in range(1, _MAX_SPLITS + 1):
        entries = _split_buckets(materialize(entries), depth, threshold)
        # The smaller set of a pair shares a larger fraction of its tokens, so it needs fewer buckets.
        as_smaller = entries.filter(
            col("place") - depth
            <= _max_unshared_tokens(2 * threshold / (1 + threshold))
        )
        skewed_buckets = (
            find_skewed_keys([as_smaller], ["bucket"], limit)
            if depth < _MAX_SPLITS
            else None
        )
        if skewed_buckets is None:
            assignments.append([as_smaller, entries])
            break
        assignments.append(
            [
                join_lookup(df, skewed_buckets, ["bucket"], "left_anti")
                for df in (as_smaller, entries)
            ]
        )
        entries = join_lookup(entries, skewed_buckets, ["bucket"], "left_semi")
    smaller, larger = map(union_all, zip(*assignments))
    return smaller, larger


def _find_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the id pairs that share a bucket and whose bitmaps are within the Hamming distance the threshold allows."""
    smaller, larger = (
        df.select(
            "bucket",
            *(
                col(name).alias(f"{name}_{side}")
                for name in ("id", "size", *_BITMAP_COLUMNS)
            ),
        )
        for df, side in zip(_assign_buckets(_build_signatures(sets), threshold), "ab")
    )
    size_a, size_b = col("size_a"), col("size_b")
    hamming_distance = sum(
        bit_count(col(f"{word}_a").bitwiseXOR(col(f"{word}_b")))
        for word in _BITMAP_COLUMNS
    )
    within_bound = (
        hamming_distance
        <= (size_a + size_b) * ((1 - threshold) / (1 + threshold)) + _EPSILON
    )
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("id_a") < col("id_b")))
    return (
        tiled_join(smaller, larger, ["bucket"])
        .filter(within_bound & is_ordered)
        .select("id_a", "id_b")
        .distinct()
    )


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return similar pairs as ``id_a`` < ``id_b`` and ``similarity``, given rows of ``id`` and distinct ``tokens``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    sets = materialize(repartition_for_compute(sets.select("id", "tokens"), "id"))
    pairs = _find_candidate_pairs(sets, threshold)
    for side in "ab":
        pairs = join_lookup(
            pairs, sets.toDF(f"id_{side}", f"tokens_{side}"), [f"id_{side}"]
        )
    similarity = size(array_intersect("tokens_a", "tokens_b")) / size(
        array_union("tokens_a", "tokens_b")
    )
    ordered_ids = least("id_a", "id_b").alias("id_a"), greatest("id_a", "id_b").alias(
        "id_b"
    )
    return pairs.select(*ordered_ids, similarity.alias("similarity")).filter(
        col("similarity") >= threshold
    )
