"""A blocked Bloom filter over the portal feed, used to find ledger entries that definitely have no match.

The filter is a table of 256-bit blocks, and each key maps to a single block. It uses about three
bytes per key and is built with a regular aggregation and probed with a join, so it can scale
beyond single-machine memory and broadcast limits.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from counterfoil.operators.joins import join_lookup
from counterfoil.operators.staging import clean_ledger, clean_portal
from counterfoil.schemas import BLOCKING_KEYS
from counterfoil.sources.tables import read_feeds
from counterfoil.storage.tables import Warehouse

# With two bits set in each of four words, the false positive rate is about 1 in 2,000.
KEYS_PER_BLOCK = 12
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def _with_bloom_bits(df: DataFrame, block_count: int) -> DataFrame:
    """Add each row's ``block_no`` and a ``bits`` struct with its key's bit mask for each word of that block."""

    def bit_mask(hash_index: int) -> Column:
        bit_offset = shiftright("_draws", 6 * hash_index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)

    words = [
        bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1)).alias(word)
        for i, word in enumerate(_WORD_COLUMNS)
    ]
    hashes = {
        "block_no": pmod(xxhash64(*BLOCKING_KEYS), block_count),
        "_draws": xxhash64(lit(1), *BLOCKING_KEYS),
    }
    return df.withColumns(hashes).withColumn("bits", struct(*words)).drop("_draws")


def build_bloom_filter(portal: DataFrame, expected_keys: int) -> DataFrame:
    """Build a Bloom filter over the blocking keys (tax id, date and total) of cleaned portal rows."""
    block_count = expected_keys // KEYS_PER_BLOCK + 1
    words = [bit_or(col("bits")[word]).alias(word) for word in _WORD_COLUMNS]
    blocks = _with_bloom_bits(portal, block_count).groupBy("block_no").agg(*words)
    return blocks.withColumn("block_count", lit(block_count).cast("bigint"))


def find_definitely_absent(ledger: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the cleaned ledger rows whose blocking key is definitely not in the Bloom filter."""
    first_block = bloom_filter.select("block_count").first()
    if first_block is None:
        return ledger
    probed = join_lookup(
        _with_bloom_bits(ledger, first_block.block_count), bloom_filter, ["block_no"]
    )
    misses = [
        col("bits")[word].bitwiseAND(bitwise_not(coalesce(word, lit(0)))) != 0
        for word in _WORD_COLUMNS
    ]
    return probed.filter(reduce(operator.or_, misses)).select(ledger.columns)


def approx_absent_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List ledger entries that have no portal row with the same tax id, date and total; a few may be missed."""
    entries, lines = read_feeds(spark, data_dir)
    bloom_filter = Warehouse(spark, out_dir).store(
        "portal_filter", build_bloom_filter(clean_portal(lines), lines.count())
    )
    return find_definitely_absent(
        clean_ledger(entries).select("entry_id", *BLOCKING_KEYS), bloom_filter
    )
