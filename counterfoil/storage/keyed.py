"""Upserts and lookups whose cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from counterfoil.operators.joins import join_lookup
from counterfoil.storage.tables import SLOT_COLUMN, Part, Table

# Deltas are compacted into the base files once they exceed this fraction of the base size.
COMPACTION_RATIO = 0.5

# Up to this delta size, Spark broadcasts the changed keys, so unchanged rows can be read without a shuffle.
_SMALL_DELTA_BYTES = 10 * 1024**2

# A lookup with more distinct values than this would scan most of the table anyway, so it skips predicate pushdown.
_MAX_PUSHDOWN_VALUES = 1_024

# Those lookups prefilter the table with a broadcast Bloom filter of at most this many 64-bit words.
_BITMAP_FILTER_WORDS = 2**19

_LOW_BITS_MASK = 2**32 - 1


def _total_bytes(parts: Sequence[Part]) -> int:
    return sum(part.size_bytes for part in parts)


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Build a balanced ``OR`` tree. Parquet checks every term against each page, but only the bounds of an ``IN``."""
    mid = len(conditions) // 2
    return (
        f"({_build_or_predicate(conditions[:mid])} OR {_build_or_predicate(conditions[mid:])})"
        if mid
        else conditions[0]
    )


def _prefilter_by_slot(df: DataFrame, lookup_df: DataFrame, slot: Column) -> DataFrame:
    """Bloom-filter ``df``, without a shuffle, to rows whose ``slot`` is in ``lookup_df`` plus a few false positives."""
    word_index = pmod(xxhash64(slot), lit(_BITMAP_FILTER_WORDS))
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), F.hash(slot, lit(seed)))
        for seed in (0, 1)
    )
    bit_mask = first_bit.bitwiseOR(second_bit)
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(broadcast(bitmap_df), might_contain, "left_semi")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table where ``combine`` reduces all rows merged for a key to its current state, usually one row.

    ``combine`` must be commutative and associative, like a maximum or a sum. A merge then only
    has to append a delta: readers apply the deltas, which are periodically compacted into the
    base files.

    Each write is sorted by a hash of the ``found_by`` lookup columns. A lookup pushes its hashes down to the
    scan, where Parquet statistics skip the pages that can't contain them. A lookup with very many values reads
    every page, but shuffles little more than the requested rows.
    """

    table: Table
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    found_by: Sequence[str] = ()

    def merge(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Atomically upsert the changes, inserting new keys and updating existing ones."""
        self.merge_combined(self.combine(changes_df), label)

    def merge_combined(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Upsert changes that are already reduced, so that ``combine`` would be a no-op."""
        self.table.append(self._sorted(changes_df), label)
        base_part, *delta_parts = self.table.parts()
        if _total_bytes(delta_parts) > COMPACTION_RATIO * base_part.size_bytes:
            self.table.rewrite(
                self._sorted(self.combine(self.table.read().drop(SLOT_COLUMN)))
            )

    def read(self) -> DataFrame:
        """Return the current rows with all deltas applied."""
        parts, keys = self.table.parts(), list(self.keys)
        base_df, delta_df = (
            self.table.read_parts(subset).drop(SLOT_COLUMN)
            for subset in (parts[:1], parts[1:])
        )
        if len(parts) < 2:
            return base_df
        if _total_bytes(parts[1:]) > _SMALL_DELTA_BYTES:
            return self.combine(base_df.unionByName(delta_df))
        upserted_df = self.combine(
            base_df.join(delta_df, keys, "left_semi").unionByName(delta_df)
        )
        return (
            base_df.join(delta_df, keys, "left_anti")
            .unionByName(upserted_df)
            .select(base_df.columns)
        )

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``lookup_df``, whose columns must be all of ``found_by`` or only the first."""
        return self.combine(
            join_lookup(
                self._scan_for(lookup_df).drop(SLOT_COLUMN),
                lookup_df.distinct(),
                lookup_df.columns,
                "left_semi",
            )
        )

    def _slot(self, columns: Sequence[str]) -> Column:
        """Build the sort key: the first column's hash in the high bits to cluster its rows, the rest in the low bits."""
        first_col, *other_cols = (
            col(name).cast("string") for name in self.found_by if name in columns
        )
        return xxhash64(first_col).bitwiseAND(~_LOW_BITS_MASK) + (
            xxhash64(*other_cols).bitwiseAND(_LOW_BITS_MASK) if other_cols else 0
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(SLOT_COLUMN, self._slot(self.found_by)).orderBy(SLOT_COLUMN)
            if self.found_by
            else df
        )

    def _scan_for(self, lookup_df: DataFrame) -> DataFrame:
        df = self.table.read()
        if not self.found_by:
            return df
        slots = (
            lookup_df.select(self._slot(lookup_df.columns))
            .distinct()
            .take(_MAX_PUSHDOWN_VALUES + 1)
        )
        if len(slots) > _MAX_PUSHDOWN_VALUES:
            return _prefilter_by_slot(df, lookup_df, self._slot(lookup_df.columns))
        range_width = (
            _LOW_BITS_MASK if len(lookup_df.columns) < len(self.found_by) else 0
        )
        range_predicates = [
            f"{SLOT_COLUMN} >= {slot} AND {SLOT_COLUMN} <= {slot + range_width}"
            for (slot,) in slots
        ]
        return df.filter(_build_or_predicate(range_predicates or ["false"]))
