"""Skew-resistant joins for data in which one key holds a large share of the rows.

* ``join_lookup`` is a many-to-one join planned so that adaptive query execution (AQE) can split skewed partitions.
* ``tiled_join`` is a many-to-many join that returns every pair and salts skewed keys on both sides.
* ``BlockedJoin`` pairs rows that have equal blocking keys and meet a fuzzy condition, without an
  all-pairs comparison in skewed blocks.

The last two count their keys before joining, so their inputs should be cheap to read twice.

Spark's size estimates ignore ``explode``. Exploded join inputs therefore get a ``merge`` hint,
so that they are never broadcast because of an underestimate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    equal_null,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from counterfoil import settings
from counterfoil.operators.frames import keep_least, repartition_for_compute, union_all
from counterfoil.storage.scratch import materialize

SEARCH_KEY = "search_key"

# Expected number of sampled rows for a group whose size is exactly at the limit.
_EXPECTED_SAMPLES_AT_LIMIT = 32

# Maximum number of skewed keys to broadcast. Larger sets are materialized and joined like any other table.
_MAX_BROADCAST_KEYS = 10_000

SearchIndex = Callable[
    [DataFrame, DataFrame, Sequence[str]], tuple[DataFrame, DataFrame]
]


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has one row per key, using null-safe equality.

    AQE only splits a skewed partition if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A table just aggregated by the join key does not
    qualify, so the hot key would stay in one task. Adding the key's hash to the join condition
    restores both conditions, and lets the sort compare numbers instead of strings.
    """
    aliases = {name: f"_table_{name}" for name in on}
    df = df.withColumn("_hash", xxhash64(*on))
    types = {field.name: field.dataType for field in df.schema.toNullable()}
    # Cast to matching types, because an int and a bigint of the same value hash differently.
    cast_keys = [col(name).cast(types[name]) for name in on]
    lookup_df = lookup_df.withColumn(
        "_table_hash", xxhash64(*cast_keys)
    ).withColumnsRenamed(aliases)
    conditions = [
        col("_hash") == col("_table_hash"),
        *(equal_null(name, alias) for name, alias in aliases.items()),
    ]
    return df.join(lookup_df, conditions, how).drop(
        "_hash", "_table_hash", *aliases.values()
    )


def find_skewed_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the keys with more than about ``limit`` rows in total, with per-input counts ``rows_0``, ``rows_1``, etc.

    Returns None if no key is skewed, which is the usual case and lets the caller use its regular plan.
    The result only selects between equivalent plans, so counts are estimated from a sample.
    The probability of missing a group of three times the limit is below 1e-12.
    """
    fraction = min(_EXPECTED_SAMPLES_AT_LIMIT / limit, 1.0)
    tagged = union_all(
        df.select(*keys, lit(side).alias("_side")) for side, df in enumerate(dfs)
    )
    counts = {
        f"rows_{side}": count_if(col("_side") == side) / fraction
        for side in range(len(dfs))
    }
    sizes = (
        tagged.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    skewed_keys = sizes.filter(sum(map(col, counts)) > limit)
    collected = skewed_keys.limit(_MAX_BROADCAST_KEYS + 1).toArrow()
    if collected.num_rows > _MAX_BROADCAST_KEYS:
        return materialize(skewed_keys)
    return (
        broadcast(
            skewed_keys.sparkSession.createDataFrame(collected, skewed_keys.schema)
        )
        if collected.num_rows
        else None
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of up to about ``limit`` rows and larger groups (None if there are none)."""
    skewed_keys = find_skewed_keys([df], keys, limit)
    if skewed_keys is None:
        return df, None
    return join_lookup(df, skewed_keys, keys, "left_anti"), join_lookup(
        df, skewed_keys, keys, "left_semi"
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an inner equi-join that spreads the pairs of each skewed key across tasks.

    Both sides of a skewed key are salted, and each combination of salts is joined as a separate tile.
    The salt is a hash of the whole row, so input rows should be distinct.
    """
    spark = left.sparkSession
    tile_rows = settings.TILE_ROWS.of(spark)
    num_partitions = settings.SHUFFLE_PARTITIONS.of(spark)
    skewed_keys = find_skewed_keys([left, right], on, tile_rows)
    if skewed_keys is None:
        return left.join(right.hint("merge"), list(on))

    def num_salts(side: int) -> Column:
        return least(
            ceil(greatest(f"rows_{side}", lit(1)) / tile_rows), lit(4 * num_partitions)
        )

    def add_salts(df: DataFrame, side: int) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), num_salts(side)).alias(f"_strip_{side}")
        other_salts = explode(sequence(lit(0), num_salts(1 - side) - 1)).alias(
            f"_strip_{1 - side}"
        )
        salted = join_lookup(df, skewed_keys, on).select(*df.columns, salt, other_salts)
        return repartition_for_compute(salted, *on, "_strip_0", "_strip_1")

    joined = add_salts(left, 0).join(
        add_salts(right, 1).hint("merge"), [*on, "_strip_0", "_strip_1"]
    )
    return joined.drop("_strip_0", "_strip_1")


def filter_to_shared_keys(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """Filter both sides to the ``search_key`` values they share, then deduplicate and materialize them.

    Most search keys have no match, which can be determined from the key column alone.
    """
    left_keys, right_keys = (
        side.select(SEARCH_KEY).distinct() for side in (left, right)
    )
    shared_keys = materialize(left_keys.join(right_keys.hint("merge"), SEARCH_KEY))
    return [
        materialize(
            join_lookup(side, shared_keys, [SEARCH_KEY], "left_semi").distinct()
        )
        for side in (left, right)
    ]


def grid_cell(value: Column, tolerance: float) -> Column:
    """Return a value's grid cell. Use with ``explode_nearby_cells`` to turn a range join into an equi-join."""
    return floor(value / (4 * tolerance + 1))


def explode_nearby_cells(value: Column, tolerance: float) -> Column:
    """Generate a row for each of the one or two grid cells that cover the range ``value`` +/- ``tolerance``."""
    if tolerance < 0:
        raise ValueError(f"a tolerance cannot be negative: {tolerance}")
    return explode(
        sequence(
            grid_cell(value - tolerance, tolerance),
            grid_cell(value + tolerance, tolerance),
        )
    )


@dataclass(frozen=True)
class BlockedJoin:
    """Join rows that have equal blocking keys (``block``) and satisfy ``condition``.

    Nearly all blocks contain only a few rows and use an equi-join that evaluates the condition on each
    pair. That is quadratic in a skewed block, so its rows go through ``index`` instead. The index
    assigns ``search_key`` values to the rows of both sides such that any two rows satisfying the
    condition share at least one. Only rows that share a search key are then compared.

    Rows must be distinct within each side, and the sides may have only the blocking columns in common.
    """

    block: Sequence[str]
    condition: Column
    index: SearchIndex

    def inner(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return one row per matching pair."""
        unskewed, skewed = self.split(left, right)
        parts = [self.direct(*unskewed, "inner")]
        if skewed:
            parts.append(self.searched(*skewed))
        return union_all(parts)

    def full(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return one row per matching pair, plus the unmatched rows of both sides."""
        unskewed, skewed = self.split(left, right)
        parts = [self.direct(*unskewed, "full")]
        if skewed:
            pairs = materialize(self.searched(*skewed))
            parts += [pairs, *(_exclude_paired_rows(side, pairs) for side in skewed)]
        return union_all(parts)

    def unpaired(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return the unmatched rows of both sides, without enumerating all pairs in skewed blocks."""
        unskewed, skewed = self.split(left, right)
        parts = [self.direct(*unskewed, "full", unpaired_only=True)]
        if skewed:
            left_keyed, right_keyed = self._keyed(*skewed)
            parts.append(
                _exclude_paired_rows(skewed[0], self._leading(left_keyed, right_keyed))
            )
            parts.append(
                _exclude_paired_rows(skewed[1], self._leading(right_keyed, left_keyed))
            )
        return union_all(parts)

    def first_partners(
        self, left: DataFrame, right: DataFrame, left_order: str, right_order: str
    ) -> DataFrame:
        """Return pairs that include each row's first match, according to the other side's order column.

        Avoids enumerating all pairs in skewed blocks. The result may contain extra pairs and duplicates.
        """
        unskewed, skewed = self.split(left, right)
        parts = [self.direct(*unskewed, "inner")]
        if skewed:
            left_keyed, right_keyed = self._keyed(*skewed)
            parts.append(self._leading(left_keyed, right_keyed, right_order))
            parts.append(self._leading(right_keyed, left_keyed, left_order))
        return union_all(parts)

    @property
    def _search_keys(self) -> list[str]:
        return [*self.block, SEARCH_KEY]

    def split(
        self, *sides: DataFrame
    ) -> tuple[Sequence[DataFrame], Sequence[DataFrame]]:
        """Split each side into unskewed and skewed blocks. The skewed sides are materialized, or ``()`` if none."""
        skewed_keys = find_skewed_keys(
            sides, self.block, settings.BLOCK_ROWS.of(sides[0].sparkSession)
        )
        if skewed_keys is None:
            return sides, ()
        unskewed = [
            join_lookup(side, skewed_keys, self.block, "left_anti") for side in sides
        ]
        return unskewed, [
            materialize(join_lookup(side, skewed_keys, self.block, "left_semi"))
            for side in sides
        ]

    def direct(
        self, left: DataFrame, right: DataFrame, how: str, unpaired_only: bool = False
    ) -> DataFrame:
        """Join unskewed blocks directly on the blocking keys and the condition."""
        aliases = {name: f"_right_{name}" for name in self.block}
        key_conditions = [col(name) == col(alias) for name, alias in aliases.items()]
        joined = left.join(
            right.withColumnsRenamed(aliases), [*key_conditions, self.condition], how
        )
        if unpaired_only:
            joined = joined.filter(key_conditions[0].isNull())
        return joined.withColumns(
            {name: coalesce(name, alias) for name, alias in aliases.items()}
        ).drop(*aliases.values())

    def _keyed(self, left: DataFrame, right: DataFrame) -> list[DataFrame]:
        return filter_to_shared_keys(*self.index(left, right, self.block))

    def searched(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Find the matching pairs in skewed blocks using the search index."""
        candidates = tiled_join(*self._keyed(left, right), self._search_keys)
        return candidates.filter(self.condition).drop(SEARCH_KEY).distinct()

    def _leading(
        self, keyed: DataFrame, other_keyed: DataFrame, *order: str
    ) -> DataFrame:
        """Match each row to the first candidate per search key, falling back to all candidates if that one fails."""
        first_candidates = join_lookup(
            keyed,
            keep_least(other_keyed, self._search_keys, order),
            self._search_keys,
            "inner",
        )
        unmatched = materialize(
            first_candidates.filter(~self.condition.eqNullSafe(True)).select(
                keyed.columns
            )
        )
        candidates = first_candidates.unionByName(
            tiled_join(unmatched, other_keyed, self._search_keys)
        )
        return candidates.filter(self.condition).drop(SEARCH_KEY)


def _exclude_paired_rows(df: DataFrame, pairs: DataFrame) -> DataFrame:
    return join_lookup(df, pairs.select(df.columns).distinct(), df.columns, "left_anti")
