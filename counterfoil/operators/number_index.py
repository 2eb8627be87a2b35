"""Search indexes for matching invoice numbers in skewed blocks without an all-pairs comparison.

Both indexes take a ledger side with ``ledger_number`` and a portal side with ``portal_number``.
They produce no false negatives; false positives are filtered out by the join condition.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    inline,
    left,
    lit,
    min_by,
    overlay,
    regexp_extract,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from counterfoil.functions.numbers import (
    ALL_RULES,
    first_digit_run,
    literal_runs,
    strip_leading_zeros,
    unpadded_segment,
)
from counterfoil.operators.frames import repartition_for_compute, union_all
from counterfoil.operators.joins import SEARCH_KEY, join_lookup
from counterfoil.schemas import FEEDS, PORTAL
from counterfoil.storage.scratch import materialize

# Rules that reduce to equality of a key derived independently from each number.
_RULE_KEY_EXTRACTORS = {
    "identical": col,
    "unpadded": strip_leading_zeros,
    "first_segment": lambda number: unpadded_segment(number, 1),
    "last_segment": lambda number: unpadded_segment(number, -1),
}

# Together with ``contains``, these rules cover every match. Only the last produces multiple keys per number.
KEYED_RULES = ("first_segment", "last_segment", "digit_prefix")

# Numbers up to this length are indexed by their deletion variants, and longer ones by their segments.
_MAX_DELETION_KEY_LENGTH = 18


def _key(block: Sequence[str], key_type: str, text: Column | str) -> Column:
    return xxhash64(*block, lit(key_type), text).alias(SEARCH_KEY)


def _explode_range(end: Column) -> Column:
    """Generate one row per integer from 1 to ``end`` inclusive, or no rows if ``end`` is below 1."""
    return explode(when(end >= 1, sequence(lit(1), end)))


def exact_keys(rule: str, feed: str) -> Column:
    """Return a number's keys for any rule except ``contains``. Two numbers satisfy the rule if they share a key."""
    if rule != "digit_prefix":
        return array(_RULE_KEY_EXTRACTORS[rule](f"{feed}_number"))
    if feed == PORTAL:
        return array_compact(array(first_digit_run("portal_number")))
    leading_digits = regexp_extract("ledger_number", r"\A[0-9]*", 0)
    return transform(
        array_repeat(leading_digits, F.length(leading_digits)),
        lambda digits, i: left(digits, i + 1),
    )


def with_exact_keys(
    df: DataFrame, feed: str, block: Sequence[str], rules: Sequence[str]
) -> DataFrame:
    """Explode rows by ``hub``, a struct of block, rule and key. All ledger and portal rows sharing a hub match."""

    def build_hubs(rule: str) -> Column:
        rule_col = lit(rule).alias("rule")
        return transform(
            exact_keys(rule, feed),
            lambda key: struct(*block, rule_col, key.alias("key")),
        )

    return df.withColumn("hub", explode(concat(*map(build_hubs, rules))))


def rule_index(
    ledger: DataFrame,
    portal: DataFrame,
    block: Sequence[str],
    rules: Collection[str] = ALL_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Add search keys such that two numbers in a block share one whenever any of ``rules`` accepts them."""
    redundant = {"unpadded"} if "first_segment" in rules else set()
    ledger_keys, portal_keys = zip(
        *(
            _build_rule_keys(rule, ledger, portal, block)
            for rule in rules
            if rule not in redundant
        )
    )
    return union_all(ledger_keys), union_all(portal_keys)


def _build_rule_keys(
    rule: str, ledger: DataFrame, portal: DataFrame, block: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    if rule == "contains":
        return _build_containment_keys(ledger, portal, block)
    return tuple(
        df.withColumn("key", explode(exact_keys(rule, feed))).select(
            *df.columns, _key(block, rule, "key")
        )
        for df, feed in zip((ledger, portal), FEEDS)
    )


def _build_containment_keys(
    ledger: DataFrame, portal: DataFrame, block: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Index each portal number by one of its literal runs, and each ledger number by its substrings.

    The run that is least frequent among the ledger numbers is chosen, which avoids a prefix common to all of
    a supplier's numbers. Substrings are only generated for the run lengths that occur in the block.
    """
    runs = portal.withColumn(
        "run", explode_outer(literal_runs("portal_number"))
    ).fillna("", ["run"])
    run_lengths = runs.groupBy(*block).agg(
        collect_set(F.length("run")).alias("lengths")
    )
    ledger_keys = (
        repartition_for_compute(
            join_lookup(ledger, run_lengths, block, "inner"), *ledger.columns
        )
        .withColumn("length", explode("lengths"))
        .withColumn(
            "start", _explode_range(F.length("ledger_number") - col("length") + 1)
        )
        .select(
            *ledger.columns,
            _key(block, "part", substr("ledger_number", "start", "length")),
        )
    )
    frequencies = (
        ledger_keys.groupBy(SEARCH_KEY).agg(count("*").alias("frequency")).hint("merge")
    )
    run_frequencies = join_lookup(
        runs.select(*portal.columns, _key(block, "part", "run")),
        frequencies,
        [SEARCH_KEY],
    )
    rarest_key = min_by(SEARCH_KEY, coalesce("frequency", lit(0))).alias(SEARCH_KEY)
    return ledger_keys, materialize(
        run_frequencies.groupBy(*portal.columns).agg(rarest_key)
    )


def with_edit_keys(
    df: DataFrame, column: str, max_edits: int, block: Sequence[str] = ()
) -> DataFrame:
    """Add search keys such that two strings in a block share one if their edit distance is at most ``max_edits``.

    Uses symmetric deletion: such strings become equal after deleting up to ``max_edits`` characters from each.
    """
    variants = repartition_for_compute(df, *df.columns).withColumns(
        {"text": col(column), "cut": lit(1)}
    )
    for _ in range(max_edits):
        # Delete left to right so that each set of positions is generated once. A position past the end is a no-op.
        variants = variants.withColumn(
            "cut", explode(sequence("cut", F.length("text") + 1))
        )
        variants = variants.withColumn("text", overlay("text", lit(""), "cut", 1))
    return variants.select(*df.columns, _key(block, "shortened", "text"))


def _with_segment_keys(
    df: DataFrame, column: str, max_edits: int, max_shift: int, block: Sequence[str]
) -> DataFrame:
    """Index long strings by ``max_edits + 1`` segments, at least one of which is unchanged by ``max_edits`` edits.

    One side is segmented as is. The other, with a nonzero ``max_shift``, emits each substring that could be the first
    unchanged segment of a longer or shorter match (Li et al., "Pass-Join", 2011): 19 keys for two edits, at any length.
    """
    segment_specs = [
        struct(
            lit(length_diff).alias("surplus"),
            lit(segment).alias("segment"),
            lit(shift).alias("shift"),
        )
        for length_diff in range(-max_shift, max_shift + 1)
        for segment in range(max_edits + 1)
        for shift in range(-max_shift, max_shift + 1)
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
    length = F.length(column) - col("surplus")
    start, end = (
        floor(length * (col("segment") + offset) / (max_edits + 1)) for offset in (0, 1)
    )
    segment_text = substr(
        column, (start + col("shift") + 1).cast("int"), (end - start).cast("int")
    )
    segments = df.select("*", inline(array(*segment_specs))).filter(
        length > _MAX_DELETION_KEY_LENGTH
    )
    return segments.select(
        *df.columns, _key(block, "segment", struct(length, "segment", segment_text))
    )


def edit_index(
    ledger: DataFrame, portal: DataFrame, block: Sequence[str], max_edits: int
) -> tuple[DataFrame, DataFrame]:
    """Add search keys such that two numbers of any length share one if their edit distance is at most ``max_edits``.

    Deletion keys stay selective for short numbers with a common supplier prefix, but grow quadratically with length.
    """

    def add_search_keys(df: DataFrame, column: str, max_shift: int) -> DataFrame:
        short_numbers = df.filter(
            F.length(column) <= _MAX_DELETION_KEY_LENGTH + max_shift
        )
        segment_keys = _with_segment_keys(df, column, max_edits, max_shift, block)
        return with_edit_keys(short_numbers, column, max_edits, block).union(
            segment_keys
        )

    return add_search_keys(ledger, "ledger_number", max_edits), add_search_keys(
        portal, "portal_number", 0
    )
