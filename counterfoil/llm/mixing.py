"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Every document in a source has the same expected number of copies: the source's target divided by its size. The
sampler takes a cumulative sum of these per source, adds one random offset, and emits a document once for each integer
that its interval crosses. Each document therefore gets its expected count rounded up or down. Summing from longest to
shortest keeps a source's sampled word count within one longest document of its target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from counterfoil import settings
from counterfoil.llm.corpus import (
    WORD_PATTERN,
    join_lookup_table,
    pack_rows,
    row_key,
    store,
    text_or_empty,
)
from counterfoil.operators.joins import find_skewed_keys, join_lookup
from counterfoil.operators.sequences import with_range_partitioned_totals

# A function that adds a ``weight`` column to the sources DataFrame.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copies are summed as exact decimals, so the result doesn't depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(20,12)"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""
    weight = lit(float(default))
    for source, source_weight in weights.items():
        weight = when(col("source").eqNullSafe(source), float(source_weight)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_range_partitioned_totals(
            sources, [], [asc_nulls_last("source")], {"number": lit(1)}
        )
        weight_index = ((col("number") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit(list(map(float, weights)))[weight_index]
        ).drop("number")

    return assign_weights


def compute_source_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Return ``source``, ``source_size`` and a ``target`` word count computed from each source's ``weight``.

    ``share`` of all words is allocated by weight using water-filling: each source is capped at ``max_repeats`` times
    its size, and the excess is redistributed. Sources saturate in order of cap per unit weight. The level (remaining
    words per unit weight) rises until the first unsaturated source, so the maximum level is the final one.
    """
    cap = max_repeats * col("source_size").cast("double")
    weight = col("weight")
    sum_columns = {
        "size_through": col("source_size"),
        "weight_through": weight.cast("decimal(28,12)"),
    }
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, sum_columns["weight_through"]))
    ).first()
    running_totals = with_range_partitioned_totals(
        sources.filter(weight > 0), [], [cap / weight, "source"], sum_columns
    )
    remaining_words = share * (total_words or 0) - max_repeats * (
        col("size_through") - col("source_size")
    )
    remaining_weight = (lit(total_weight) - col("weight_through")).cast(
        "double"
    ) + weight
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = when(weight > 0, least(cap, words_per_weight * weight)).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))


def _sample_copy_counts(
    docs: DataFrame, weighting: Weighting, share: float, max_repeats: float, seed: int
) -> DataFrame:
    if share < 0 or max_repeats < 0:
        raise ValueError("the share and the number of repeats cannot be negative")
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = store(
        docs.select(
            row_key(docs), col("source").cast("string"), word_count.alias("size")
        )
    )
    sources = weighting(
        store(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    docs_with_targets = join_lookup_table(
        doc_sizes,
        store(compute_source_targets(sources, share, max_repeats)),
        ["source"],
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _COPIES_TYPE
    )
    order_by = [desc("size"), xxhash64(lit(seed), "row_key.doc_id"), "row_key"]
    running_totals = with_range_partitioned_totals(
        docs_with_targets, ["source"], order_by, {"through": expected_copies}
    )
    offset = (pmod(xxhash64(lit(seed), "source"), lit(10**12)) / 10**12).cast(
        _COPIES_TYPE
    )
    copies = floor(col("through") + offset) - floor(
        col("through") - expected_copies + offset
    )
    return running_totals.withColumn("copies", copies.cast("bigint"))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``size`` in words, its source's size and ``target``, its ``copies`` and the words ``taken``.

    Each input row is sampled separately and produces one output row, including duplicates and rows with a null id.
    Ties in size are broken by a seeded hash, so reruns are deterministic. Null or empty text has size 0. A null source
    is treated like any other. Sources with no words or no positive weight get no copies. Other columns are ignored.
    """
    copy_counts = _sample_copy_counts(
        docs, weighting, share, max_repeats, seed
    ).withColumn("taken", col("copies") * col("size"))
    return copy_counts.select(
        "row_key.doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def mix_documents(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with all columns unchanged, by the copy count from ``plan_mix``.

    The texts are shuffled once. A second shuffle is added only when a heavily duplicated row causes skew, so that
    its copies are written by many tasks.
    """
    copy_counts = _sample_copy_counts(docs, weighting, share, max_repeats, seed).select(
        "row_key", "copies"
    )
    sampled_keys = copy_counts.filter(col("copies") > 0)
    distinct_docs = pack_rows(docs).dropDuplicates(["row_key"])
    is_balanced = (
        find_skewed_keys(
            [copy_counts], ["row_key"], settings.GROUP_ROWS.of(docs.sparkSession)
        )
        is None
    )
    sampled_docs = (
        sampled_keys.join(distinct_docs, "row_key")
        if is_balanced
        else join_lookup(sampled_keys, distinct_docs, ["row_key"], "inner")
    )
    return sampled_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
