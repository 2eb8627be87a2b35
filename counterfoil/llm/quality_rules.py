"""Quality rules with adaptive thresholds per language and source, using only built-in Spark functions.

Metrics are computed once per document. Each signal's distribution per language and source is summarized in a DDSketch
(Masson, Rim and Lee, 2019), a histogram with geometrically growing buckets. Sketches are plain rows that merge by
summing counts, so they can be persisted and combined across tasks, groups and crawls in any order. A document is
rejected if a signal falls outside its group's interquartile range (IQR) fences. Unlike a percentile cutoff, fences
drop nothing from a group that is entirely clean.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    ln,
    map_filter,
    map_from_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from counterfoil.llm.corpus import (
    WORD_PATTERN,
    join_lookup_table,
    pack_rows,
    row_key,
    store,
    text_or_empty,
)
from counterfoil.operators.frames import union_all
from counterfoil.operators.joins import join_lookup

GROUP_COLUMNS = ["lang", "source"]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Thresholds for the base rule, which applies to every group.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

# Lower bound on each signal's IQR. Most clean texts have no symbols or repeats at all, and with an IQR of zero
# a single occurrence would be an outlier.
MIN_IQR_BY_SIGNAL = {
    "word_length": 0.5,
    "symbols_per_word": 0.03,
    "duplicate_line_share": 0.125,
    "repeat_share": 0.125,
}

# Signals for which unusually low values are also outliers.
TWO_SIDED_SIGNALS = ("word_length",)

# Ratio between consecutive bucket upper bounds, which gives quantiles within 1% relative error.
_BUCKET_GROWTH_FACTOR = 1.02

# Values at or below this threshold go in the lowest bucket.
_ZERO_THRESHOLD = 1e-6


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if it is used in a per-element lambda."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array entries whose key occurs more than once. Sorting the array must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            matches_previous, matches_next = (
                key(get(sorted_entries, index + offset)) == key(entry)
                for offset in (-1, 1)
            )
            return matches_previous | matches_next

        return F.filter(sorted_entries, is_duplicate)

    return _evaluate_once(sort_array(entries), keep_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Integers sort much faster than strings, so each trigram is first packed into a long, with a hash in the upper 32
    bits and its position in the lower 32. Only trigrams that share a hash are then compared as strings.
    """

    def pack_trigram(word: Column, index: Column) -> Column:
        return shiftleft(xxhash64(word, words[index + 1], words[index + 2]), 32) + index

    def build_trigram(index: Column) -> Column:
        return struct(
            concat_ws(" ", words[index], words[index + 1], words[index + 2]).alias(
                "window"
            ),
            index.alias("at"),
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _filter_duplicate_entries(
        transform(start_words, pack_trigram), lambda packed: shiftright(packed, 32)
    )
    candidate_positions = transform(
        candidates, lambda packed: packed.bitwiseAND(2**32 - 1).cast("int")
    )
    repeated_positions = _filter_duplicate_entries(
        transform(candidate_positions, build_trigram), lambda entry: entry["window"]
    )["at"]
    return size(
        array_distinct(
            flatten(
                transform(
                    repeated_positions, lambda index: array(index, index + 1, index + 2)
                )
            )
        )
    )


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``row_key``, ``GROUP_COLUMNS``, ``COUNT_COLUMNS``, ``n_lines`` and ``base_failed`` flag."""
    tokenized = docs.select(
        row_key(docs),
        *(col(name).cast("string") for name in GROUP_COLUMNS),
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
        regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(col("words")),
        "n_lines": size("lines"),
    }
    metrics = tokenized.select(
        "row_key",
        *GROUP_COLUMNS,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _quality_signals() -> Column:
    ratios = {
        "word_length": try_divide("word_chars", "n_words"),
        "symbols_per_word": try_divide("n_symbols", "n_words"),
        "duplicate_line_share": try_divide("n_dup_lines", "n_lines"),
        "repeat_share": try_divide("n_repeat_words", "n_words"),
    }
    return _as_map(ratios)


def _as_map(values: dict) -> Column:
    return create_map(*(lit(part) for entry in values.items() for part in entry))


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build sketches of the documents that pass the base rule: a ``count`` per group, ``signal`` and ``bucket``."""
    signal_values = metrics.filter(~col("base_failed")).select(
        *GROUP_COLUMNS, explode(_quality_signals()).alias("signal", "value")
    )
    bucket = ceil(
        ln(greatest("value", lit(_ZERO_THRESHOLD))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return signal_values.groupBy(
        *GROUP_COLUMNS, "signal", bucket.alias("bucket")
    ).count()


def merge_sketches(*sketches: DataFrame, group: list[str] = GROUP_COLUMNS) -> DataFrame:
    """Merge sketches from several corpora, or roll them up to a coarser grouping."""
    return (
        union_all(sketches)
        .groupBy(*group, "signal", "bucket")
        .agg(F.sum("count").alias("count"))
    )


def _compute_iqr_fences(
    sketches: DataFrame, group: list[str], width: float
) -> DataFrame:
    """Return each group's ``documents`` count and per-signal ``fences``.

    Each window partition holds only the buckets of one sketch.
    """
    sketch_window = Window.partitionBy(*group, "signal")
    cumulative = sketches.withColumns(
        {
            "through": F.sum("count").over(sketch_window.orderBy("bucket")),
            "documents": F.sum("count").over(sketch_window),
        }
    )

    def quantile(fraction: float) -> Column:
        bucket = F.min(
            when(col("through") >= fraction * col("documents"), col("bucket"))
        )
        return 2 * F.pow(_BUCKET_GROWTH_FACTOR, bucket) / (_BUCKET_GROWTH_FACTOR + 1)

    by_sketch = cumulative.groupBy(*group, "signal", "documents")
    quartiles = by_sketch.agg(quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))
    margin = width * greatest(
        col("q3") - col("q1"), _as_map(MIN_IQR_BY_SIGNAL)[col("signal")]
    )
    lower_fence = when(
        col("signal").isin(*TWO_SIDED_SIGNALS), col("q1") - margin
    ).otherwise(0.0)
    fence_entry = struct(
        "signal", struct(lower_fence.alias("low"), (col("q3") + margin).alias("high"))
    )
    return quartiles.groupBy(*group, "documents").agg(
        map_from_entries(collect_list(fence_entry)).alias("fences")
    )


def compute_adaptive_thresholds(
    sketches: DataFrame, width: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return each group's per-signal ``fences``, set ``width`` times the IQR beyond the quartiles.

    Groups with fewer than ``min_documents`` are too small for a reliable estimate and fall back to the fences of
    their language.
    """
    language_fences = _compute_iqr_fences(
        merge_sketches(sketches, group=["lang"]), ["lang"], width
    )
    with_fallback = join_lookup(
        _compute_iqr_fences(sketches, GROUP_COLUMNS, width),
        language_fences.select("lang", col("fences").alias("wider")),
        ["lang"],
    )
    fences = when(col("documents") >= min_documents, col("fences")).otherwise(
        col("wider")
    )
    return with_fallback.select(*GROUP_COLUMNS, fences.alias("fences"))


def _evaluate_rules(docs: DataFrame, width: float, min_documents: int) -> DataFrame:
    metrics = store(compute_document_metrics(docs))
    thresholds = store(
        compute_adaptive_thresholds(sketch_signals(metrics), width, min_documents)
    )

    def is_outlier(signal: Column, value: Column) -> Column:
        return ~value.between(
            col("fences")[signal]["low"], col("fences")[signal]["high"]
        )

    joined = join_lookup_table(metrics, thresholds, GROUP_COLUMNS)
    with_outliers = joined.withColumn(
        "outliers", map_keys(map_filter(_quality_signals(), is_outlier))
    )
    return with_outliers.withColumn(
        "kept", ~col("base_failed") & (size("outliers") == 0)
    )


def evaluate_documents(
    docs: DataFrame, width: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers`` (signals outside their fences).

    Returns one row per input row. Duplicates and rows with a null id are included, and count toward the sketches like
    any other row. Null or empty text has no words and fails the base rule; long text is not truncated. A null language
    or source forms its own group. Fences are inclusive. Other columns are ignored.
    """
    return _evaluate_rules(docs, width, min_documents).select(
        "row_key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def filter_documents(
    docs: DataFrame, width: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, unchanged and with all their columns."""
    rejected_keys = (
        _evaluate_rules(docs, width, min_documents)
        .filter(~col("kept"))
        .select("row_key")
        .distinct()
    )
    return join_lookup(pack_rows(docs), rejected_keys, ["row_key"], "left_anti").select(
        "row.*"
    )
