"""Candidate pair generation for a Jaccard similarity join, skipping pairs within the same connected component.

Uses prefix and positional filtering from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Each set's elements are sorted by ascending frequency. Two sets of sizes x and y meet the threshold t only if they share
t (x + y) / (1 + t) elements, so both must have at least that many left, starting at their first common element. An
element's position therefore bounds the size of any matching set for which it is the first common element; this bound
is the ``reach`` column. Only a short prefix needs indexing, and boilerplate shared by many documents sorts after it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    posexplode,
    sort_array,
    struct,
)

from counterfoil.llm.corpus import join_lookup_table, store
from counterfoil.operators.joins import join_lookup, tiled_join


def build_prefix_index(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return one entry per shared prefix element of each set, with its ``size`` and ``reach``.

    ``sets`` has one row per ``node``, holding its distinct ``elements``.
    """
    size = F.size("elements").cast("bigint").alias("size")
    exploded = sets.select("node", size, "elements").select(
        "node", "size", explode("elements").alias("element")
    )
    shared_counts = exploded.groupBy("element").count().filter(col("count") > 1)
    with_counts = join_lookup(
        exploded, shared_counts.hint("merge"), ["element"], "inner"
    )
    sorted_by_frequency = sort_array(collect_list(struct("count", "element")))
    sorted_sets = with_counts.groupBy("node", "size").agg(
        sorted_by_frequency.alias("all")
    )
    with_positions = sorted_sets.select(
        "node",
        "size",
        F.size("all").cast("bigint").alias("shared"),
        posexplode("all.element"),
    )
    max_match_size = floor(
        (col("shared") - col("pos")) * (100 + threshold_percent) / threshold_percent
    ) - col("size")
    entries = with_positions.select(
        "node", "size", col("col").alias("element"), max_match_size.alias("reach")
    )
    return entries.filter(100 * col("reach") >= threshold_percent * col("size"))


def _get_index_side(entries: DataFrame) -> DataFrame:
    """Return the entries that can be the smaller set of a pair, prefixing all but the join key with ``host_``."""
    column_mapping = {
        name: f"host_{name}" for name in entries.columns if name != "element"
    }
    return entries.filter(col("reach") >= col("size")).withColumnsRenamed(
        column_mapping
    )


def _is_candidate_pair() -> Column:
    within_size_bounds = (col("host_size") <= col("reach")) & (
        col("size") <= col("host_reach")
    )
    return within_size_bounds & (col("component") != col("host_component"))


def _select_candidate_pairs(candidates: DataFrame) -> DataFrame:
    pair_columns = greatest("node", "host_node").alias("a"), least(
        "node", "host_node"
    ).alias("b")
    return candidates.filter(_is_candidate_pair()).select(*pair_columns).distinct()


def likeliest_pairs(entries: DataFrame) -> DataFrame:
    """Pair each entry with the index-side entry that has the largest ``reach`` for the same element.

    ``entries`` must have a ``component`` column. This connects most of a large near-duplicate cluster with a linear
    number of pairs.
    """
    index_entry = struct("host_reach", "host_size", "host_node", "host_component")
    best_per_element = (
        _get_index_side(entries)
        .groupBy("element")
        .agg(F.max(index_entry).alias("host"))
        .select("element", "host.*")
    )
    return _select_candidate_pairs(
        join_lookup_table(entries, store(best_per_element), ["element"], "inner")
    )


def remaining_pairs(entries: DataFrame) -> DataFrame:
    """Return all pairs from different components that pass the filters.

    Entries are first joined to the index side's aggregated bounds per element and component, so pairs within a
    component are never generated.
    """
    index_side = _get_index_side(entries)
    group_keys = ["element", "host_component"]
    component_bounds = index_side.groupBy(*group_keys).agg(
        F.min("host_size").alias("host_size"), F.max("host_reach").alias("host_reach")
    )
    with_bounds = tiled_join(entries, store(component_bounds), ["element"])
    probe_side = store(
        with_bounds.filter(_is_candidate_pair()).drop("host_size", "host_reach")
    )
    return _select_candidate_pairs(
        tiled_join(probe_side, index_side, group_keys).filter(
            col("host_size") <= col("size")
        )
    )
