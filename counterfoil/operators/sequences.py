"""Running totals, row numbers, ranks and medians over groups of any size.

A window function processes a whole group in one task, so these operators only do that for groups
known to be small enough. Larger groups, and whole tables, are range-partitioned by the sort order.
Each partition is summed in parallel and then offset by the totals of the preceding partitions.

The input is read more than once, so it should be cheap to recompute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from counterfoil import settings
from counterfoil.functions.text import as_column
from counterfoil.operators.joins import join_lookup, split_by_group_size
from counterfoil.storage.scratch import materialize

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, group: Sequence[str], order: Order, **amounts: Column
) -> DataFrame:
    """Add a per-group cumulative sum for each keyword argument, in a column named after the keyword.

    ``order`` must be unique within each group, and the amounts must not be null.
    """
    if not group:
        return with_range_partitioned_totals(df, group, order, amounts)
    unskewed, skewed = split_by_group_size(
        df, group, settings.GROUP_ROWS.of(df.sparkSession)
    )
    totals = _with_window_totals(unskewed, group, order, amounts)
    return (
        totals
        if skewed is None
        else totals.unionByName(
            with_range_partitioned_totals(skewed, group, order, amounts)
        )
    )


def _with_window_totals(
    df: DataFrame, group: Sequence[str], order: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )


def with_range_partitioned_totals(
    df: DataFrame, group: Sequence[str], order: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add running totals using range partitioning, skipping the size check for groups known to be large."""
    # Range boundaries come from a sample, so materialize the partitions before reading them twice.
    range_keys = {"_range": spark_partition_id(), "_group": struct(lit(0), *group)}
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumns(range_keys)
    )

    preceding = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    prior_totals = struct(
        *(F.sum(name).over(preceding).alias(name) for name in amounts)
    )
    # Only a partition's first group can continue from an earlier one, so at most one row per partition is broadcast.
    offsets = range_totals.select(
        *range_keys, when(count("*").over(preceding) > 0, prior_totals).alias("_before")
    ).dropna()

    local_totals = _with_window_totals(
        partitioned, list(range_keys), order, amounts
    ).join(broadcast(offsets), list(range_keys), "left")
    running_totals = {
        name: col(name) + coalesce(col("_before")[name], lit(0)) for name in amounts
    }
    return local_totals.withColumns(running_totals).drop(*range_keys, "_before")


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(df, group, order, **{name: lit(1)})


def with_page_number(
    df: DataFrame, group: Sequence[str], order: Order, page_size: int
) -> DataFrame:
    """Paginate each group into pages of ``page_size`` rows, adding 1-based ``row_no`` and ``page_no``."""
    if page_size < 1:
        raise ValueError(f"a page must hold at least one row, not {page_size}")
    numbered = with_row_number(df, group, order, "row_no")
    return numbered.withColumn("page_no", floor((col("row_no") - 1) / page_size) + 1)


def with_rank(
    df: DataFrame, group: Sequence[str], ascending: Order, name: str
) -> DataFrame:
    """Add each row's rank within its group. As with SQL ``RANK``, ties share a rank and leave a gap after it.

    Ties are aggregated first, so any number of tied rows is sorted as a single row.
    """
    sort_keys = {
        f"_order_{position}": as_column(key) for position, key in enumerate(ascending)
    }
    keyed = df.withColumns(sort_keys)
    tie_counts = keyed.groupBy(*group, *sort_keys).agg(count("*").alias("_ties"))
    cumulative = with_range_partitioned_totals(
        tie_counts, group, list(sort_keys), {"_through": col("_ties")}
    )
    ranks = cumulative.select(
        *group, *sort_keys, (col("_through") - col("_ties") + 1).alias(name)
    )
    return join_lookup(keyed, ranks, [*group, *sort_keys]).drop(*sort_keys)


def exact_median(
    df: DataFrame, group: Sequence[str], value: Column | str, name: str
) -> DataFrame:
    """Return each group's exact median and ``row_count``, averaging the two middle values for an even count.

    The built-in ``median`` holds all of a group's distinct values in one task's memory. This version
    builds a histogram and locates the median from its cumulative counts.
    """
    histogram = materialize(
        df.groupBy(*group, as_column(value).alias("_value")).agg(
            count("*").alias("_rows")
        )
    )
    group_sizes = histogram.groupBy(*group).agg(F.sum("_rows").alias("row_count"))
    cumulative = with_running_totals(
        histogram, group, ["_value"], _through=col("_rows")
    )
    prior_count = col("_through") - col("_rows")
    running_count = col("_through")
    size = col("row_count")
    middle = join_lookup(cumulative, group_sizes, group, "inner").filter(
        (2 * prior_count <= size) & (2 * running_count >= size)
    )
    return middle.groupBy(*group).agg(
        avg("_value").alias(name), F.max("row_count").alias("row_count")
    )
