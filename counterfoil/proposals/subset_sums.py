"""Subset-sum matching of an open invoice to a few open invoices and credit notes in the other feed.

Any of the supplier's open invoices can be a part, regardless of date. Candidates are grouped into *pools*: first those
that share a digit sequence with the invoice's number, or share its date, then, for invoices still unmatched, all of the
supplier's. Within a pool the smallest subset is preferred, so each larger size is only tried for unmatched totals.
Single parts are found with an equi-join. Larger subsets have far more candidates than matches, so each task receives a
pool's sorted amounts and only the matches are shuffled. Large pools are split into bands that run in separate tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    explode,
    expm1,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from counterfoil import settings
from counterfoil.operators.frames import keep_least, repartition_for_compute, union_all
from counterfoil.operators.joins import grid_cell, explode_nearby_cells, join_lookup
from counterfoil.operators.staging import other_feed
from counterfoil.plans.feeds import load_open_invoices
from counterfoil.proposals.sum_bands import search_band
from counterfoil.storage.scratch import materialize

_POOL_KEYS = ["feed", "gstin", "evidence", "clue"]
_TARGET_KEYS = [*_POOL_KEYS, "total"]

# A pool's amounts are replicated to every band, so each band needs many tiles of work to amortize the copy.
_TILES_PER_BAND = 64


def _pool_key(evidence: str, key_value: Column) -> Column:
    return struct(lit(evidence).alias("evidence"), key_value.alias("clue"))


def _evidence_pools() -> Column:
    digit_tokens = array_distinct(regexp_extract_all("number", lit("[1-9][0-9]*"), 0))
    number_pools = transform(digit_tokens, lambda token: _pool_key("number", token))
    return array_append(
        number_pools, _pool_key("day", col("invoice_date").cast("string"))
    )


def _select_candidate_parts(
    candidates: DataFrame, pools: DataFrame, max_parts: int
) -> DataFrame:
    """Return the parts in ``pools``, keeping at most ``max_parts`` rows per amount since no subset can use more."""
    part = struct(
        col("total").alias("part_total"),
        col("row_id").alias("part_id"),
        col("invoice_date").alias("day"),
    )
    row_num = row_number().over(Window.partitionBy(*_TARGET_KEYS).orderBy("row_id"))
    numbered = join_lookup(candidates, pools, _POOL_KEYS, "left_semi").withColumn(
        "copy", row_num
    )
    return numbered.filter(col("copy") <= max_parts).select(
        *_POOL_KEYS, part.alias("part")
    )


def _match_single_parts(
    targets: DataFrame, parts: DataFrame, tolerance: int
) -> DataFrame:
    """Join each target to every single part within ``tolerance`` of its total."""
    probes = targets.withColumn("cell", explode_nearby_cells(col("total"), tolerance))
    binned_parts = parts.withColumn(
        "cell", grid_cell(col("part.part_total"), tolerance)
    )
    abs_diff = F.abs(col("total") - col("part.part_total"))
    matches = probes.join(binned_parts.hint("merge"), [*_POOL_KEYS, "cell"]).filter(
        abs_diff <= tolerance
    )
    return matches.select(
        *_POOL_KEYS,
        "pool_size",
        "total",
        abs_diff.alias("off_by"),
        array("part").alias("parts"),
    )


def _search_subset_sums(
    targets: DataFrame, parts_by_pool: DataFrame, subset_size: int, tolerance: int
) -> DataFrame:
    """Return each target's best subset of ``subset_size`` parts from every band of its pool that has a match."""
    spark = targets.sparkSession
    work_per_band = _TILES_PER_BAND * settings.TILE_ROWS.of(spark) ** 2
    chunk_size = settings.TASK_LINKS.of(spark)
    in_range = col("total").between(
        subset_size * col("least") - tolerance,
        subset_size * col("greatest") + tolerance,
    )
    feasible_targets = targets.filter(in_range & (col("pool_size") >= subset_size))
    targets_by_pool = feasible_targets.groupBy(_POOL_KEYS).agg(
        F.max("pool_size").alias("pool_size"),
        sort_array(collect_list("total")).alias("totals"),
    )
    estimated_work = size("parts") * (
        F.pow(size("parts"), subset_size - 2) + size("totals")
    )
    num_bands = least(
        ceil(estimated_work / work_per_band), lit(settings.SHUFFLE_PARTITIONS.of(spark))
    )
    pools = targets_by_pool.join(parts_by_pool.hint("merge"), _POOL_KEYS).withColumn(
        "bands", num_bands
    )
    banded = pools.withColumn("band", explode(sequence(lit(0), col("bands") - 1)))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["parts"].values
            totals = batch["totals"].values.to_numpy()
            amounts = parts.field("part_total").to_numpy()
            matches = []
            part_offsets = batch["parts"].offsets.to_pylist()
            total_offsets = batch["totals"].offsets.to_pylist()
            for row, band_args in enumerate(
                zip(batch["band"].to_pylist(), batch["bands"].to_pylist())
            ):
                pool_arrays = (
                    amounts[part_offsets[row] : part_offsets[row + 1]],
                    totals[total_offsets[row] : total_offsets[row + 1]],
                )
                if best := search_band(
                    *pool_arrays, subset_size, tolerance, *band_args, chunk_size
                ):
                    target_idx, abs_diff, *part_indices = best
                    matches.append(
                        (
                            np.full(len(target_idx), row),
                            pool_arrays[1][target_idx],
                            abs_diff,
                            np.stack(part_indices, 1) + part_offsets[row],
                        )
                    )
            if matches:
                rows, total, abs_diff, part_indices = map(np.concatenate, zip(*matches))
                subsets = pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * subset_size,
                    parts.take(part_indices.ravel()),
                )
                pool = batch.select([*_POOL_KEYS, "pool_size"]).take(rows)
                yield pa.record_batch(
                    [*pool.columns, total, abs_diff, subsets], schema.names
                )

    schema = banded.select(
        *_POOL_KEYS,
        "pool_size",
        lit(0.0).alias("total"),
        lit(0.0).alias("off_by"),
        "parts",
    ).schema
    return repartition_for_compute(banded, *_POOL_KEYS, "band").mapInArrow(
        search_batches, schema.toNullable()
    )


def _find_best_sums(
    target_invoices: DataFrame,
    invoices: DataFrame,
    pools_expr: Column,
    max_parts: int,
    tolerance: int,
) -> DataFrame:
    """Return each target invoice that has a match in any pool, with the ``parts`` least likely to match by chance."""
    pooled_targets = target_invoices.select("*", inline(pools_expr))
    candidates = invoices.withColumn("feed", other_feed()).select(
        "*", inline(pools_expr)
    )
    pool_stats = candidates.groupBy(_POOL_KEYS).agg(
        count("*").alias("pool_size"),
        F.min("total").alias("least"),
        F.max("total").alias("greatest"),
    )
    is_feasible = (
        F.abs("total") <= max_parts * greatest(-col("least"), "greatest") + tolerance
    )
    targets_with_stats = join_lookup(
        pooled_targets.select(_TARGET_KEYS).distinct(),
        pool_stats.hint("merge"),
        _POOL_KEYS,
    )
    targets = materialize(targets_with_stats.filter(is_feasible))
    parts = materialize(
        _select_candidate_parts(
            candidates, targets.select(_POOL_KEYS).distinct(), max_parts
        )
    )
    parts_by_pool = materialize(
        parts.groupBy(_POOL_KEYS).agg(sort_array(collect_set("part")).alias("parts"))
    )

    best_by_size = []
    for subset_size in range(1, max_parts + 1):
        matches = (
            _match_single_parts(targets, parts, tolerance)
            if subset_size == 1
            else _search_subset_sums(targets, parts_by_pool, subset_size, tolerance)
        )
        best_by_size.append(
            materialize(keep_least(matches, _TARGET_KEYS, ["off_by", "parts"]))
        )
        targets = targets.join(best_by_size[-1], _TARGET_KEYS, "left_anti")

    part_count = size("parts")
    pool_size = col("pool_size")
    num_combinations = aggregate(
        sequence(lit(1), part_count),
        lit(1.0),
        lambda acc, k: acc * (pool_size - k + 1) / k,
    )
    best_per_pool = union_all(best_by_size).select(
        *_TARGET_KEYS,
        (num_combinations * (2 * tolerance + 1) / F.abs("total")).alias("accidents"),
        part_count.cast("bigint").alias("part_count"),
        "off_by",
        "parts",
    )
    matched_invoices = join_lookup(
        pooled_targets, best_per_pool.hint("merge"), _TARGET_KEYS, "inner"
    )
    ranked = matched_invoices.withColumn("weaker", col("evidence") != "number")
    return materialize(
        keep_least(
            ranked, ["feed", "row_id"], ["accidents", "part_count", "weaker", "off_by"]
        )
    )


def propose_sums(open_invoices: DataFrame, max_parts: int, tolerance: int) -> DataFrame:
    """Return one row per matched invoice (``feed``, ``row_id``) and part (``part_id``) of its best subset.

    ``evidence`` is what the parts share with the invoice: ``number``, ``day`` or ``none``. Within a pool, subsets are
    ranked by fewest parts, then by smallest difference. Invoices whose best match is a single counterpart are
    excluded, as are zero totals. A part may appear in several subsets.

    ``chance`` estimates the probability that a subset of that size from that pool matches by coincidence, assuming
    subset sums are uniformly distributed over a range as wide as the total. It is close to 1 for high-volume suppliers
    when there is no evidence, or when the shared digits occur in most of their invoice numbers, such as a year. There
    is no limit on pool size.
    """
    if max_parts < 2 or tolerance < 0:
        raise ValueError(
            "a sum needs two or more parts, and the tolerance cannot be negative"
        )
    invoices = open_invoices.filter(col("total") != 0)
    evidence_matches = _find_best_sums(
        invoices, invoices, _evidence_pools(), max_parts, tolerance
    )
    unmatched = invoices.join(evidence_matches, ["feed", "row_id"], "left_anti")
    fallback_matches = _find_best_sums(
        unmatched, invoices, array(_pool_key("none", lit(""))), max_parts, tolerance
    )
    parts = (
        evidence_matches.unionByName(fallback_matches)
        .filter(col("part_count") > 1)
        .select("*", inline("parts"))
    )
    return parts.select(
        "feed",
        "row_id",
        "gstin",
        "total",
        "part_id",
        "part_total",
        datediff("invoice_date", "day").cast("bigint").alias("day_gap"),
        "part_count",
        aggregate("parts.part_total", lit(0.0), lambda acc, amount: acc + amount).alias(
            "parts_total"
        ),
        "evidence",
        (-expm1(-col("accidents"))).alias("chance"),
    )


def subset_sum_matches(
    spark: SparkSession, data_dir: str, max_parts: int = 3, tolerance: int = 1
) -> DataFrame:
    """Match open invoices to sums of a few of the supplier's open invoices and credit notes in the other feed."""
    return propose_sums(load_open_invoices(spark, data_dir), max_parts, tolerance)
