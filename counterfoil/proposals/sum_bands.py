"""Per-task subset-sum search over a pool's amounts, which must be whole numbers sorted in ascending order.

A subset lists its part indices in ascending order, so no part is used twice. Its *prefix* is all parts but the last.
Among prefixes of equal size and sum, only the one with the smallest final index is kept, since it leaves the most parts
available. A *band* is a range of prefix sums. It is processed in chunks to limit the candidates held in memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two parallel arrays: the range id and each index in that range."""
    counts = np.maximum(ends - starts, 0)
    range_ids = np.arange(len(counts)).repeat(counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + counts - counts.cumsum())[range_ids],
    )


def _split_sum_range(
    cumulative_work: Callable,
    low: float,
    high: float,
    band: int,
    num_bands: int,
    chunk_size: int,
) -> Iterator[tuple]:
    """Bisect a sum range and yield this band's chunks of about ``chunk_size`` candidates. Bands get similar workloads."""
    total_work = cumulative_work(high)
    stack = [(low, high, 0, total_work)]
    while stack:
        low, high, work_start, work_end = stack.pop()
        if (
            work_start == work_end
            or not work_start * num_bands // total_work
            <= band
            <= (work_end - 1) * num_bands // total_work
        ):
            continue
        mid = (low + high) // 2
        if work_end - work_start > chunk_size and low < mid < high:
            work_mid = cumulative_work(mid)
            stack += [(low, mid, work_start, work_mid), (mid, high, work_mid, work_end)]
        elif work_start * num_bands // total_work == band:
            yield low, high


def _min_per_target(targets: np.ndarray, *keys: np.ndarray) -> list[np.ndarray]:
    """Filter the input columns to each target's smallest row, comparing ``keys`` lexicographically."""
    rows = np.arange(len(targets))
    for key in keys:
        row_targets = targets[rows]
        values = key[rows].astype(float)
        min_values = np.full(row_targets.max() + 1, np.inf)
        np.minimum.at(min_values, row_targets, values)
        rows = rows[values == min_values[row_targets]]
    return [column[rows] for column in (targets, *keys)]


def search_band(
    amounts: np.ndarray,
    totals: np.ndarray,
    subset_size: int,
    tolerance: int,
    band: int,
    num_bands: int,
    chunk_size: int,
) -> list[np.ndarray]:
    """Find each total's closest subset of ``subset_size`` parts within tolerance whose prefix sum lies in ``band``.

    Ties are broken by the lowest part indices. Returns columns for the total's index, its absolute difference from
    the subset sum, and each part's index, or an empty list if nothing matches.
    """
    run_starts = np.flatnonzero(np.append(True, amounts[1:] != amounts[:-1]))
    values = amounts[run_starts]
    run_ends = np.append(run_starts[1:], len(amounts))

    def build_prefixes(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        value_idx, base_idx = _expand_ranges(starts, ends)
        available = np.flatnonzero(bases[-1][base_idx] + 1 < run_ends[value_idx])
        sums = (base_sums[base_idx] + values[value_idx])[available]
        distinct = np.flatnonzero(~pd.Index(sums, copy=False).duplicated())
        distinct = distinct[sums[distinct].argsort()]
        value_idx, base_idx = (
            value_idx[available[distinct]],
            base_idx[available[distinct]],
        )
        return sums[distinct], [
            *(indices[base_idx] for indices in bases),
            np.maximum(run_starts[value_idx], bases[-1][base_idx] + 1),
        ]

    def count_bases_below(prefix_sum: float) -> np.ndarray:
        return base_sums.searchsorted(
            np.minimum(prefix_sum - values, (len(bases) - 1) * values + 1)
        )

    def find_last_part_start(prefix_sum: float) -> np.ndarray:
        return values.searchsorted(
            np.maximum(totals - prefix_sum, (totals - tolerance) / subset_size - 1),
            "right",
        )

    def count_candidates_below(prefix_sum: float) -> int:
        return int(
            count_bases_below(prefix_sum).sum()
            + (len(values) - find_last_part_start(prefix_sum)).sum()
        )

    # A base is a prefix without its final part. Its first index is a sentinel (-1) that precedes all parts.
    base_sums, bases = np.zeros(1), [np.full(1, -1)]
    for _ in range(subset_size - 2):
        base_sums, bases = build_prefixes(
            np.zeros_like(run_starts), count_bases_below(np.inf)
        )

    low = max((subset_size - 1) * values[0], totals.min() - tolerance - values[-1])
    high = (
        min(
            (subset_size - 1) * values[-1],
            (totals.max() + tolerance) * (subset_size - 1) // subset_size,
        )
        + 1
    )
    best = []
    for start, end in _split_sum_range(
        count_candidates_below, low, high, band, num_bands, chunk_size
    ):
        prefix_sums, prefixes = build_prefixes(
            count_bases_below(start), count_bases_below(end)
        )
        target_idx, value_idx = _expand_ranges(
            find_last_part_start(end + tolerance),
            find_last_part_start(start - tolerance - 1),
        )
        remainder = totals[target_idx] - values[value_idx]
        prefix_idx = prefix_sums.searchsorted(remainder - tolerance)
        prefix_sums = np.append(prefix_sums, np.inf)
        while (in_tolerance := prefix_sums[prefix_idx] - remainder <= tolerance).any():
            target_idx, value_idx, remainder, prefix_idx = (
                target_idx[in_tolerance],
                value_idx[in_tolerance],
                remainder[in_tolerance],
                prefix_idx[in_tolerance],
            )
            last_idx = np.maximum(run_starts[value_idx], prefixes[-1][prefix_idx] + 1)
            if (is_available := last_idx < run_ends[value_idx]).any():
                matched_idx = prefix_idx[is_available]
                abs_diff = abs(remainder[is_available] - prefix_sums[matched_idx])
                matches = [
                    target_idx[is_available],
                    abs_diff,
                    *(indices[matched_idx] for indices in prefixes[1:]),
                    last_idx[is_available],
                ]
                best = _min_per_target(
                    *(map(np.concatenate, zip(best, matches)) if best else matches)
                )
            prefix_idx += 1
    return best
