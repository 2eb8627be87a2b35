"""Deep-shallow suffix sorting, based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm" (2004).

Multikey quicksort sorts the suffixes to a shallow depth, which fully orders most of them. The remaining groups share
long prefixes that quicksort would rescan repeatedly. Each is inserted into a blind trie: a binary Patricia tree
that stores only the bit positions where its suffixes branch, so inserting a suffix takes one text comparison.
Groups too large for a trie stay in quicksort until their partitions are small enough.

Both phases are vectorized across all groups, with one array operation per step.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from counterfoil.llm.arrays import sliding_uint64, enumerate_runs, sizes_to_offsets

_KEY_BYTES = 8


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
    trie_size: int = 32,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes, which must all lie within the text.

    Returns the suffix array and a mask of the entries whose first ``depth`` bytes equal the previous entry's.
    """
    suffixes = starts.copy()
    tied = np.zeros(len(starts), bool)
    group_starts, sizes = _multikey_quicksort(
        text, suffixes, tied, depth, shallow_depth, trie_size
    )
    if len(group_starts):
        _BlindTries(text, suffixes, group_starts, sizes, depth).read_out(tied)
    return suffixes, tied


def _multikey_quicksort(
    text: np.ndarray,
    suffixes: np.ndarray,
    tied: np.ndarray,
    depth: int,
    shallow_depth: int,
    trie_size: int,
) -> np.ndarray:
    """Sort in place by three-way partitioning on 8-byte keys. Return the start and size of each unsorted group."""
    keys_at = sliding_uint64(text, ">").astype(np.uint64)
    groups = np.array([[0], [len(suffixes)], [0]])
    deferred = []
    while True:
        groups = groups[:, groups[1] > 1]
        is_equal = groups[2] >= depth
        group_idx, position = enumerate_runs(groups[1, is_equal] - 1)
        tied[groups[0, is_equal][group_idx] + position + 1] = True
        use_trie = ~is_equal & (groups[2] >= shallow_depth) & (groups[1] <= trie_size)
        deferred.append(groups[:2, use_trie])
        group_starts, sizes, depths = groups[:, ~is_equal & ~use_trie]
        if not len(group_starts):
            return np.hstack(deferred)

        bounds = sizes_to_offsets(sizes)
        indices = np.arange(bounds[-1])
        members = suffixes[indices + np.repeat(group_starts - bounds[:-1], sizes)]
        # The last key ends at the full depth, so it may reread bytes that are already known to be equal.
        keys = keys_at[
            members + np.repeat(np.minimum(depths, max(depth - _KEY_BYTES, 0)), sizes)
        ]
        keys >>= 8 * max(_KEY_BYTES - depth, 0)
        left, middle, right = (
            keys[bounds[:-1] + sizes * quarter // 4] for quarter in (1, 2, 3)
        )
        pivots = np.repeat(
            np.clip(middle, np.minimum(left, right), np.maximum(left, right)), sizes
        )

        below, above = keys < pivots, keys > pivots
        below_cumsum = sizes_to_offsets(below)
        above_cumsum = sizes_to_offsets(above)
        n_below = np.diff(below_cumsum[bounds])
        n_above = np.diff(above_cumsum[bounds])
        partition_starts = np.array(
            [group_starts, group_starts + n_below, group_starts + sizes - n_above]
        )
        partition_sizes = np.array([n_below, sizes - n_below - n_above, n_above])
        for mask, start, size in zip(
            (below, ~below & ~above, above), partition_starts, partition_sizes
        ):
            selected = np.compress(mask, members)
            suffixes[
                indices[: len(selected)]
                + np.repeat(start - sizes_to_offsets(size)[:-1], size)
            ] = selected
        groups = np.array(
            [
                partition_starts.ravel(),
                partition_sizes.ravel(),
                np.concatenate([depths, depths + _KEY_BYTES, depths]),
            ]
        )


class _BlindTries:
    """One blind trie per group, all stored in shared arrays.

    The suffix at index i is leaf i. Inserting it creates at most one branch node, ``count + i``. A group's first
    suffix creates none, so that node is used as a sentinel pointing to the group's root.
    """

    def __init__(
        self,
        text: np.ndarray,
        suffixes: np.ndarray,
        group_starts: np.ndarray,
        sizes: np.ndarray,
        depth: int,
    ):
        self._text = text
        self._windows = sliding_window_view(text, depth)
        self._suffixes = suffixes
        self._firsts = group_starts
        self._sizes = sizes
        self._count = len(suffixes)
        self._leaf_bit = 8 * depth
        self._bit = np.full(2 * self._count, self._leaf_bit)
        self._leaves_below = np.ones(2 * self._count, int)
        self._equal_before = np.zeros(self._count, int)
        # The children of node n are at index 2n for bit 0 and index 2n + 1 for bit 1.
        self._children = np.zeros(4 * self._count, int)
        self._children[self._root_slots(group_starts)] = group_starts
        for position in range(1, sizes.max()):
            group_starts = group_starts[sizes > position]
            sizes = sizes[sizes > position]
            self._insert(self._root_slots(group_starts), group_starts + position)

    def _root_slots(self, group_starts: np.ndarray) -> np.ndarray:
        return 2 * (self._count + group_starts)

    def _bits_of(self, leaves: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._text[self._suffixes[leaves] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1

    def _descend(
        self, slots: np.ndarray, leaves: np.ndarray, until_bit: np.ndarray | int
    ):
        """Follow each suffix's bits, updating ``slots`` in place. Yield the active indices, nodes and sides per level."""
        active = np.arange(len(slots))
        until_bit = np.broadcast_to(until_bit, len(slots))
        while True:
            nodes = self._children[slots[active]]
            still_active = np.flatnonzero(self._bit[nodes] < until_bit[active])
            if not len(still_active):
                return
            active = active[still_active]
            nodes = nodes[still_active]
            sides = self._bits_of(leaves[active], self._bit[nodes])
            slots[active] = 2 * nodes + sides
            yield active, nodes, sides

    def _first_difference(
        self, leaves: np.ndarray, other_leaves: np.ndarray
    ) -> np.ndarray:
        starts = self._suffixes[leaves]
        other_starts = self._suffixes[other_leaves]
        byte_idx = (self._windows[starts] != self._windows[other_starts]).argmax(axis=1)
        _, bit_length = np.frexp(
            self._text[starts + byte_idx] ^ self._text[other_starts + byte_idx]
        )
        return np.where(bit_length > 0, 8 * byte_idx + 8 - bit_length, self._leaf_bit)

    def _insert(self, roots: np.ndarray, leaves: np.ndarray) -> None:
        """Blind-search for the leaf with the longest common prefix, compare once, and branch at the first mismatch."""
        slots = roots.copy()
        list(self._descend(slots, leaves, self._leaf_bit))
        bits = self._first_difference(leaves, self._children[slots])
        slots = roots.copy()
        for _, nodes, _ in self._descend(slots, leaves, bits):
            self._leaves_below[nodes] += 1
        subtrees, is_equal = self._children[slots], bits == self._leaf_bit
        self._equal_before[leaves[is_equal]] = self._leaves_below[subtrees[is_equal]]
        self._leaves_below[subtrees[is_equal]] += 1

        slots, leaves, subtrees, bits = (
            column[~is_equal] for column in (slots, leaves, subtrees, bits)
        )
        branches = self._count + leaves
        sides = self._bits_of(leaves, bits)
        self._bit[branches], self._leaves_below[branches] = (
            bits,
            self._leaves_below[subtrees] + 1,
        )
        (
            self._children[2 * branches + sides],
            self._children[2 * branches + 1 - sides],
        ) = (leaves, subtrees)
        self._children[slots] = branches

    def read_out(self, tied: np.ndarray) -> None:
        """Reorder each group in place by leaf order. A suffix's rank is the number of leaves to the left of its path."""
        group_idx, position = enumerate_runs(self._sizes)
        group_starts = self._firsts[group_idx]
        leaves = group_starts + position
        ranks = group_starts + self._equal_before[leaves]
        for active, nodes, sides in self._descend(
            self._root_slots(group_starts), leaves, self._leaf_bit
        ):
            ranks[active] += sides * self._leaves_below[self._children[2 * nodes]]
        self._suffixes[ranks], tied[ranks] = (
            self._suffixes[leaves],
            self._equal_before[leaves] > 0,
        )
