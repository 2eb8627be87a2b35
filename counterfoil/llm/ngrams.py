"""Vectorised 64-bit hashing of words and word n-grams over batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from counterfoil.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    enumerate_runs,
    flatten_text_bytes,
    sizes_to_offsets,
    find_run_starts,
    mix64,
)


@dataclass(frozen=True)
class Words:
    """The concatenated word hashes of a batch of texts, and the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and hash each word over all of its bytes."""
        data, offsets = flatten_text_bytes(texts)
        data = np.insert(data, offsets, ord(" "))
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]

        chunk_counts = (lengths + 7) // 8
        word_indices, chunk_indices = enumerate_runs(chunk_counts)
        excess_bits = 8 * np.maximum(
            8 * chunk_indices + 8 - lengths[word_indices], 0
        ).astype(np.uint64)
        chunks = (
            sliding_uint64(data)[starts[word_indices] + 8 * chunk_indices]
            << excess_bits
        )
        hash_sums = np.add.reduceat(
            mix64(chunks + chunk_indices.astype(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(chunk_counts)[:-1],
        )
        word_counts = np.diff(
            np.searchsorted(starts, offsets + np.arange(len(offsets)))
        )
        return cls(mix64(hash_sums + lengths.astype(np.uint64)), word_counts)

    def ngrams(
        self, size: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's text index and hash. With ``whole_if_short``, a text of 1 to ``size - 1`` words is one n-gram."""
        text_indices, positions = enumerate_runs(self.counts)
        remaining_words = self.counts[text_indices] - positions
        hashes = self.hashes.copy()
        for offset in range(1, size):
            extended_hashes = mix64(hashes[:-offset]) + self.hashes[offset:]
            np.copyto(
                hashes[:-offset],
                extended_hashes,
                where=remaining_words[:-offset] > offset,
            )
        is_ngram_start = (remaining_words >= size) | (whole_if_short & (positions == 0))
        return text_indices[is_ngram_start], hashes[is_ngram_start]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles, after ASCII lowercasing."""
    text_indices, hashes = Words.of(pc.ascii_lower(texts)).ngrams(
        size, whole_if_short=True
    )
    sorted_shingles = map(
        np.sort,
        np.split(hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))),
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]
