"""Exact substring deduplication using a partitioned suffix array built in Spark.

Two *windows* of the chosen length are equal if and only if their suffixes tie in a suffix array sorted to that
depth. Suffixes are partitioned by their window's *anchor* (minimizer), the minimum hash of its short substrings:

* Equal windows have equal anchors, so partitions can be sorted independently without missing a repeat.
* Consecutive windows usually share an anchor, so they are shuffled together as a single *run* of text.
* An anchor that occurs only once cannot match anything, so its text is never shuffled.
* For a skewed anchor, such as one inside a common line, identical runs are deduplicated by an aggregation. The
  distinct runs are repartitioned by a longer anchor. The final anchor is the whole window. Its distinct runs are
  either that window or repetitions of one byte, with at most as many distinct lengths as a window has bytes, so
  they are few enough to sort directly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from counterfoil.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    enumerate_runs,
    flatten_text_bytes,
    map_batches,
    map_slices,
    sizes_to_offsets,
    find_run_starts,
    mix64,
)
from counterfoil.llm.corpus import store, store_result, text_or_empty
from counterfoil.llm.suffix_sort import sort_suffixes
from counterfoil.operators.frames import repartition_for_compute, union_all
from counterfoil.operators.joins import find_skewed_keys, join_lookup

# A chunk is keyed by its document id, a content hash that distinguishes texts sharing that id, and its byte offset.
_DOCUMENT_KEY = ["doc_id", "version"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "offset"]
_CHUNK_SCHEMA = "doc_id bigint, version bigint, offset bigint"

_WINDOW_BATCH_SIZE = 32_768
_SORT_BATCH_BYTES = 256 * 1024


def _compute_window_anchors(
    data: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether its last substring has that hash. Both are computed by doubling."""
    covered = min(anchor_bytes, 8)
    hashes = mix64(sliding_uint64(data)[: len(data) - covered + 1] << 8 * (8 - covered))
    while step := min(covered, anchor_bytes - covered):
        prefix_hashes = hashes[:-step] * GOLDEN_RATIO_64
        hashes = (prefix_hashes ^ (prefix_hashes >> 32)) + hashes[step:]
        covered = covered + step
    min_hashes = hashes
    while step := min(covered - anchor_bytes + 1, length - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes, min_hashes == hashes[length - anchor_bytes :]


def _iter_anchor_runs(
    texts: pa.Array, length: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of windows that share an anchor: text index, anchor, first window, window count and ``echo``.

    ``echo`` is true if the anchor recurs within the run. If it does not, no two windows in the run can be equal.
    """
    data, offsets = flatten_text_bytes(texts)
    past_last_window = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    for base in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        anchors, ends_in_anchor = _compute_window_anchors(
            data[base : base + _WINDOW_BATCH_SIZE + length - 1], length, anchor_bytes
        )
        boundaries = np.concatenate([offsets, past_last_window]) - base
        starts = np.union1d(
            find_run_starts(anchors),
            boundaries[(boundaries > 0) & (boundaries < len(anchors))],
        )
        # Only periodic text produces runs longer than a window. Split them to bound the run length.
        run_idx, split_idx = enumerate_runs(
            (np.diff(starts, append=len(anchors)) - 1) // length + 1
        )
        starts = starts[run_idx] + split_idx * length
        ends_in_anchor[starts] = False
        text_idx = np.searchsorted(offsets, base + starts, "right") - 1
        counts = np.diff(starts, append=len(anchors))
        anchor_recurs = np.logical_or.reduceat(ends_in_anchor, starts)
        columns = (
            text_idx,
            anchors[starts].view(np.int64),
            base + starts - offsets[text_idx],
            counts,
            anchor_recurs,
        )
        yield tuple(
            column[base + starts < past_last_window[text_idx]] for column in columns
        )


def _build_anchor_runs(pieces: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return one narrow row per anchor run. Runs are materialized as one array per chunk and exploded on read."""

    def compute_partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            text_idx, *columns = map(
                np.concatenate,
                zip(*_iter_anchor_runs(batch["text"], length, anchor_bytes)),
            )
            runs = pa.StructArray.from_arrays(
                columns, ["anchor", "first", "windows", "echo"]
            )
            runs_by_chunk = pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(text_idx, minlength=batch.num_rows)), runs
            )
            yield *batch.select(_CHUNK_KEY).columns, runs_by_chunk

    schema = f"{_CHUNK_SCHEMA}, stretches array<struct<anchor: bigint, first: bigint, windows: bigint, echo: boolean>>"
    return store(map_batches(pieces, compute_partition_runs, schema)).select(
        *_CHUNK_KEY, inline("stretches")
    )


def _find_candidate_runs(
    pieces: DataFrame, length: int, anchor_bytes: int, crowd: int
) -> DataFrame:
    """Return the runs that may contain a repeat, as chunks with their ``anchor`` and a ``crowded`` skew flag."""
    runs = _build_anchor_runs(pieces, length, anchor_bytes)
    is_skewed = lit(False)
    if (skewed_keys := find_skewed_keys([runs], ["anchor"], crowd)) is not None:
        runs = join_lookup(runs, skewed_keys, ["anchor"])
        is_skewed = col("rows_0").isNotNull()
    # Runs of a skewed anchor are candidates regardless of their count, so they can be salted across tasks.
    salted = runs.withColumn("salt", when(is_skewed, F.hash(*_CHUNK_KEY, "first")))
    flags = {
        "shared": count("*").over(Window.partitionBy("anchor", "salt")) > 1,
        "crowded": isnotnull("salt"),
    }
    candidates = salted.withColumns(flags).filter("shared or echo or crowded")
    run_struct = struct("first", "windows", "anchor", "crowded")
    runs_by_chunk = candidates.groupBy(*_CHUNK_KEY).agg(
        collect_set(run_struct).alias("cuts")
    )

    def extract_run_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            texts, chunk_idx = (
                batch["text"].to_pylist(),
                batch["cuts"].value_parent_indices().to_numpy(),
            )
            run_table = pa.Table.from_struct_array(
                batch["cuts"].flatten()
            ).append_column("piece", [chunk_idx])
            for run_batch in run_table.sort_by(
                [("piece", "ascending"), ("first", "ascending")]
            ).to_batches(_WINDOW_BATCH_SIZE):
                locations = zip(
                    *(
                        run_batch[name].to_numpy().tolist()
                        for name in ("piece", "first", "windows")
                    )
                )
                run_texts = [
                    texts[idx][start : start + n_windows + length - 1]
                    for idx, start, n_windows in locations
                ]
                *doc_key_columns, offsets = (
                    batch.select(_CHUNK_KEY).take(run_batch["piece"]).columns
                )
                begins = offsets.to_numpy() + run_batch["first"].to_numpy()
                yield *doc_key_columns, begins, run_texts, run_batch[
                    "anchor"
                ], run_batch["crowded"]

    joined = join_lookup(pieces, runs_by_chunk.hint("merge"), _CHUNK_KEY, "inner")
    return map_batches(
        joined,
        extract_run_texts,
        f"{_CHUNK_SCHEMA}, text binary, anchor bigint, crowded boolean",
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup runs sorted by anchor into small batches, never splitting an anchor across batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        starts = find_run_starts(buffer["anchor"].to_numpy())
        split_points = starts[
            find_run_starts(
                flatten_text_bytes(buffer["text"])[1][starts] // _SORT_BATCH_BYTES
            )
        ]
        yield from (
            buffer[start:end] for start, end in zip(split_points, split_points[1:])
        )
        buffer = buffer[split_points[-1] :]
    if buffer is not None:
        yield buffer


def _find_repeats_in_batch(runs: pa.RecordBatch, length: int) -> tuple:
    """Return the document key, begin and end of each span of repeated windows. Identical runs are sorted only once."""
    encoded = runs["text"].dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    data, offsets = flatten_text_bytes(encoded.dictionary)
    entry_idx, position = enumerate_runs(np.diff(offsets) - length + 1)
    starts = offsets[entry_idx] + position
    suffixes, tied = sort_suffixes(data, starts, length)

    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts] = (np.bincount(dict_indices) > 1)[entry_idx]
    is_repeated[suffixes[tied | np.roll(tied, -1)]] = True
    begins, ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )

    first_span = np.searchsorted(begins, offsets)
    run_idx, position = enumerate_runs(np.diff(first_span)[dict_indices])
    span_idx = first_span[dict_indices[run_idx]] + position
    shift = (runs["offset"].to_numpy() - offsets[dict_indices])[run_idx]
    return (
        *runs.select(_DOCUMENT_KEY).take(run_idx).columns,
        begins[span_idx] + shift,
        ends[span_idx] + length - 1 + shift,
    )


def _find_repeats_by_sorting(runs: DataFrame, length: int) -> DataFrame:
    return map_batches(
        repartition_for_compute(runs, "anchor").sortWithinPartitions("anchor"),
        lambda batches: (
            _find_repeats_in_batch(batch, length)
            for batch in _rebatch_by_anchor(batches)
        ),
        "doc_id bigint, version bigint, begin bigint, end bigint",
    )


def _find_duplicate_run_spans(runs: DataFrame, distinct_runs: DataFrame) -> DataFrame:
    """Return the spans of runs whose text occurs more than once. Rows are matched by position, so no text is shuffled."""
    span_columns = (
        *_DOCUMENT_KEY,
        col("offset").alias("begin"),
        (col("offset") + F.length("text")).alias("end"),
    )
    singletons = (
        distinct_runs.filter(col("copies") == 1)
        .select("first.*", "text")
        .select(*span_columns, lit(False).alias("copied"))
    )
    by_span = (
        runs.select(*span_columns, lit(True).alias("copied"))
        .unionByName(singletons)
        .groupBy(*_DOCUMENT_KEY, "begin", "end")
    )
    return (
        by_span.agg(bool_and("copied").alias("copied")).filter("copied").drop("copied")
    )


def _find_repeated_spans(pieces: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return each document's ``spans``, which may overlap and together cover exactly its repeated windows."""
    spans, to_sort = [], []
    for anchor_bytes in sorted({max(length // 3, 1), 7 * length // 8, length}):
        runs = store_result(_find_candidate_runs, pieces, length, anchor_bytes, crowd)
        to_sort.append(runs.filter(~col("crowded")))
        skewed_runs = runs.filter("crowded")
        if skewed_runs.isEmpty():
            break
        first_occurrence = F.min(struct(*_CHUNK_KEY)).alias("first")
        distinct_runs = store(
            skewed_runs.groupBy("anchor", "text").agg(
                first_occurrence, count("*").alias("copies")
            )
        )
        spans.append(_find_duplicate_run_spans(skewed_runs, distinct_runs))
        pieces = distinct_runs.select("first.*", "text")
        if anchor_bytes == length:
            to_sort.append(distinct_runs.select("first.*", "text", "anchor"))
    all_spans = union_all(
        [_find_repeats_by_sorting(union_all(to_sort), length), *spans]
    )
    return all_spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("begin", "end")).alias("spans")
    )


def _remove_spans(ids: pa.Array, texts: pa.Array, spans: pa.ListArray) -> tuple:
    """Merge each text's overlapping or adjacent spans, remove them and concatenate the remaining bytes."""
    data, offsets = flatten_text_bytes(texts)
    text_idx = spans.value_parent_indices().to_numpy()
    # Leave a one-position gap between texts so that spans never merge across a text boundary.
    begins, ends = (
        np.sort(bound.to_numpy() + offsets[text_idx] + text_idx)
        for bound in spans.flatten().flatten()
    )
    is_new_span = np.append(True, begins[1:] > ends[:-1])[: len(begins)]
    text_idx, begins, ends = (
        text_idx[is_new_span],
        (begins - text_idx)[is_new_span],
        (ends - text_idx)[np.roll(is_new_span, -1)],
    )
    merged_spans = pa.StructArray.from_arrays(
        [begins - offsets[text_idx], ends - offsets[text_idx]], ["begin", "end"]
    )
    removed = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))), merged_spans
    )

    kept_bytes = b"".join(
        data[begin:end]
        for begin, end in zip([0, *ends.tolist()], [*begins.tolist(), len(data)])
    )
    kept_offsets = offsets - sizes_to_offsets(
        np.bincount(text_idx, ends - begins, len(texts)).astype(np.int64)
    )
    kept = pa.Array.from_buffers(
        pa.large_binary(),
        len(texts),
        [None, *map(pa.py_buffer, (kept_offsets, kept_bytes))],
    )
    return ids, np.diff(offsets), removed, kept


def remove_repeated_spans(
    docs: DataFrame, length: int = 200, crowd: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal spans ``removed`` from the UTF-8 text, and the bytes ``kept``.

    A byte is removed if it lies in a window of ``length`` bytes that also occurs elsewhere, in the same text or
    another. All occurrences are removed, and a span boundary may fall inside a multi-byte character. ``crowd`` is
    the approximate number of occurrences at which an anchor counts as skewed. It affects the query plan but not
    the result.

    Each input row produces one output row. Duplicate rows count as repeats of each other, and rows with a null id
    are processed normally. Null text is treated as empty, text shorter than ``length`` is left unchanged, and long
    text is searched in full. Other columns are ignored, and empty input produces no rows.
    """
    if length < 2 or crowd < 1:
        raise ValueError(
            "a repeat must be at least two bytes long, and a crowd positive"
        )
    version = xxhash64(text_or_empty()).alias("version")
    texts = docs.select(
        col("doc_id").cast("bigint"),
        version,
        text_or_empty().cast("binary").alias("text"),
    )
    chunks = texts.filter(F.length("text") >= length).select(
        *_DOCUMENT_KEY, lit(0).cast("bigint").alias("offset"), "text"
    )
    spans = store_result(_find_repeated_spans, chunks, length, crowd)
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<begin: bigint, end: bigint>>, kept binary"
    return map_slices(
        join_lookup(texts, spans, _DOCUMENT_KEY).select("doc_id", "text", "spans"),
        _remove_spans,
        schema,
    )
