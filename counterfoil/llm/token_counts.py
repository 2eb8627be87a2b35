"""Exact token counting, with long documents encoded in parallel as overlapping chunks and then merged.

A chunk's encoding can be wrong near its edges. Adjacent chunks are merged at a sync point (``seam``): a unit that
both produce with the same byte span, away from those edges. This is provably also a boundary in the encoding of the
full text:

* For a SentencePiece BPE model, a unit is a token, or the few tokens that share a source character. Merges follow a
  fixed priority, so a token sequence is the encoding of its text if and only if every adjacent pair of tokens is the
  encoding of that pair's text. When chunks are joined at a shared token, every adjacent pair comes from one of the
  two valid encodings.
* For a ``tokenizers`` file, a unit is a pre-tokenizer word. Words are split left to right and encoded independently,
  so two scans that agree on one word agree on all later words.

If adjacent chunks share no unit, as in a long run of one letter, the document is retried with a larger overlap.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_position,
    col,
    every,
    get,
    lead,
    length,
    monotonically_increasing_id,
    shiftleft,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from counterfoil.llm.arrays import map_batches, sizes_to_offsets, find_run_starts
from counterfoil.llm.corpus import doc_id, store, text_or_empty
from counterfoil.llm.pieces import PieceEncoder, PieceModel
from counterfoil.operators.frames import repartition_for_compute, union_all

# Minimum bytes between a sync point and a chunk edge. Longer than any normalization rule or special token.
_EDGE_MARGIN = 64

_OVERLAP_GROWTH_FACTOR = 8

_UNITS_TYPE = "array<struct<begin: bigint, end: bigint, tokens_through: bigint>>"


class _PieceCounter:
    def __init__(self, model: PieceModel):
        self._model, self._encoder = model, None
        self._processor = SentencePieceProcessor(model_proto=model.content)

    def count(self, text: bytes) -> int:
        return len(self._processor.encode(text))

    def units(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the total token count and each unit's begin offset, end offset and cumulative token count."""
        self._encoder = self._encoder or PieceEncoder(self._model)
        ids, boundaries, source_offsets = self._encoder.segment(text)
        # The proof only holds for BPE. Other model types yield no sync points and end up being encoded whole.
        unit_boundaries = np.flatnonzero(
            (source_offsets[boundaries] != source_offsets[boundaries - 1])
            & self._model.is_bpe
        )
        unit_offsets = source_offsets[boundaries[unit_boundaries]]
        return len(ids), np.column_stack(
            [unit_offsets[:-1], unit_offsets[1:], unit_boundaries[1:]]
        )


class _WordCounter:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def count(self, text: bytes) -> int:
        return len(self._tokenizer.encode(text.decode(), add_special_tokens=False))

    def units(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the total token count and each unit's begin offset, end offset and cumulative token count."""
        tokens = self._tokenizer.encode(text.decode(), add_special_tokens=False)
        character_starts = np.flatnonzero(
            np.frombuffer(text + b".", np.uint8) & 0xC0 != 0x80
        )
        word_starts = find_run_starts(np.array(tokens.word_ids))
        unit_offsets = character_starts[
            np.array(tokens.offsets, int).reshape(-1, 2)[word_starts, 0]
        ]
        return (
            len(tokens),
            np.column_stack([unit_offsets[:-1], unit_offsets[1:], word_starts[1:]])[
                unit_offsets[:-1] < unit_offsets[1:]
            ],
        )


_CounterFactory = Callable[[], _PieceCounter | _WordCounter]


def _get_counter_factory(path: str) -> _CounterFactory:
    if path.endswith(".model"):
        return partial(_PieceCounter, PieceModel.load(path))
    if path.endswith(".json"):
        return partial(_WordCounter, Path(path).read_text("utf-8"))
    raise ValueError(f"expected a .model or .json tokenizer, not {path!r}")


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk_bytes: int = 16_384, overlap_bytes: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document.

    Counts match the tokenizer library's count for the full text, with no special tokens added. Texts of up to
    ``chunk_bytes`` are counted without a shuffle. Longer texts are split into chunks that extend ``overlap_bytes``
    into each adjacent chunk.

    Each input row produces one output row, including duplicates and rows with a null id. Null text is treated as
    empty and has no tokens. Other columns are ignored, and empty input produces no rows.
    """
    if not _EDGE_MARGIN < overlap_bytes <= chunk_bytes // 2:
        raise ValueError(
            f"the overlap must exceed {_EDGE_MARGIN} bytes and be at most half a chunk"
        )
    counter_factory = _get_counter_factory(tokenizer)
    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    is_long = length("text") > chunk_bytes
    results = [_count_unchunked(texts.filter(~is_long), counter_factory)]
    pending = store(
        texts.filter(is_long).withColumn("serial", monotonically_increasing_id())
    )
    while not pending.isEmpty():
        chunks = repartition_for_compute(
            _cut(pending, chunk_bytes, overlap_bytes), "serial", "offset"
        )
        merged = store(
            _merge_chunk_counts(_encode_chunks(chunks, counter_factory, overlap_bytes))
        )
        results.append(merged.filter("aligned").select("doc_id", "n_bytes", "n_tokens"))
        failed = merged.filter(~col("aligned"))
        if failed.isEmpty():
            break
        pending = store(pending.join(failed, "serial", "left_semi"))
        overlap_bytes *= _OVERLAP_GROWTH_FACTOR
        chunk_bytes = max(chunk_bytes, 4 * overlap_bytes)
    return union_all(results)


def _count_unchunked(texts: DataFrame, counter_factory: _CounterFactory) -> DataFrame:
    def count_partition(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        count = counter_factory().count
        for batch in parts:
            batch_texts = batch["text"].to_pylist()
            yield batch["doc_id"], list(map(len, batch_texts)), list(
                map(count, batch_texts)
            )

    return map_batches(
        texts, count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _find_char_boundary(text: bytes, position: int) -> int:
    position = min(max(position, 0), len(text))
    while position < len(text) and text[position] & 0xC0 == 0x80:
        position -= 1
    return position


def _cut(texts: DataFrame, chunk_bytes: int, overlap_bytes: int) -> DataFrame:
    def chunk_partition(parts: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
        for batch in parts:
            chunks = []
            for document_id, text, row_id in zip(
                *(batch[name].to_pylist() for name in ("doc_id", "text", "serial"))
            ):
                for chunk_start in range(0, len(text), chunk_bytes):
                    begin = _find_char_boundary(text, chunk_start - overlap_bytes)
                    end = _find_char_boundary(
                        text, chunk_start + chunk_bytes + overlap_bytes
                    )
                    chunks.append(
                        (row_id, document_id, len(text), begin, text[begin:end])
                    )
            yield map(list, zip(*chunks))

    return map_batches(
        texts,
        chunk_partition,
        "serial bigint, doc_id bigint, n_bytes bigint, offset bigint, text binary",
    )


def _to_unit_list_array(parts: list[np.ndarray]) -> pa.ListArray:
    units = pa.StructArray.from_arrays(
        list(np.concatenate(parts).T), ["begin", "end", "tokens_through"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(part) for part in parts]), units
    )


def _encode_chunks(
    chunks: DataFrame, counter_factory: _CounterFactory, overlap_bytes: int
) -> DataFrame:
    """Replace each chunk's text with its token count and the units in its two overlaps, ``head`` and ``tail``."""

    def encode_partition(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        get_units = None
        for batch in parts:
            get_units = get_units or counter_factory().units
            counts, heads, tails = [], [], []
            for offset, text in zip(
                batch["offset"].to_pylist(), batch["text"].to_pylist()
            ):
                count, units = get_units(text)
                units = units[
                    (units[:, 0] >= _EDGE_MARGIN)
                    & (units[:, 1] <= len(text) - _EDGE_MARGIN)
                    & (units[:, 2] > 1)
                ]
                absolute_units = units + [offset, offset, 0]
                counts.append(count)
                heads.append(absolute_units[units[:, 1] <= 2 * overlap_bytes])
                tails.append(
                    absolute_units[units[:, 0] >= len(text) - 2 * overlap_bytes]
                )
            yield *batch.columns[:-1], counts, _to_unit_list_array(
                heads
            ), _to_unit_list_array(tails)

    schema = f"serial bigint, doc_id bigint, n_bytes bigint, offset bigint, tokens bigint, head {_UNITS_TYPE}, tail {_UNITS_TYPE}"
    return map_batches(chunks, encode_partition, schema)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum each document's tokens between sync points. The total is valid only if all its chunks are ``aligned``."""

    def pack_spans(units_col: str) -> Column:
        return transform(
            units_col, lambda unit: shiftleft(unit["begin"], 32) + unit["end"]
        )

    def tokens_through_sync_point(units_col: str) -> Column:
        return get(
            units_col,
            (array_position(pack_spans(units_col), col("seam")) - 1).cast("int"),
        )["tokens_through"]

    with_next_head = chunks.withColumn(
        "next_head", lead("head").over(Window.partitionBy("serial").orderBy("offset"))
    )
    with_sync_point = with_next_head.withColumn(
        "seam", array_max(array_intersect(pack_spans("tail"), pack_spans("next_head")))
    )
    tokens_before_next = tokens_through_sync_point("tail") - tokens_through_sync_point(
        "next_head"
    )
    partial_counts = with_sync_point.withColumn(
        "share",
        when(col("next_head").isNull(), col("tokens")).otherwise(tokens_before_next),
    )
    return partial_counts.groupBy("serial", "doc_id", "n_bytes").agg(
        F.sum("share").alias("n_tokens"),
        every(col("share").isNotNull()).alias("aligned"),
    )
