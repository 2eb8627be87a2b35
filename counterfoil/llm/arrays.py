"""Running NumPy over Arrow batches, in slices small enough to keep a task's memory flat."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_BYTES = 512 * 1024

# What a row weighs besides its texts, so that slices of empty texts are bounded too.
_ROW_BYTES = 64

# The constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_TEXT_TYPES = pa.string(), pa.large_string(), pa.binary(), pa.large_binary()


def slice_batch(
    batch: pa.RecordBatch, limit: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, each with at most ``limit`` bytes of text besides its last row."""
    weights = np.full(batch.num_rows, _ROW_BYTES)
    for column in batch.columns:
        if column.type in _TEXT_TYPES:
            weights += pc.binary_length(column).fill_null(0).to_numpy()
    cuts = [*find_run_starts((np.cumsum(weights) - weights) // limit), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in pairwise(cuts))


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Pass each partition, as slices, through a generator that yields the columns of ``schema``."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(part for batch in batches for part in slice_batch(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(run, fields)


def map_slices(
    rows: DataFrame, work: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Call ``work`` with the columns of each slice; it returns the columns of ``schema``."""
    return map_batches(
        rows, lambda parts: (work(*part.columns) for part in parts), schema
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that aren't null, end to end, and the offsets at which they begin and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """For every position, the eight bytes from there on as one number. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of consecutive runs of these sizes: its run, and its place in the run."""
    runs = np.repeat(np.arange(len(sizes)), sizes)
    return runs, np.arange(len(runs)) - sizes_to_offsets(sizes)[runs]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def to_list_array(parts: Sequence[np.ndarray]) -> pa.ListArray:
    """One or more arrays of the same type as a column of lists."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(part) for part in parts]), np.concatenate(parts)
    )
