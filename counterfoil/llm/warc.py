"""Write pages to WARC archives, and read archives back with segmented records reassembled.

A long record is stored as a first segment plus continuation records, which may span multiple files. The reader
groups segments by origin id, sorts them by segment number and validates their numbering and total length. Chunked
transfer encoding is decoded only after that, because chunks can cross segment boundaries. Only segments are shuffled.
"""

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from counterfoil.llm import warc_records
from counterfoil.llm.arrays import map_batches
from counterfoil.llm.corpus import store
from counterfoil.operators.joins import join_lookup
from counterfoil.storage import files

_BATCH_BYTES = 4 * 1024**2

# Maps each output column to the WARC header it is read from. Page-ID is this library's extension.
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "content_type": "content-type",
}
_FIELD_SCHEMA = ", ".join(f"{name} string" for name in _HEADER_BY_COLUMN)
_RECORD_SCHEMA = (
    f"{_FIELD_SCHEMA}, payload_digest string, problem string, payload binary"
)
_SEGMENT_SCHEMA = (
    f"{_FIELD_SCHEMA}, origin string, number string, total_length string, block binary"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Maximum HTTP chunk size, maximum record block size and file rollover threshold, all in bytes."""

    chunk_bytes: int = 4 * 1024
    segment_bytes: int = 16 * 1024
    file_bytes: int = 32 * 1024**2


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _build_page_records(
    page: dict, captured_at: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    """Yield a revisit record for a duplicate page, otherwise its response record, segmented as needed."""
    digest = warc_records.payload_digest(page["payload"])
    record_id, original_id = (
        _make_record_id(*page[key].values(), digest) for key in ("capture", "original")
    )
    common_headers = {
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["capture"]["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if record_id != original_id:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": profile,
            "WARC-Refers-To": original_id,
        }
        yield warc_records.format_record(headers, warc_records.HTTP_RESPONSE_HEADER)
        return
    block = warc_records.build_chunked_response(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for number, offset in enumerate(offsets, 1):
        if number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(record_id, number),
                **common_headers,
            }
            headers["WARC-Segment-Origin-ID"] = record_id
            headers["WARC-Segment-Total-Length"] = (
                len(block) if number == len(offsets) else None
            )
        headers["WARC-Segment-Number"] = number if len(offsets) > 1 else None
        yield warc_records.format_record(
            headers, block[offset : offset + layout.segment_bytes]
        )


def _batch_by_size(items: Iterator, size_fn, target_size: int) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new or empty folder and return the files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response and the others become revisit records. Ties on id are broken by URL hash, and null ids sort lowest.
    Duplicate rows produce duplicate records. Null html is written as an empty payload and a null URL as
    ``about:blank``. Other columns are ignored. Long pages are segmented, and empty input produces an empty folder.

    Files are written atomically and named by partition id, so a retried task overwrites its own output.
    """
    folder = files.qualify_uri(pages.sparkSession, folder)
    if files.list_folder(folder, missing_ok=True):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(folder)
    captured_at = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (page for batch in parts for page in batch.to_pylist())
        records = (
            record
            for page in rows
            for record in _build_page_records(page, captured_at, layout)
        )
        gzip_members = (
            gzip.compress(record, compresslevel=1, mtime=0) for record in records
        )
        for file_index, file_members in enumerate(
            _batch_by_size(gzip_members, len, layout.file_bytes)
        ):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
            files.write_file(path, b"".join(file_members))
            yield [path], [len(file_members)]

    captures = pages.select(
        struct(
            col("page_id").cast("bigint").alias("page_id"),
            xxhash64("url").alias("address"),
        ).alias("capture"),
        col("url").cast("string"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    dedup_candidates = captures.filter(length("payload") >= min_revisit_bytes)
    originals = dedup_candidates.groupBy("content").agg(
        F.max("capture").alias("original"), count("*").alias("pages")
    )
    joined = join_lookup(
        captures, store(originals.filter(col("pages") > 1)), ["content"]
    )
    resolved = joined.select(
        "capture", "url", "payload", coalesce("original", "capture").alias("original")
    )
    ordered = resolved.sortWithinPartitions(
        "capture.page_id", "capture.address", "payload"
    )
    return store(map_batches(ordered, write_partition, "path string, records bigint"))


def _read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    with files.open_file(path) as file:
        try:
            yield from warc_records.parse_records(
                gzip.open(file) if path.endswith(".gz") else file
            )
        except (ValueError, EOFError, gzip.BadGzipFile) as error:
            raise ValueError(f"{path} is not a whole archive: {error}") from error


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[Iterator[list]]:
    """Convert rows to size-bounded columnar batches. The last field of each row must be its block or payload."""
    for batch in _batch_by_size(
        rows, lambda row: 512 + len(row[-1] or b""), _BATCH_BYTES
    ):
        yield map(list, zip(*batch))


def _decode_record(
    record: dict, block: bytes | None, problem: str | None = None
) -> tuple:
    """Build a ``_RECORD_SCHEMA`` row from a record's ``_HEADER_BY_COLUMN`` values and its complete block."""
    payload = None if problem or record["record_type"] == "revisit" else block
    is_response = record["record_type"] == "response" and (
        record["content_type"] or ""
    ).startswith("application/http")
    if payload is not None and is_response:
        try:
            payload = warc_records.extract_response_payload(block)
        except ValueError:
            payload, problem = None, "bad_framing"
    digest = None if payload is None else warc_records.payload_digest(payload)
    algorithm, _, expected = (record["stated_digest"] or "").partition(":")
    if (
        digest
        and is_response
        and algorithm == "sha1"
        and len(expected) == len(digest)
        and expected.upper() != digest
    ):
        problem = "wrong_digest"
    return *record.values(), digest, problem, payload


def _scan_archives(parts: Iterator[pa.RecordBatch], segments: bool) -> Iterator[tuple]:
    """Yield the given files' raw segments if ``segments`` is true, otherwise their decoded unsegmented records."""
    for path in (path for batch in parts for path in batch["path"].to_pylist()):
        for headers, block in _read_archive(path):
            if ("warc-segment-number" in headers) != segments:
                continue
            record = {
                column: headers.get(header)
                for column, header in _HEADER_BY_COLUMN.items()
            }
            if segments:
                origin_id = headers.get("warc-segment-origin-id", record["record_id"])
                number = headers["warc-segment-number"]
                total_length = headers.get("warc-segment-total-length")
                yield *record.values(), origin_id, number, total_length, block
            else:
                yield _decode_record(record, block)


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Merge segments by origin into ``record`` (the first segment's headers), the full ``block`` and any ``problem``."""
    number = col("number").try_cast("int")
    total_length = col("total_length").try_cast("bigint")
    grouped = segments.groupBy("origin").agg(
        F.max(when(number == 1, struct(*_HEADER_BY_COLUMN))).alias("first"),
        greatest(count_if(number == 1), lit(1)).alias("copies"),
        sort_array(collect_set(struct(number.alias("number"), "block"))).alias("parts"),
        F.max(total_length).alias("total"),
    )
    merged = grouped.withColumn(
        "block", array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    )
    numbers = col("parts.number")
    problem = (
        when(F.size(array_distinct(numbers)) < F.size(numbers), "conflicting_segments")
        .when(
            col("total").isNull() | (numbers != sequence(lit(1), F.size(numbers))),
            "missing_segment",
        )
        .when(length("block") != col("total"), "wrong_length")
    )
    record = struct(
        *(
            col("origin" if name == "record_id" else f"first.{name}").alias(name)
            for name in _HEADER_BY_COLUMN
        )
    )
    copy_index = explode(sequence(lit(1), "copies")).alias("copy")
    return merged.select(
        record.alias("record"), "block", problem.alias("problem"), copy_index
    ).drop("copy")


def _decode_reassembled(parts: Iterator[pa.RecordBatch]) -> Iterator[Iterator[list]]:
    return _to_column_batches(
        _decode_record(**row) for batch in parts for row in batch.to_pylist()
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per logical record, with ``payload`` and digest.

    The payload is null for revisit records and when ``problem`` is ``missing_segment``, ``conflicting_segments``,
    ``wrong_length`` or ``bad_framing``; it is kept for ``wrong_digest``. Duplicate continuation records are ignored.
    An empty folder returns no rows, and a truncated file fails the job. Each file is streamed by a single task.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths = reader.load(files.escape_glob(folder)).select("path")
    unsegmented = map_batches(
        paths,
        lambda parts: _to_column_batches(_scan_archives(parts, segments=False)),
        _RECORD_SCHEMA,
    )
    segments = map_batches(
        paths,
        lambda parts: _to_column_batches(_scan_archives(parts, segments=True)),
        _SEGMENT_SCHEMA,
    )
    reassembled = map_batches(
        reassemble_segments(segments), _decode_reassembled, _RECORD_SCHEMA
    )
    return unsegmented.union(reassembled).withColumn(
        "page_id", col("page_id").try_cast("bigint")
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the full payload size and digest of each response or revisit, and the page a revisit ``refers_to``."""
    captures = records.filter(
        col("record_type").isin("response", "revisit") | col("problem").isNotNull()
    )
    metadata = store(
        captures.withColumn("payload_bytes", length("payload").cast("bigint")).drop(
            "payload", "url"
        )
    )
    original_info = F.max(struct("page_id", "payload_bytes", "payload_digest")).alias(
        "original"
    )
    originals = (
        metadata.filter(col("record_type") == "response")
        .groupBy("record_id")
        .agg(original_info)
    )
    is_orphan = (col("record_type") == "revisit") & col("original").isNull()
    return join_lookup(
        metadata, originals.toDF("refers_to_record", "original"), ["refers_to_record"]
    ).select(
        "page_id",
        *(
            coalesce(name, f"original.{name}").alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
        coalesce("problem", when(is_orphan, "missing_original")).alias("problem"),
    )
