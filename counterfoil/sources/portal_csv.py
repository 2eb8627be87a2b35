"""Reader for the portal's CSV exports.

Each file starts with a preamble, and blank lines count as records. Spark's CSV reader can neither skip nor number
records per file, so files are read as bytes and parsed into records and fields with built-in functions.

Most files are read by Spark's native file scan. Tasks read the rest directly: files whose names the scan skips, and
files too large for one task. Large files are split into chunks at line boundaries. Since quoted fields may contain
line breaks, a first pass determines whether each chunk starts inside a quoted field and how many records precede it.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    get,
    last,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)

from counterfoil import settings
from counterfoil.functions.text import strip
from counterfoil.operators.frames import flat_map_rows, union_all
from counterfoil.schemas import PORTAL_FIELDS
from counterfoil.sources.exports import (
    PORTAL_EXTENSION,
    deal_out,
    is_scannable,
    list_exports,
    scan_exports,
)
from counterfoil.storage import files
from counterfoil.storage.scratch import materialize

# Export file layout: the number of preamble records and the index of each staging field within a record.
PREAMBLE_RECORDS = 3
FIELD_POSITIONS = {"gstin": 0, "number": 1, "date": 3, "value": 4}

_FIELDS_NEEDED = max(FIELD_POSITIONS.values()) + 1

# Quoting can only begin at the start of a field. It extends to the closing quote or, if unclosed, the end of the text.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,\n]*+'
_RECORD = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)\n?"


def _text(content: Column, is_file_start: Column) -> Column:
    """Decode bytes as UTF-8, strip the file's BOM and normalise line endings to LF. Invalid UTF-8 yields null."""
    text = try_validate_utf8(content.cast("string"))
    without_bom = regexp_replace(
        text, lit(r"\A\x{FEFF}"), when(is_file_start, "").otherwise("$0")
    )
    return regexp_replace(without_bom, r"\r\n?", "\n")


def _split_records(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_RECORD), 1)


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, rf'(?s)"({_INSIDE_QUOTES})"?(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def _with_fields(records: DataFrame, skip_rows: int) -> DataFrame:
    is_data_record = (col("record_no") > skip_rows) & (col("record") != "")
    filtered = records.filter(col("record_no").isNull() | is_data_record)
    return filtered.select(
        "file_path",
        col("record_no").cast("bigint"),
        _split_fields(col("record")).alias("fields"),
    )


def parse_files(contents: DataFrame, skip_rows: int = PREAMBLE_RECORDS) -> DataFrame:
    """Parse each ``content`` into ``file_path``, ``record_no`` and ``fields``, skipping ``skip_rows`` leading records.

    Blank lines are numbered and count towards ``skip_rows``, but produce no row. A file that isn't
    valid UTF-8 produces a single row with a null ``record_no``.
    """
    records = coalesce(
        _split_records(_text(col("content"), lit(True))), array(lit(None))
    )
    exploded = contents.select(
        "file_path", posexplode(records).alias("place", "record")
    )
    record_no = when(col("record").isNotNull(), col("place") + 1)
    return _with_fields(exploded.withColumn("record_no", record_no), skip_rows)


def _read_chunk_lines(
    file_path: str, uri: str, start: int, size_bytes: int, **others: object
) -> Iterator[tuple]:
    """Yield a chunk's columns followed by the bytes of all complete lines that start within its byte range."""
    with files.open_file(uri) as file:
        if start:
            file.seek(start - 1)
            file.readline()
        content = file.read(max(start + size_bytes - file.tell(), 0))
        if content and not content.endswith(b"\n"):
            content += file.readline()
    yield file_path, uri, start, size_bytes, *others.values(), content


def _read_chunks(chunks: DataFrame, *others: str) -> DataFrame:
    chunks = chunks.select("file_path", "uri", "start", "size_bytes", *others)
    return flat_map_rows(
        deal_out(chunks),
        _read_chunk_lines,
        f"{chunks.schema.toNullable().toDDL()}, content binary",
    )


def _split_chunk_records(in_quotes: Column) -> Column:
    """Split a chunk into records. If it starts inside quotes, the first is a continuation with a quote prepended."""
    return _split_records(concat(when(in_quotes, '"').otherwise(""), "text"))


def _plan_chunks(listing: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split files into chunks and compose their state transitions to find each one's quote state and record offset."""
    offsets = explode(sequence(lit(0), col("size_bytes") - 1, lit(chunk_bytes)))
    chunks = _read_chunks(
        listing.withColumn("start", offsets).withColumn(
            "size_bytes", lit(chunk_bytes).cast("bigint")
        )
    )
    # Speculatively parse each chunk from both initial states: outside and inside quotes. An appended sentinel
    # character becomes a separate record unless the last record continues into the next chunk.
    with_sentinel = chunks.withColumn(
        "text", concat(_text(col("content"), col("start") == 0), lit("x"))
    )
    outcomes = transform(
        array(*(_split_chunk_records(lit(in_quotes)) for in_quotes in (False, True))),
        lambda records: struct(
            size(records).alias("count"),
            (element_at(records, -1) != "x").alias("runs_on"),
        ),
    )
    chunk_stats = with_sentinel.withColumns(
        {"decodable": col("text").isNotNull(), "outcomes": outcomes}
    ).drop("content", "text")
    file_window = Window.partitionBy("uri")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    # Each chunk preserves the quote state, inverts it, or resets it to a fixed value.
    open_if_unquoted, open_if_quoted = (
        col("outcomes")[in_quotes]["runs_on"] for in_quotes in (0, 1)
    )
    is_inverted = (
        count_if(open_if_unquoted & ~open_if_quoted).over(preceding_window) % 2 == 1
    )
    last_reset = last(
        when(open_if_unquoted == open_if_quoted, open_if_unquoted != col("inverted")),
        ignorenulls=True,
    )
    outcome = get("outcomes", col("in_quotes").cast("int"))
    return (
        chunk_stats.withColumn("inverted", is_inverted)
        .withColumn(
            "in_quotes",
            coalesce(last_reset.over(preceding_window), lit(False)) != col("inverted"),
        )
        .withColumn("runs_on", outcome["runs_on"])
        .withColumn(
            "begun",
            outcome["count"]
            - (~col("runs_on")).cast("int")
            - col("in_quotes").cast("int"),
        )
        .withColumn(
            "records_before", coalesce(F.sum("begun").over(preceding_window), lit(0))
        )
        .withColumn("decodable", F.min("decodable").over(file_window))
    )


def _parse_in_chunks(listing: DataFrame, chunk_bytes: int, skip_rows: int) -> DataFrame:
    """Parse large files in chunks, shuffling only the fragments of records that span chunk boundaries."""
    chunk_plan = materialize(_plan_chunks(listing, chunk_bytes))
    is_continuation = col("in_quotes") & (col("place") == 0)
    fragments = materialize(
        _read_chunks(
            chunk_plan.filter("decodable"),
            "in_quotes",
            "runs_on",
            "begun",
            "records_before",
        )
        .withColumn("text", _text(col("content"), col("start") == 0))
        .select(
            "*",
            posexplode(_split_chunk_records(col("in_quotes"))).alias("place", "record"),
        )
        .withColumn("own_no", col("place") + (~col("in_quotes")).cast("int"))
        .select(
            "file_path",
            "start",
            (col("records_before") + col("own_no")).alias("record_no"),
            when(is_continuation, substr("record", lit(2)))
            .otherwise(col("record"))
            .alias("record"),
            (
                is_continuation | (col("runs_on") & (col("own_no") == col("begun")))
            ).alias("crosses"),
        )
    )
    reassembled = array_join(
        sort_array(collect_list(struct("start", "record")))["record"], ""
    )
    spanning_records = (
        fragments.filter("crosses")
        .groupBy("file_path", "record_no")
        .agg(reassembled.alias("record"))
    )
    undecodable_files = chunk_plan.filter(
        ~col("decodable") & (col("start") == 0)
    ).select("file_path")
    return _with_fields(
        union_all(
            [fragments.filter(~col("crosses")), spanning_records, undecodable_files]
        ),
        skip_rows,
    )


def read_records(listing: DataFrame, skip_rows: int = PREAMBLE_RECORDS) -> DataFrame:
    """Read the listed files, regardless of name or size, and return their records in the ``parse_files`` format."""
    chunk_bytes = settings.SPLIT_BYTES.of(listing.sparkSession)
    is_large = col("size_bytes") > chunk_bytes
    records = parse_files(
        _read_chunks(listing.filter(~is_large).withColumn("start", lit(0))), skip_rows
    )
    if listing.filter(is_large).isEmpty():
        return records
    return records.union(
        _parse_in_chunks(listing.filter(is_large), chunk_bytes, skip_rows)
    )


def is_natively_readable(spark: SparkSession) -> Column:
    """Check whether a listed file's name and size allow it to be read by Spark's native file scan."""
    return is_scannable(col("file_path")) & (
        col("size_bytes") <= settings.SPLIT_BYTES.of(spark)
    )


def read_folder_records(
    spark: SparkSession, folder: str, skip_rows: int = PREAMBLE_RECORDS
) -> DataFrame:
    """Read the records of all portal exports in a folder, in the ``parse_files`` format."""
    fallback_files = list_exports(spark, folder, PORTAL_EXTENSION).filter(
        ~is_natively_readable(spark)
    )
    scanned_files = scan_exports(spark, spark.read, folder, PORTAL_EXTENSION).filter(
        is_natively_readable(spark)
    )
    records = parse_files(scanned_files, skip_rows)
    return (
        records
        if fallback_files.isEmpty()
        else records.union(read_records(fallback_files, skip_rows))
    )


def staged_rows(records: DataFrame) -> DataFrame:
    """Extract and trim the staging fields, dropping records with too few fields."""
    fields = [
        strip(get("fields", FIELD_POSITIONS[name])).alias(name)
        for name in PORTAL_FIELDS
    ]
    return records.filter(size("fields") >= _FIELDS_NEEDED).select(
        "file_path", "record_no", *fields
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the files and records rejected from staging, each with its ``reason``."""
    reason = when(col("record_no").isNull(), "not_utf8").when(
        size("fields") < _FIELDS_NEEDED, "short_record"
    )
    return records.withColumn("reason", reason).filter(col("reason").isNotNull())


def read_portal_csv(
    spark: SparkSession, folder: str, skip_rows: int = PREAMBLE_RECORDS
) -> DataFrame:
    """Read all portal exports in a folder as staging rows, each with its source file and record number."""
    return staged_rows(read_folder_records(spark, folder, skip_rows))
